"""Tests for the corpus queries and pipeline on a typical dataset."""

from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from flowloom.llm import queries, sql
from flowloom.llm.steps import store
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import random_text, table


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, sql.EXACT_DEDUP_SQL),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, typical_dir, query, statement):
    assert_matches_sql(query(spark, typical_dir), typical_dir, statement)


def utf8_texts(spark, data_dir: str) -> dict[int, bytes]:
    rows = queries.read_documents(spark, data_dir).orderBy("doc_id").collect()
    return {row.doc_id: (row.text or "").encode() for row in rows}


def test_suffix_array_dedup_matches_brute_force(spark, typical_dir):
    seen, expected = set(), []
    for doc_id, text in utf8_texts(spark, typical_dir).items():
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - 99):
            window = text[start : start + 100]
            if window in seen:
                removed_mask[start : start + 100] = True
            seen.add(window)
        num_spans = np.count_nonzero(
            np.diff(removed_mask, prepend=False) & removed_mask
        )
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        expected.append(
            (
                doc_id,
                len(text),
                removed_mask.sum(),
                num_spans,
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert any(num_spans for *_, num_spans, _ in expected)
    assert (
        sorted(map(tuple, queries.suffix_array_dedup(spark, typical_dir).collect()))
        == expected
    )


def test_minhash_dedup_matches_all_pairs_comparison(spark, typical_dir):
    shingle_sets = {}
    for doc_id, text in utf8_texts(spark, typical_dir).items():
        words = text.lower().split()
        starts = range(max(len(words) - 3, bool(words)))
        shingle_sets[doc_id] = {b" ".join(words[start : start + 4]) for start in starts}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if 0 < 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert not all(is_kept for *_, is_kept in expected)
    assert (
        sorted(map(tuple, queries.minhash_dedup(spark, typical_dir).collect()))
        == expected
    )


def test_language_id_is_accurate_on_held_out_documents(spark, typical_dir):
    labels_df = queries.read_documents(spark, typical_dir).select("doc_id", "lang")
    held_out_df = queries.language_id(spark, typical_dir).where("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    num_correct = sum(row.lang_pred == row.lang and not row.rejected for row in rows)
    assert num_correct > 0.98 * len(rows) > 0


def test_license_scan_confirms_every_license_notice(spark, typical_dir):
    docs = queries.read_documents(spark, typical_dir)
    expected_df = docs.where("text RLIKE 'License|rights reserved'")
    actual_df = queries.license_scan(spark, typical_dir).where("size(licenses) > 0")
    assert (
        collect_sorted_rows(actual_df, "doc_id")
        == collect_sorted_rows(expected_df, "doc_id")
        != []
    )


def test_each_pipeline_stage_takes_effect(spark, typical_dir):
    input_df = queries.read_documents(spark, typical_dir)
    base_doc = input_df.where("n_chars > 5000").orderBy("doc_id").first()
    unique_text = " ".join(reversed(base_doc.text.split()))
    injected_texts = {
        -5: f"{unique_text} ",
        -4: unique_text,
        -3: f"{unique_text} the end",
        -2: random_text(1, 90, "αβγδε"),
        -1: None,
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    docs = input_df.union(table(spark, input_df.schema.toDDL(), rows + rows[:1]))
    counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, typical_dir))
        first_pieces_df = docs.where("start = 0") if "start" in docs.columns else docs
        counts_by_stage[name] = Counter(
            doc_id for doc_id, in collect_sorted_rows(first_pieces_df, "doc_id")
        )

    def get_injected_ids(stage_name: str) -> list[int]:
        return [
            doc_id for doc_id in counts_by_stage[stage_name].elements() if doc_id < 0
        ]

    assert get_injected_ids("language_id") == [-5, -5, -4, -3]
    assert len(counts_by_stage["language_id"]) > 0.99 * input_df.count()
    assert (get_injected_ids("exact_dedup"), get_injected_ids("minhash_dedup")) == (
        [-5, -3],
        [-5],
    )
    assert set(counts_by_stage["source_mix"]) < set(counts_by_stage["minhash_dedup"])
    assert set(counts_by_stage["source_mix"].values()) == {1, 2}
    assert counts_by_stage["best_fit_packing"] == counts_by_stage["source_mix"]
