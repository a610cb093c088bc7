"""Tests for byte- and word-level substring deduplication, checked against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flowloom.llm.arrays import mix64
from flowloom.llm.repeats import fragments, recompression, substring_dedup
from flowloom.llm.repeats.fragments import LENGTH_BITS, MAX_WINDOW
from flowloom.llm.repeats.substring_dedup import remove_repeated_words
from flowloom.llm.repeats.suffix_dedup import (
    ShardConfig,
    minimisers,
    remove_repeated_bytes,
)
from flowloom.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_overlapping_texts,
    random_text,
    words_of,
)


def brute_force_remove_repeats(
    units_by_doc: dict, window: int, within_document: bool
) -> dict:
    """Return the removed spans and remaining units (bytes or words) for each document."""
    first_occurrences, results = {}, {}
    for doc_id, sequence in sorted(units_by_doc.items()):
        removed_mask = [False] * len(sequence)
        for start in range(len(sequence) - window + 1):
            location = (doc_id, start * within_document)
            if (
                first_occurrences.setdefault(
                    tuple(sequence[start : start + window]), location
                )
                != location
            ):
                removed_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        kept_units = [
            unit for unit, is_removed in zip(sequence, removed_mask) if not is_removed
        ]
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_units
    return results


def assert_repeats_removed(
    rows: list, split, join, window: int, within_document: bool
) -> None:
    units_by_doc = {
        row.doc_id: split(row.text) for row in rows if row.doc_id is not None
    }
    expected = brute_force_remove_repeats(units_by_doc, window, within_document)
    assert any(spans for spans, _ in expected.values())
    for row in rows:
        all_units = split(row.text)
        spans, kept_units = expected.get(row.doc_id, ([], all_units))
        assert (row.removed, row.kept) == (spans, join(kept_units))
        assert (row["size"], row.n_removed) == (
            len(all_units),
            len(all_units) - len(kept_units),
        )


def utf8_of(text: str | None) -> bytes:
    return (text or "").encode()


def make_edge_case_documents(spark, texts: dict):
    """Build documents with duplicate rows, a null id, and clashing output/internal column names."""
    extra_text = random_text(99, 60)
    docs = make_documents(
        spark,
        texts | {7: extra_text},
        (7, extra_text),
        (None, extra_text),
        *list(texts.items())[-3:],
    )
    return docs.withColumns(
        dict.fromkeys(["kept", "spans", "finding", "record", "start"], lit(1))
    )


@pytest.mark.parametrize(
    "window, sharding",
    [
        (100, ShardConfig(shard_bytes=2**15, memory_bytes=2**20, max_rivals=12)),
        (5, ShardConfig()),
    ],
    ids=["crowded anchors and spills", "short window"],
)
def test_removes_repeated_bytes(spark, tiny_batches, window, sharding):
    docs = make_edge_case_documents(spark, make_overlapping_texts(window, 40))
    rows = remove_repeated_bytes(docs, window, sharding).collect()
    assert len(rows) == docs.count() and {row.spans for row in rows} == {1}
    assert_repeats_removed(rows, utf8_of, bytes, window, within_document=True)


@pytest.mark.parametrize("window", [2, 13])
def test_removes_repeated_words(spark, tiny_batches, window):
    docs = make_edge_case_documents(spark, make_overlapping_texts(window, 60))
    rows = remove_repeated_words(docs, window).collect()
    assert len(rows) == docs.count() and {row.finding for row in rows} == {1}
    assert_repeats_removed(rows, words_of, " ".join, window, within_document=False)


@pytest.mark.parametrize("max_rare", [1, 3, 10**6])
def test_result_is_independent_of_rare_anchor_threshold(
    spark, tiny_batches, monkeypatch, max_rare
):
    monkeypatch.setattr(substring_dedup, "MAX_RARE", max_rare)
    docs = make_edge_case_documents(spark, make_overlapping_texts(max_rare, 60))
    rows = remove_repeated_words(docs).collect()
    assert len(rows) == docs.count()
    assert_repeats_removed(rows, words_of, " ".join, 13, within_document=False)


@pytest.fixture
def candidates(monkeypatch) -> list[dict]:
    """Capture the candidate fragment rows that a run extracts for comparison."""
    captured = []
    original_fn = fragments.candidate_fragments

    def spy_candidate_fragments(*args):
        candidate_dfs = original_fn(*args)
        captured.extend(row.asDict() for df in candidate_dfs for row in df.collect())
        return candidate_dfs

    monkeypatch.setattr(fragments, "candidate_fragments", spy_candidate_fragments)
    return captured


def test_emits_one_candidate_per_copy_and_none_for_within_document_repeats(
    spark, candidates
):
    shared_passage = random_text(1, 600)
    repeated_passage = random_text(2, 100)
    texts = {
        1: shared_passage,
        2: f"{random_text(3, 50)} {shared_passage} {random_text(4, 50)}",
        3: f"{repeated_passage} " * 3,
    }
    rows = remove_repeated_words(make_documents(spark, texts)).collect()
    assert_repeats_removed(rows, words_of, " ".join, 13, within_document=False)
    assert sorted(row["doc_id"] for row in candidates) == [1, 2]


def test_frequent_or_long_duplicates_do_not_cause_partition_skew(
    spark, tiny_batches, candidates
):
    texts = dict.fromkeys(range(300), random_text(1, 30)) | dict.fromkeys(
        [300, 301], random_text(2, 10_000)
    )
    rows = remove_repeated_words(make_documents(spark, texts)).collect()
    assert_repeats_removed(rows, words_of, " ".join, 13, within_document=False)
    words_per_key = Counter()
    for row in candidates:
        if "home" in row:
            words_per_key[row["home"]] += len(row["content"].split())
    assert max(words_per_key.values()) < 3 * fragments.HOME_UNITS


def test_removes_same_spans_from_different_texts_sharing_an_id(spark):
    passage = random_text(1, 40)
    docs = make_documents(
        spark,
        {1: passage, 2: f"{random_text(2, 5)} {passage}"},
        (2, random_text(3, 60)),
    )
    rows = remove_repeated_words(docs).select("doc_id", "size", "removed").collect()
    assert sorted(rows) == [(1, 40, []), (2, 45, [(5, 45)]), (2, 60, [(5, 45)])]


def test_long_texts_and_repeats_at_window_size_boundary(spark):
    long_text = random_text(1, 70_000, "abcdefgh")
    words = long_text.split()
    texts = {
        1: long_text,
        2: f"<{long_text[-100:]}>",
        3: f"[{long_text[500:599]}]",
        4: f"{long_text[9:]} {long_text[:300]}",
    }
    texts |= {
        5: "\n".join(words[-13:]),
        6: "\n".join(words[40:52]),
        7: "z " * 40_000,
        8: "z " * 70,
    }
    docs = make_documents(spark, texts)
    assert_repeats_removed(
        remove_repeated_bytes(docs).collect(), utf8_of, bytes, 100, True
    )
    assert_repeats_removed(
        remove_repeated_words(docs).collect(), words_of, " ".join, 13, False
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input(spark, remove):
    result = remove(make_documents(spark, {}))
    assert (
        result.columns[2:] == ["size", "removed", "n_removed", "kept"]
        and not result.collect()
    )


@pytest.mark.parametrize("alphabet", [2, 3, 50])
@pytest.mark.parametrize(
    "window, reach, splits", [(13, 9, (0, 5)), (50, 34, (1, 2, 3, 4, 5, 6))]
)
def test_anchor_depends_only_on_window_contents(alphabet, window, reach, splits):
    symbols = np.array(
        random.Random(alphabet).choices(range(alphabet), k=300), np.uint8
    )
    for units, select_anchors in [
        (symbols, lambda segment: minimisers(segment, window, 5)),
        (
            mix64(symbols.astype("u8")),
            lambda segment: recompression.highest_symbols(
                segment, splits, reach, window
            ),
        ),
    ]:
        for start, anchor in enumerate(select_anchors(units)):
            (local_anchor,) = select_anchors(units[start : start + window])
            assert anchor == local_anchor + (start << LENGTH_BITS)
            assert (local_anchor >> LENGTH_BITS) + (local_anchor & MAX_WINDOW) <= window


def test_recompression_symbols_are_locally_consistent():
    passage = random_text(5, 400)
    top_symbols = []
    for text in (
        f"{random_text(6, 31)} {passage}",
        f"{random_text(7, 8)} {passage} {random_text(8, 20)}",
    ):
        *_, symbols = recompression.iter_levels(
            Words(pa.array([text])).symbols(), range(8)
        )
        top_symbols.append(set(symbols.names))
    assert len(top_symbols[0]) < 80 and len(
        top_symbols[0] & top_symbols[1]
    ) > 0.7 * len(top_symbols[0])


def test_words_are_tokenized_and_hashed_on_full_content():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        random_text(1, 500),
        "abcdefgh abcdefghi abcdefghj a\0 a",
    ]
    words = Words(pa.array(texts))
    expected_words = [word for text in texts for word in words_of(text)]
    assert list(np.diff(words.bounds)) == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected_words, words.symbols())))
        == len(set(expected_words))
        == len(set(words.symbols()))
    )
