"""Tests for document fingerprints (multiset hashes of paragraphs)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from flowloom.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    fingerprint,
    fingerprint_similarity,
    update_fingerprint,
    sum_fingerprints,
    with_fingerprints,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table


def lines(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "ab",
        None,
        "",
        lines(0, 9000),
        lines(0, 9001),
    ]
    docs = make_documents(spark, dict(enumerate(texts)), (0, "a\nb"), (None, "ab"))
    rows = collect_sorted_rows(
        with_fingerprints(docs.withColumn("fingerprint", lit(1))),
        "doc_id",
        "fingerprint",
    )
    by_id = dict(rows)
    assert (
        len(rows) == 10
        and by_id[0] == by_id[1]
        and by_id[None] == by_id[3]
        and by_id[4] == by_id[5] == EMPTY_FINGERPRINT
    )
    assert len({bytes(value) for value in by_id.values()}) == 6


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nb", "c\nd", "b", "d\nc\nb\na"),
        (None, "a", None, "a"),
        ("a", None, "a", ""),
    ]
    edits_df = table(
        spark, "before string, inserted string, deleted string, after string", edits
    )
    updated = update_fingerprint(
        fingerprint(col("before")), col("inserted"), col("deleted")
    )
    assert (
        collect_sorted_rows(edits_df.select(updated == fingerprint(col("after"))))
        == [(True,)] * 3
    )


def test_summed_fingerprints_match_fingerprint_of_concatenated_corpus(spark):
    texts = [*EDGE_CASE_TEXTS, lines(0, 50)]
    concatenated_df = make_documents(
        spark, {0: "\n".join(text or "" for text in reversed(texts))}
    )
    fingerprints_df = with_fingerprints(make_documents(spark, dict(enumerate(texts))))
    assert collect_sorted_rows(
        sum_fingerprints(fingerprints_df)
    ) == collect_sorted_rows(with_fingerprints(concatenated_df), "fingerprint")
    assert collect_sorted_rows(
        sum_fingerprints(with_fingerprints(make_documents(spark, {})))
    ) == [(EMPTY_FINGERPRINT,)]


def test_similarity_approximates_paragraph_jaccard(spark):
    pairs = [
        (shift, lines(start, start + 30), lines(start + shift, start + shift + 30))
        for shift in (0, 1, 10, 30)
        for start in range(0, 4000, 100)
    ]
    pairs_df = table(
        spark,
        "shift int, left string, right string",
        [*pairs, (0, None, ""), (30, "", "a")],
    )
    pairs_df = pairs_df.withColumn(
        "near",
        fingerprint_similarity(fingerprint(col("left")), fingerprint(col("right"))),
    )
    stats = collect_sorted_rows(
        pairs_df.groupBy("shift").agg(avg("near"), F.min("near"), F.max("near"))
    )
    for shift, mean, minimum, maximum in stats:
        assert mean == pytest.approx((30 - shift) / (30 + shift), abs=0.03)
        assert minimum == 1 if shift == 0 else 0 <= minimum <= maximum < 1
