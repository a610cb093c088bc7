"""Tests for exact deduplication."""

from pyspark.sql.functions import lit

from flowloom.llm import exact_dedup, steps
from flowloom.llm.exact_dedup import copy_groups, drop_copies, mark_duplicates
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents, random_text

LONG_TEXT = random_text(1, 50_000)
TEXTS = {
    1: "a b",
    2: "a \t\r\n\x0b\x0cb",
    3: "ab",
    4: "a b",
    5: "ba",
    6: None,
    7: "",
    8: f"{LONG_TEXT}x",
    9: f"{LONG_TEXT}y",
    10: f"{LONG_TEXT}x",
}


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    docs = make_documents(spark, TEXTS, (5, "ba"), (1, "a b"), (None, "ab")).withColumn(
        "kept", lit(0)
    )
    marked = mark_duplicates(docs, copy_groups(docs))
    assert collect_sorted_rows(marked, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        *[(1, 2, 3, False)] * 2,
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        *[(5, 5, 1, True)] * 2,
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 8, 2, False),
    ]


def test_hashes_full_text_only_for_duplicate_candidates(spark, monkeypatch):
    fetched_ids = []

    def sieve_spy(docs, candidates):
        fetched_ids.extend(
            doc_id
            for doc_id, in collect_sorted_rows(steps.sieve(docs, candidates), "doc_id")
        )
        return steps.sieve(docs, candidates)

    monkeypatch.setattr(exact_dedup, "sieve", sieve_spy)
    copy_groups(make_documents(spark, TEXTS))
    assert fetched_ids == [1, 2, 3, 6, 7, 8, 9, 10]


def test_dedup_preserves_other_columns_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr("flowloom.operators.sieve.SIEVE_WORDS", 1)
    docs = make_documents(
        spark, TEXTS | {65: "alone"}, (5, "ba"), (None, "x"), (None, "y"), (None, "y")
    )
    docs = docs.withColumns(
        dict.fromkeys(["identity", "keep_id", "word", "length"], lit("mine"))
    )
    deduplicated = drop_copies(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "keep_id") == [
        (n, "mine") for n in (None, None, 2, 4, 5, 6, 8, 9, 65)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_copies(make_documents(spark, {})).collect() == []
