"""Exact deduplication by progressive filtering, using only built-in Spark functions.

Documents are grouped by length, then by a hash of their prefix. Only the remaining duplicate
candidates are read again and hashed in full. No text is shuffled to find the groups.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from flowloom.llm.columns import select_texts_with_id, without_blanks
from flowloom.llm.steps import annotate, as_one_step, drop_documents, sieve, store

PREFIX_CHARS = 128

Normalizer = Callable[[Column], Column]


@as_one_step
def copy_groups(
    docs: DataFrame,
    normalize: Normalizer = without_blanks,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return `doc_id`, `keep_id` and `group_size` for documents with duplicate normalised text.

    Each group keeps the document with the most code points before normalisation, breaking ties by
    smallest id. Null and empty texts are treated as equal. Duplicate rows count as one document,
    and rows with a null id are ignored.
    """
    texts = select_texts_with_id(docs)
    normalized = normalize(col("text"))
    blocking_keys = store(
        texts.select("doc_id", normalized.alias("text")).select(
            "doc_id",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, prefix_chars)).alias("prefix"),
        )
    )
    candidates = _filter_duplicate_keys(
        _filter_duplicate_keys(blocking_keys, "length"), "length", "prefix"
    )
    digests = store(
        sieve(texts, candidates)
        .select(
            "doc_id",
            length("text").alias("chars"),
            unhex(sha2(normalized, 256)).alias("digest"),
        )
        .dropDuplicates(["doc_id"])
    )
    groups = digests.groupBy("digest").agg(
        min_by("doc_id", struct(-col("chars"), "doc_id")).alias("keep_id"),
        count("*").alias("group_size"),
    )
    members = digests.join(store(groups.where("group_size > 1")), "digest")
    return members.select("doc_id", "keep_id", "group_size")


def mark_duplicates(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` from `copy_groups` to any DataFrame with a `doc_id`.

    Unique documents and rows with a null id are kept as singleton groups.
    """

    def build_annotation(group: Column) -> Column:
        keep_id = coalesce(group["keep_id"], col("doc_id"))
        return struct(
            keep_id.alias("keep_id"),
            coalesce(group["group_size"], lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return annotate(df, groups, build_annotation)


def drop_copies(docs: DataFrame, normalize: Normalizer = without_blanks) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, unmodified and with duplicate rows removed."""
    return drop_documents(docs, copy_groups(docs, normalize).where("doc_id != keep_id"))


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key values are shared with another document.

    The groups are materialised because Spark splits a skewed join partition only if the other
    side is a table, not an aggregation.
    """
    groups = df.groupBy(*keys).agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    return df.join(store(groups.where("is_shared")), list(keys), "left_semi")
