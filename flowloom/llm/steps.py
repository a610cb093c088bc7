"""Building blocks for jobs that operate on narrow rows and avoid shuffling document text."""

from collections.abc import Callable
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, sha2, struct

from flowloom.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from flowloom.operators.sieve import sieve as sieve_by_key
from flowloom.session import (
    release,
    with_tuning,
    materialize_with_metric,
    write_through,
)

STEP_SETTINGS = {
    # A materialized step is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Tables materialized so far by the innermost running `as_one_step` function.
_scratch_tables: ContextVar[list[DataFrame]] = ContextVar("scratch_tables")


def store(df: DataFrame, *to_release: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the shared folder so that it survives executor loss.

    The previously stored tables in `to_release` are released after the write.
    """
    with with_tuning(df.sparkSession, STEP_SETTINGS):
        stored_df = write_through(df)
    _scratch_tables.get([]).append(stored_df)
    release(*to_release)
    return stored_df


def store_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` like `store` and count the rows matching `condition` (all by default)."""
    metric = F.count("*") if condition is None else count_if(condition)
    with with_tuning(df.sparkSession, STEP_SETTINGS):
        stored_df, count = materialize_with_metric(df, metric)
    _scratch_tables.get([]).append(stored_df)
    return stored_df, count


def as_one_step(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and release its intermediate tables.

    Cleanup also runs on failure. Input tables are not released, and a result that the function
    already stored is not written again.
    """

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        context, intermediates = copy_context(), []
        context.run(_scratch_tables.set, intermediates)
        try:
            result = context.run(compute, *args, **kwargs)
            if result not in intermediates:
                return store(result)
            intermediates.remove(result)
            _scratch_tables.get([]).append(result)
            return result
        finally:
            release(*intermediates)

    return wrapper


def sieve(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `docs` to the `doc_id`s in `keys_df` with no shuffle, allowing false positives."""
    return sieve_by_key(docs, col("doc_id"), keys_df.select("doc_id"))


def lookup_texts(texts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a materialized table with one row of `texts` for each `doc_id` in `keys_df`."""
    ids = keys_df.select("doc_id").distinct()
    return store(
        sieve(texts, keys_df)
        .dropDuplicates(["doc_id"])
        .join(ids, "doc_id", "left_semi")
    )


def annotate(
    docs: DataFrame, results: DataFrame, fields_fn: Callable[[Column], Column]
) -> DataFrame:
    """Left-join `results` to `docs` and add the fields of the struct built by `fields_fn`.

    `results` must have at most one row per `doc_id`. `fields_fn` receives the matching row as a
    struct, or null if there is no match.
    """
    temp_col = unique_column_name(docs, "finding")
    struct_df = results.select(struct(*results.columns).alias(temp_col))
    joined_df = docs.join(struct_df, col("doc_id") == col(temp_col)["doc_id"], "left")
    return with_struct_fields(joined_df, fields_fn(col(temp_col))).drop(temp_col)


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `docs` by `doc_id` and drop the documents listed in `excluded`.

    Rows with a null ID are retained, but deduplicated by exact text.
    """
    key = unique_column_name(docs, "identity")
    doc_id = col("doc_id").cast("string")
    keyed = docs.withColumn(key, coalesce(doc_id, sha2(text_or_empty(), 256)))
    result = keyed.dropDuplicates([key]).join(
        excluded.select(doc_id.alias(key)), key, "left_anti"
    )
    return result.drop(key)
