"""Column expressions for text, and helpers that avoid collisions with the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    replace,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = f"[^{WHITESPACE}]+[{WHITESPACE}]*"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def doc_id_as_long() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null ID, treating null text as empty."""
    return docs.where(col("doc_id").isNotNull()).select(
        doc_id_as_long(), text_or_empty().alias("text")
    )


def word_count(text: Column) -> Column:
    """Count words by replacing each with a single byte and measuring the result.

    This avoids `regexp_count`, which would hold all the words of a text in memory at once.
    """
    markers = regexp_replace(ltrim(text, lit(WHITESPACE)), WORD_PATTERN, "w")
    return octet_length(markers).cast("long")


def without_blanks(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for char in WHITESPACE:
        text = replace(text, lit(char))
    return text


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns of the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
