"""File-level and line-level validation of summary files delivered by external sources.

Input rows have the columns `file_name`, `delivered_at` and `line_text`. Rows read from files also
have a `file_path`, which distinguishes deliveries with the same name and timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, struct, when

from flowloom.functions.file_names import is_summary_name, extract_router_day
from flowloom.functions.times import parse_time
from flowloom.operators.lines import (
    GOOD,
    IGNORED,
    field,
    split_lines,
    typed_fields,
    verdict_on_form,
)
from flowloom.operators.lookup import LookupTable
from flowloom.schemas import AS_PAIR, COUNTERS, FLOW_FIELDS, ROUTER_DAY

BAD_NAME = "bad_name"


def get_earliest_deliveries(lines: DataFrame) -> DataFrame:
    """Return the earliest delivery per file name, ignoring redeliveries regardless of content."""
    order_cols = [
        name for name in ("delivered_at", "file_path") if name in lines.columns
    ]
    return (
        lines.select("file_name", *order_cols)
        .distinct()
        .groupBy("file_name")
        .agg(F.min(struct(*order_cols)).alias("first"))
        .select("file_name", "first.*")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `fields` as strings and a `verdict`: good, ignored or a rejection reason.

    Only timestamps, counters and AS numbers have their values validated. No shuffle is required.
    """
    validation_status = (
        verdict_on_form()
        .when(
            parse_time(field("ts")).isNull() | parse_time(field("te")).isNull(),
            "bad_time",
        )
        .when(~_are_digits_or_empty(*COUNTERS), "bad_counter")
        .when(~_are_digits_or_empty(*AS_PAIR), "bad_as_number")
        .otherwise(GOOD)
    )
    return split_lines(lines).withColumn("verdict", validation_status)


def _are_digits_or_empty(*field_names: str) -> Column:
    """Check that each field is empty or consists of at most 18 digits, so it fits in a bigint."""
    return concat_ws(",", *map(field, field_names)).rlike(r"\A\d{0,18}(,\d{0,18})*\z")


def validate_deliveries(lines: DataFrame, deliveries: LookupTable) -> DataFrame:
    """Validate the lines of `deliveries` with valid file names, adding router, day and `verdict`.

    Valid lines get typed fields, which are null if empty or unparseable. `line_text` is retained
    only for rejected and ignored lines.
    """
    validated_lines = validate_lines(
        deliveries.view(accepted).join_to(lines, deliveries.rows.columns)
    )
    line_text = when(col("verdict") != GOOD, col("line_text")).alias("line_text")
    return validated_lines.select(
        "file_name", *ROUTER_DAY, "verdict", line_text, *typed_fields()
    )


def accepted(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with a valid file name and parse `router` and `capture_day` from it."""
    file_name = col("file_name")
    return deliveries.where(is_summary_name(file_name)).withColumns(
        extract_router_day(file_name)
    )


def get_valid_rows(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines from `validate_deliveries` as history rows."""
    valid_lines = validated_lines.where(col("verdict") == GOOD)
    return valid_lines.select("file_name", *ROUTER_DAY, *FLOW_FIELDS.names)


def get_rejected_rows(validated_lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows to quarantine: one per invalid line and one per file with an invalid name."""
    invalid_lines = validated_lines.where(~col("verdict").isin(GOOD, IGNORED)).select(
        "file_name", col("verdict").alias("reason"), "line_text"
    )
    invalid_files = deliveries.where(~is_summary_name(col("file_name"))).select(
        "file_name", lit(BAD_NAME).alias("reason")
    )
    return invalid_lines.unionByName(invalid_files, allowMissingColumns=True)


def delivery_report(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report each delivery's dry-run load status and its valid, ignored and invalid line counts."""
    validation_status = col("verdict")
    line_counts = (
        validate_lines(lines)
        .groupBy("file_name", "delivered_at")
        .agg(
            count_if(validation_status == GOOD).alias("good_lines"),
            count_if(validation_status == IGNORED).alias("ignored_lines"),
            count_if(~validation_status.isin(GOOD, IGNORED)).alias("bad_lines"),
        )
    )
    file_history = (
        lines.select("file_name", "delivered_at")
        .unionByName(ledger.select("file_name", "load_date"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.min("delivered_at").alias("first_at"), count("load_date").alias("loads"))
    )
    load_status = (
        when(~is_summary_name(col("file_name")), BAD_NAME)
        .when(col("loads") > 0, "already_loaded")
        .when(col("delivered_at") > col("first_at"), "redelivered")
        .otherwise("new")
    )
    return line_counts.join(file_history, "file_name").select(
        "file_name",
        "delivered_at",
        load_status.alias("status"),
        "good_lines",
        "ignored_lines",
        "bad_lines",
    )
