"""Names of daily summary files: `aggregated_netflow.<router>.<YYYYMMDD>.csv`.

The name is a summary's identity. It says whose traffic the file holds, and the ledger lists it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    unix_micros,
    url_decode,
)

from flowloom.functions.times import from_micros

PREFIX = "aggregated_netflow"
_PATTERN = rf"(?s)\A{PREFIX}\.(.+)\.((?!0000)\d{{8}})\.csv\z"


def summary_file_name() -> Column:
    """Build the summary file name from the `router` and `capture_day` columns."""
    date_str = translate(col("capture_day").cast("string"), "-", "")
    return concat(lit(f"{PREFIX}."), col("router"), lit("."), date_str, lit(".csv"))


def extract_router(file_name: Column) -> Column:
    return regexp_extract(file_name, _PATTERN, 1)


def day_of(file_name: Column) -> Column:
    """Parse the date from a summary file name; return null if the name or date is invalid."""
    date_str = regexp_extract(file_name, _PATTERN, 2)
    return regexp_replace(date_str, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def is_summary_name(file_name: Column) -> Column:
    return day_of(file_name).isNotNull()


def extract_router_day(file_name: Column) -> dict[str, Column]:
    """Return the `router` and `capture_day` expressions for `DataFrame.withColumns`."""
    return {"router": extract_router(file_name), "capture_day": day_of(file_name)}


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path reported by Spark, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return percent_decode(col("_metadata.file_name"))


def source_file_mtime() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return from_micros(unix_micros("_metadata.file_modification_time"))
