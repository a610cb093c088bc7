"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_trunc` and `timestampdiff` would first convert these timestamps to the session time zone,
where times inside a daylight saving gap do not exist.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, sequence, timestamp_add, when

# Durations in microseconds, the unit of `to_micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
WEEK = 7 * 24 * HOUR


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((timestamp - _epoch()).cast("decimal(18,6)") * SECOND).cast("long")


def from_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, _epoch())


def floor_to(micros: Column, interval: int) -> Column:
    """Round `micros` down to a multiple of `interval`, including for pre-epoch values."""
    return micros - pmod(micros, lit(interval))


def periods_between(start: Column, end: Column, interval: int) -> Column:
    """Return the start of each `interval`-sized bucket that overlaps the inclusive range."""
    return sequence(
        floor_to(start, interval), floor_to(end, interval), lit(interval).cast("long")
    )


def floor_time(timestamp: Column, interval: int) -> Column:
    return from_micros(floor_to(to_micros(timestamp), interval))


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)").cast("double")


def parse_time(text: Column) -> Column:
    """Parse a timestamp strictly as `yyyy-MM-dd HH:mm:ss`; return null for invalid input."""
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))
