"""Column expressions for summing sampled counters, computing ratios and formatting byte counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, try_divide, when

from flowloom.settings import GB, SAMPLING_RATE, TB

UNITS = {"GB": GB, "TB": TB}


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(counter: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(counter))


def total_if(condition: Column, counter: str) -> Column:
    """Sum a column over the rows that match the condition, defaulting to 0."""
    return total(when(condition, col(counter)))


def estimated_bytes(sampling_rate: int = SAMPLING_RATE) -> Column:
    """Estimate a group's actual bytes by scaling the sum of `ibyt` by the sampling rate."""
    return total("ibyt") * sampling_rate


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def suppress_noise(size: Column, min_bytes: int) -> Column:
    """Replace byte counts strictly below `min_bytes` with 0."""
    return when(size >= min_bytes, size).otherwise(0)


def format_bytes(size: Column, unit: str = "TB") -> Column:
    """Format a byte count, e.g. `1.3TB`. Uses decimals for exact half-up rounding at any size."""
    amount = size.cast("decimal(19,0)") / lit(UNITS[unit]).cast("decimal(13,0)")
    return concat(F.round(amount, 1).cast("string"), lit(unit))
