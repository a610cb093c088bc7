"""Job that validates raw flow records to detect exporter errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from flowloom.functions.volumes import coalesce_zero
from flowloom.schemas import ROUTER_DAY
from flowloom.session import with_tuning

OK = "ok"
MAX_AGE_DAYS = 7


def flow_validation_status(max_age_days: int = MAX_AGE_DAYS) -> Column:
    """Return the first validation check that a record fails, or `ok`."""
    age_days = datediff("capture_day", col("ts").cast("date"))
    return (
        when(col("te") < col("ts"), "end_before_start")
        .when(~age_days.between(0, max_age_days), "bad_clock")
        .when((col("ipkt") <= 0) | (col("ibyt") <= 0), "bad_counter")
        .when((coalesce_zero("sas") == 0) | (coalesce_zero("das") == 0), "no_as")
        .otherwise(OK)
    )


def quarantine_invalid_flows(
    flows: DataFrame, path: str, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Write the `table=clean` and `table=quarantine` partitions to the new directory `path`.

    Each task writes both concurrently, so the input is read once, with no shuffle or sort.
    Returns record counts and byte totals per router-day and `verdict`.
    """
    validated = flows.withColumn(
        "verdict", flow_validation_status(max_age_days)
    ).withColumn("table", when(col("verdict") == OK, "clean").otherwise("quarantine"))
    with with_tuning(
        flows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        validated.write.partitionBy("table").parquet(path)
    return (
        flows.sparkSession.read.schema(validated.schema)
        .parquet(path)
        .groupBy(*ROUTER_DAY, "verdict")
        .agg(count("*").alias("records"), F.sum("ibyt").alias("ibyt"))
    )
