"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

TUNING_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen on full-width records emits a large method that the JVM compiles slowly.
    "spark.sql.codegen.maxFields": "40",
}

# Folders created by `write_through` in this process, keyed by the DataFrame that reads each one.
_step_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library works with any session."""
    builder = SparkSession.builder.appName("flowloom")
    return builder.config(
        map={**SESSION_DEFAULTS, **TUNING_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_tuning(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> AbstractContextManager:
    """Temporarily apply `TUNING_SETTINGS` and `extra_settings` for keys that are not yet set."""
    defaults = {**TUNING_SETTINGS, **(extra_settings or {})}
    unset_names = [name for name in defaults if spark.conf.get(name, None) is None]
    return overriding(spark, {name: defaults[name] for name in unset_names})


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach and that outlives them: `spark.checkpoint.dir`.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowloom-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    with with_tuning(rows.sparkSession):
        return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table in the shared folder and read it back.

    Iterative algorithms use this instead of `materialize`. A checkpoint inherits its plan's size
    estimate, which each later join multiplies, whereas a table gives the optimizer its actual size.
    """
    path = new_work_folder(rows.sparkSession, "step")
    with with_tuning(rows.sparkSession):
        rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _step_folders[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete `write_through` tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _step_folders.pop(df, None):
            spark = df.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize_with_metric(
    rows: DataFrame, metric: Column, replacing: DataFrame | None = None
) -> tuple[DataFrame, Any]:
    """Return the result of `write_through` and the aggregate `metric` observed during the write.

    Iterative algorithms pass their previous state as `replacing` to release it after the write.
    """
    observation = Observation()
    materialized = write_through(rows.observe(observation, metric.alias("measure")))
    if replacing is not None:
        release(replacing)
    return materialized, observation.get["measure"]
