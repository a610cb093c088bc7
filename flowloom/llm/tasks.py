"""Helpers for running vectorised Python code in Spark tasks."""

import io
import re
import zipfile
from collections.abc import Callable
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from flowloom.llm.arrays import Batches
from flowloom.session import new_work_folder
from flowloom.sources.files import Folder

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_initialized_contexts = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to size-limited Arrow batches using `mapInArrow`."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def batch_column(
    func: Callable[..., pa.Array], return_type: str, *cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF over size-limited batches, evaluating each row only once."""
    prepare_session(SparkSession.active())
    # Catalyst would inline a deterministic UDF into every filter on its result.
    return arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()(
        *cols
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless already configured.

    The limit stays set on the session because results are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    package = Path(__file__).parents[1]
    # If the package is not a directory, it was already submitted as an archive.
    if package.is_dir() and spark.sparkContext not in _initialized_contexts:
        folder = Folder(spark, new_work_folder(spark, "code"))
        name = f"{package.name}-tasks.zip"
        folder.write_bytes(name, _zip_package(package))
        spark.sparkContext.addPyFile(folder / name)
        _initialized_contexts.add(spark.sparkContext)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri).replace(" ", "%20"))


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    return buffer.getvalue()
