"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap file listing parallelism to avoid one task per path, unless already configured.

    The setting is left on the session because streams list files on every micro-batch.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        max_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_TASKS_SETTING, str(max_tasks))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A Hadoop FileSystem wrapper for a folder that may not exist. Methods take relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._locate("").getFileSystem(self._settings)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._locate("")).toUri().getPath()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._locate(name))

    def names(self, subfolder: str = "", prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`, or [] if the folder is missing."""
        pattern = self._path_class(literal_path(f"{self / subfolder}/{prefix}") + "*")
        return sorted(
            status.getPath().getName() for status in self._files.globStatus(pattern)
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._locate(name), False).close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file. Readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, overwriting any existing file."""
        source = self._locate(temp_name)
        target = self._locate(name)
        if "/" in name:
            self._files.mkdirs(target.getParent())
        if self._files.rename(source, target):
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(source, target, options)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a staging folder that is hidden from Spark and deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_class(self / name)
