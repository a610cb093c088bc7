"""A network operator's input tables, each stored as `<name>.parquet` (a file or a folder)."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowloom import schemas
from flowloom.operators.matrix import MatrixOptions
from flowloom.operators.registry import Registry
from flowloom.session import new_work_folder
from flowloom.sources.captures import Captures, open_captures
from flowloom.sources.warehouse import Warehouse


class Dataset:
    """Read-only access to a folder of input tables, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @cached_property
    def flows(self) -> DataFrame:
        return self._read("flows", schemas.FLOWS)

    @cached_property
    def edge_flows(self) -> DataFrame:
        return self._read("edge_flows", schemas.FLOWS)

    @cached_property
    def history(self) -> DataFrame:
        return self._read("flow_history", schemas.HISTORY)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("loaded_files", schemas.LEDGER)

    @cached_property
    def summary_lines(self) -> DataFrame:
        return self._read("summary_lines", schemas.SUMMARY_LINES)

    @cached_property
    def public(self) -> DataFrame:
        return self._read("as_public", schemas.REGISTRY_LINES)

    @cached_property
    def private(self) -> DataFrame:
        return self._read("as_private", schemas.REGISTRY_LINES)

    @cached_property
    def interface_filters(self) -> DataFrame:
        return self._read("interface_filters", schemas.INTERFACE_FILTERS)

    @cached_property
    def registry(self) -> Registry:
        return Registry.build(self.public, self.private)

    @cached_property
    def pinned(self) -> list[str]:
        """The pinned labels in order. Safe to collect: this curated list fits in one diagram."""
        rows = self._read("pinned_institutions", schemas.PINNED).collect()
        return [label for _, label in sorted(rows)]

    @cached_property
    def captures(self) -> Captures:
        return open_captures(self.spark, self.path("flows"))

    def matrix_options(self, **choices) -> MatrixOptions:
        return MatrixOptions(pinned=self.pinned, **choices)

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the session's shared folder."""
        return Warehouse(self.spark, new_work_folder(self.spark, "warehouse"))

    def continued_warehouse(self) -> Warehouse:
        """Create a warehouse seeded with this dataset's history and ledger."""
        root = new_work_folder(self.spark, "warehouse")
        return Warehouse(self.spark, root, self.history, self.ledger)
