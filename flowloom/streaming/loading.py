"""Streaming versions of the two pipeline stages: loading summaries and publishing the matrix."""

from pyspark.sql import DataFrame, SparkSession

from flowloom.days import today
from flowloom.operators.matrix import MatrixOptions, traffic_matrix
from flowloom.operators.pairs import summarize_pairs
from flowloom.operators.registry import Registry
from flowloom.plans.history import load_deliveries
from flowloom.schemas import AS_PAIR, PAIR_SUMMARY
from flowloom.sources.site import is_published, read_site, write_site
from flowloom.sources.warehouse import Warehouse
from flowloom.streaming.job import StreamJob
from flowloom.streaming.totals import RunningTotals


class SummaryLoader(StreamJob):
    """Loads files from `watch_deliveries` into a warehouse and updates its pair summary.

    The ledger tracks loaded files, so loading is idempotent even if the checkpoint is lost.
    """

    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.root}/inbox_watch")
        self.warehouse = warehouse

    def store(self, batch: DataFrame, batch_id: int) -> None:
        load_deliveries(self.warehouse, batch, today())

    def result(self) -> DataFrame:
        return self.warehouse.pair_summary.read()


class LiveMatrix(RunningTotals):
    """Publishes the matrix to `<folder>/site` after every batch of history rows.

    Totals are keyed by AS pair rather than by node, so when an institution gains or loses its node,
    all of its historical bytes are reassigned too.
    """

    schema = PAIR_SUMMARY
    key = AS_PAIR

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry,
        options: MatrixOptions,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.options = options
        self.site = f"{folder}/site"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return summarize_pairs(stream_df)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch)
        write_site(self._cells(), self.site)

    def result(self) -> DataFrame:
        """Return the published matrix cells, or a zero-traffic matrix before the first batch."""
        if is_published(self.spark, self.site):
            return read_site(self.spark, self.site)
        return self._cells()

    def _cells(self) -> DataFrame:
        return traffic_matrix(self.totals.read(), self.registry, self.options)
