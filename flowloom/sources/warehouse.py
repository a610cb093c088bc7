"""All state persisted between job runs, under one root folder."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowloom import schemas
from flowloom.settings import RESEARCH_KEYWORDS
from flowloom.sources.files import Folder
from flowloom.sources.pair_summary import PairSummary
from flowloom.sources.summary_files import SummaryCache
from flowloom.sources.tables import AppendTable, CsvTable, GroupedTable, Table

KEYWORDS_FILE = "keywords.json"


class Warehouse:
    """The stored tables and published files.

    `history` and `ledger` optionally seed the warehouse from existing tables. They are read-only;
    all changes are written under `root`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self.registry = Table(spark, f"{root}/registry", schemas.REGISTRY)
        self.history = GroupedTable(
            spark,
            f"{root}/history",
            schemas.HISTORY,
            schemas.ROUTER_DAY,
            partition_by=["capture_day"],
            initial=history,
        )
        self.ledger = AppendTable(
            spark, f"{root}/ledger", schemas.LEDGER, initial=ledger
        )
        self.pair_summary = PairSummary(spark, f"{root}/pair_summary")
        self.quarantine = GroupedTable(
            spark, f"{root}/quarantine", schemas.QUARANTINED_LINES, ["file_name"]
        )
        self.registry_csv = CsvTable(
            spark, f"{root}/registry_csv", schemas.REGISTRY_EXPORT
        )
        self.summaries = SummaryCache(spark, f"{root}/summaries")
        self.site = f"{root}/site"

    @property
    def tables(self) -> list[Table]:
        ingestion_tables = [
            self.history,
            self.ledger,
            self.pair_summary.tallies,
            self.quarantine,
        ]
        return [self.registry, self.registry_csv, *ingestion_tables]

    def keywords(self) -> Sequence[str]:
        """Return the research keywords configured for all jobs, or the defaults if none are set."""
        folder = Folder(self.spark, self.root)
        if not folder.exists(KEYWORDS_FILE):
            return RESEARCH_KEYWORDS
        return json.loads(folder.read_text(KEYWORDS_FILE))

    def set_keywords(self, keywords: Sequence[str]) -> None:
        if isinstance(keywords, str) or not all(keywords):
            raise ValueError("give a list of keywords, none of them empty")
        keywords_json = json.dumps(list(keywords), ensure_ascii=False)
        Folder(self.spark, self.root).write_text(KEYWORDS_FILE, keywords_json)
