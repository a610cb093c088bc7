"""Entry points for the end-to-end pipeline from captures to the published matrix."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from flowloom.days import DayRange, today
from flowloom.operators.matrix import MatrixOptions
from flowloom.operators.summaries import SummaryOptions
from flowloom.plans.history import (
    compare_histories,
    build_ledger_entries,
    load_router_days,
    update_pair_summary,
)
from flowloom.plans.publish import publish_from_warehouse
from flowloom.plans.registry import store_registry
from flowloom.plans.summarize import Summarizer, SummaryRun
from flowloom.schemas import ROUTER_DAY
from flowloom.sources.captures import Captures, open_captures
from flowloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunResult:
    """The published `cells` and a status `report` covering each requested router-day."""

    cells: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class CaptureJobs:
    """The jobs for one deployment. Each is safe to rerun, even after a failure at any point.

    Attributes:
        warehouse: Storage for the results and the research keywords.
        base: The folder of stored captures, or an open `Captures` instance.
        public: The lines of the public registry file.
        private: The lines of the private registry file, if any.
        load_date: The date to record in the ledger.
    """

    warehouse: Warehouse
    base: str | Captures
    public: DataFrame
    private: DataFrame | None = None
    summary_options: SummaryOptions = SummaryOptions()
    matrix_options: MatrixOptions = MatrixOptions()
    load_date: date = field(default_factory=today)

    def run_day(self, day: date, routers: Sequence[str]) -> RunResult:
        """Load one day and publish the matrix for the full history."""
        return self.run_days(DayRange.day(day), routers)

    def backfill_month(
        self, year: int, month: int, routers: Sequence[str]
    ) -> RunResult:
        """Load a month in a single pass over its captures, then publish the matrix once."""
        return self.run_days(DayRange.month(year, month), routers)

    def run_days(self, days: DayRange, routers: Sequence[str]) -> RunResult:
        report = self.load_days(days, routers)
        return RunResult(self.publish(), report)

    def load_days(
        self, days: DayRange, routers: Sequence[str], skip_recorded: bool = False
    ) -> DataFrame:
        """Write missing summaries, load those not yet in the ledger, and return the report.

        With `skip_recorded`, router-days in the ledger also skip summarising; useful on restart.
        """
        if not routers or isinstance(routers, str):
            raise ValueError("give a list of at least one router")
        run = self.summarize(days, routers, skip_recorded=skip_recorded)
        self.load(run)
        return run.report

    def redo_days(
        self, days: DayRange, routers: Sequence[str] | None = None
    ) -> DataFrame:
        """Recompute and reload the summaries for `days`, even if they are already in the ledger.

        Returns every router-day in the history with the `action` taken and its size before and
        after. The matrix is not republished until the next run.
        """
        before = self.warehouse.history.read()
        run = self.summarize(days, routers, force=True)
        self.load(run)
        action = (
            when(col("status").isNull(), "kept")
            .when(col("old_rows") > 0, "replaced")
            .otherwise("added")
        )
        changes = compare_histories(before, self.warehouse.history.read())
        return run.loadable.join_to(changes, ROUTER_DAY, "left").select(
            *ROUTER_DAY,
            action.alias("action"),
            "old_rows",
            "old_ibyt",
            "new_rows",
            "new_ibyt"
        )

    def rebuild(self) -> RunResult:
        """Run a full refresh from all captures, dropping days whose captures no longer exist.

        Only the warehouse's keywords are preserved, since they are configuration.
        """
        self.warehouse.summaries.discard(lit(True))
        run = self.summarize(force=True)
        store_registry(self.warehouse, self.public, self.private)
        stored_rows = self.warehouse.history.replace(run.rows())
        self.warehouse.ledger.replace(
            build_ledger_entries(run.loadable.rows, stored_rows, self.load_date)
        )
        update_pair_summary(self.warehouse)
        return RunResult(self.publish(), run.report)

    def captures(self) -> Captures:
        is_open = isinstance(self.base, Captures)
        return self.base if is_open else open_captures(self.warehouse.spark, self.base)

    def summarize(
        self,
        days: DayRange | None = None,
        routers: Sequence[str] | None = None,
        **flags: bool
    ) -> SummaryRun:
        """Write summary files into the warehouse without loading them; see `Summarizer`."""
        cache = self.warehouse.summaries
        ledger = self.warehouse.ledger.read()
        summarizer = Summarizer(
            self.captures(), cache, self.summary_options, ledger, **flags
        )
        return summarizer.run(routers, days)

    def load(self, run: SummaryRun) -> None:
        """Load the run's loadable router-days, if any, and bring the pair summary up to date."""
        if run.loadable_days:
            load_router_days(
                self.warehouse, run.loadable.rows, run.rows(), self.load_date
            )
        update_pair_summary(self.warehouse)

    def publish(self) -> DataFrame:
        """Publish the matrix for all loaded data, building the registry only if it is missing."""
        if not self.warehouse.registry.exists():
            store_registry(self.warehouse, self.public, self.private)
        return publish_from_warehouse(self.warehouse, self.matrix_options)
