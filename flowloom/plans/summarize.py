"""Job that aggregates captures into one summary file per router and day."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from flowloom.days import DayRange
from flowloom.functions.file_names import summary_file_name
from flowloom.operators.captures import FOLDER_DAY, fill_missing_router_days
from flowloom.operators.lookup import LookupTable
from flowloom.operators.summaries import SummaryOptions, summarize
from flowloom.sources.captures import Captures
from flowloom.sources.summary_files import SummaryCache

log = logging.getLogger(__name__)

# Possible statuses of a requested router-day, in order of precedence.
MISSING = "missing"
NO_FIRST_SLOT = "no_first_slot"
ALREADY_LOADED = "already_loaded"
ALREADY_WRITTEN = "already_written"
WRITTEN = "written"

SKIPPED = (MISSING, NO_FIRST_SLOT)
LOADABLE = (ALREADY_WRITTEN, WRITTEN)


@dataclass(frozen=True)
class SummaryRun:
    """The result of summarising a set of router-days."""

    plan: LookupTable
    cache: SummaryCache
    loadable_days: frozenset[date]

    @property
    def report(self) -> DataFrame:
        """One row per requested router-day, with `file_name`, captured `records` and `status`."""
        return self.plan.rows

    @property
    def loadable(self) -> LookupTable:
        """The router-days that have a complete summary file and are not marked as loaded."""
        return self.plan.view(lambda df: df.where(col("status").isin(*LOADABLE)))

    def rows(self) -> DataFrame:
        """Read the summary files of the loadable router-days."""
        return self.cache.read(self.loadable, self.loadable_days)


@dataclass(frozen=True)
class Summarizer:
    """Writes summary files missing from the cache, for any number of router-days in one pass.

    Incomplete router-days are reported and skipped.

    Attributes:
        ledger: Already loaded files. They are still written but are not marked as loadable.
        skip_recorded: Whether to also skip writing the files listed in the ledger.
        force: Whether to write every complete router-day and mark it as loadable, ignoring the
            cache and ledger.
    """

    captures: Captures
    cache: SummaryCache
    options: SummaryOptions = SummaryOptions()
    ledger: DataFrame | None = None
    skip_recorded: bool = False
    force: bool = False

    def run(
        self, routers: Sequence[str] | None = None, days: DayRange | None = None
    ) -> SummaryRun:
        """Summarise the given routers and days; None means all."""
        router_days = self.captures.router_days(routers, days).rows
        if days is not None:
            router_days = fill_missing_router_days(
                router_days, days, self.captures.routers if routers is None else routers
            )
        return self.run_for(router_days)

    def run_for(self, router_days: DataFrame) -> SummaryRun:
        """Summarise rows of `Captures.router_days`. A null `folder` means there are no captures."""
        plan = LookupTable.of(self._decide(router_days))
        days_by_status = plan.rows.groupBy("router", "status", "is_due").agg(
            collect_set("capture_day")
        )
        pending_days, loadable_days = set(), set()
        for router, status, is_due, days in sorted(days_by_status.collect()):
            pending_days.update(days if is_due else ())
            loadable_days.update(days if status in LOADABLE else ())
            if status in SKIPPED:
                message = "%s: skipped as %s on %d day(s) from %s to %s"
                log.warning(message, router, status, len(days), min(days), max(days))
        if pending_days:
            pending = plan.view(lambda df: df.where("is_due"))
            flows = self.captures.read(
                pending, DayRange(min(pending_days), max(pending_days))
            )
            self.cache.write(summarize(flows, self.options), pending.rows)
        return SummaryRun(plan, self.cache, frozenset(loadable_days))

    def _decide(self, router_days: DataFrame) -> DataFrame:
        """Assign each router-day a `status` and set `is_due` if its file needs to be written."""
        plan = router_days.withColumn("file_name", summary_file_name())
        files_by_flag = (
            {}
            if self.force
            else {"is_recorded": self.ledger, "is_cached": self.cache.names()}
        )
        for flag in ("is_recorded", "is_cached"):
            if files_by_flag.get(flag) is None:
                plan = plan.withColumn(flag, lit(False))
            else:
                flagged_files = (
                    files_by_flag[flag]
                    .select("file_name")
                    .distinct()
                    .withColumn(flag, lit(True))
                )
                plan = plan.join(flagged_files, "file_name", "left").fillna(
                    {flag: False}
                )
        status = (
            when(col("folder").isNull(), MISSING)
            .when(~self.options.is_ready(), NO_FIRST_SLOT)
            .when(col("is_recorded"), ALREADY_LOADED)
            .when(col("is_cached"), ALREADY_WRITTEN)
            .otherwise(WRITTEN)
        )
        statuses_to_write = (
            [WRITTEN] if self.skip_recorded else [WRITTEN, ALREADY_LOADED]
        )
        is_due = (status.isin(statuses_to_write) & ~col("is_cached")).alias("is_due")
        return plan.select(
            *FOLDER_DAY, "file_name", "records", status.alias("status"), is_due
        )
