"""End-to-end streaming pipeline, from incoming capture files to the published matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, collect_set, xxhash64
from pyspark.sql.streaming import StreamingQuery

from flowloom.days import DayRange
from flowloom.operators.captures import FOLDER_DAY
from flowloom.plans.daily import CaptureJobs
from flowloom.plans.discard import delete_router_days
from flowloom.plans.importing import import_files
from flowloom.plans.summarize import Summarizer
from flowloom.schemas import CAPTURE_FILE, DATE, LONG, ROUTER_DAY, TEXT, build_schema
from flowloom.session import release, materialize_with_metric, write_through
from flowloom.sources.capture_files import RouterFolders
from flowloom.sources.captures import Archive, ArchivedCaptures
from flowloom.sources.site import is_published, read_site
from flowloom.sources.tables import KeyedTable
from flowloom.streaming.job import StreamJob

FOLLOWED_DAYS = build_schema(
    ("router folder", TEXT), ("capture_day", DATE), ("deliveries", LONG)
)


class CaptureFollower(StreamJob):
    """Ingests files from `folders.watch()` into the `jobs.base` archive and reprocesses their days.

    Change detection is independent of the batch. The `followed` table stores a hash of the
    deliveries that each router-day was last summarised from. It is written last, so any run
    completes the work of an interrupted one.

    Spark's file source tracks files by path, so overwriting one does not trigger a batch. The job
    checks for overwritten files on every start, and whenever a file has appeared since the last
    listing. The batches of a backlog therefore share a single directory listing.
    """

    output_mode = "append"

    def __init__(self, jobs: CaptureJobs, folders: RouterFolders):
        super().__init__(jobs.warehouse.spark, f"{jobs.warehouse.root}/capture_watch")
        self.jobs = jobs
        self.folders = folders
        self.archive = Archive(self.spark, jobs.base)
        self.followed = KeyedTable(
            self.spark, f"{self.folder}/followed", FOLLOWED_DAYS, ROUTER_DAY
        )
        self._listed: DataFrame | None = None

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if self.archive.catalog.exists():
            self._take_in(self._known_files())
        return super().start(stream_df, interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.archive.catalog.exists() and self._has_unlisted(batch):
            batch = batch.unionByName(self._known_files())
        self._take_in(batch)

    def result(self) -> DataFrame:
        """Return the published matrix cells, or a zero-traffic matrix before the first capture."""
        site = self.jobs.warehouse.site
        if is_published(self.spark, site):
            return read_site(self.spark, site)
        return self.jobs.publish()

    def waiting(self) -> DataFrame:
        """Return the router-days that have `records` but are still missing their first capture."""
        days = ArchivedCaptures(self.archive).router_days().rows
        return days.where(~self.jobs.summary_options.is_ready()).select(
            *ROUTER_DAY, "records"
        )

    def _has_unlisted(self, files: DataFrame) -> bool:
        return (
            self._listed is None
            or not files.join(self._listed, "uri", "left_anti").isEmpty()
        )

    def _known_files(self) -> DataFrame:
        """Refresh the directory listing and return the files already in the archive catalog."""
        previous_listing, self._listed = self._listed, write_through(
            self.folders.files()
        )
        if previous_listing is not None:
            release(previous_listing)
        return self._listed.join(
            self.archive.catalog.read(), CAPTURE_FILE.names, "semi"
        )

    def _take_in(self, files: DataFrame) -> None:
        import_files(self.archive, self.folders, files)
        captures = ArchivedCaptures(self.archive)
        changed_days, count = materialize_with_metric(
            self._changed_days(captures), F.count("*")
        )
        if count:
            self._forget_former_folders(changed_days)
            cache = self.jobs.warehouse.summaries
            options = self.jobs.summary_options
            self.jobs.load(
                Summarizer(captures, cache, options, force=True).run_for(changed_days)
            )
            self.jobs.publish()
            self.followed.upsert(changed_days)
        release(changed_days)

    def _changed_days(self, captures: ArchivedCaptures) -> DataFrame:
        """Return changed router-days with `former_folder`. `folder` is null if none is used now."""
        deliveries_hash = bit_xor(xxhash64("folder", "slot", "batch")).alias(
            "deliveries"
        )
        hashes = captures.catalog.groupBy(*FOLDER_DAY).agg(deliveries_hash)
        previous = self.followed.read().withColumnsRenamed(
            {"folder": "former_folder", "deliveries": "former_deliveries"}
        )
        current = captures.router_days().join_to(hashes, FOLDER_DAY)
        joined = current.join(previous, list(ROUTER_DAY), "full")
        return joined.where("deliveries IS DISTINCT FROM former_deliveries")

    def _forget_former_folders(self, changed_days: DataFrame) -> None:
        """Delete stale days: a router's first `ipv4` capture invalidates its root folder's data."""
        routers, first_day, last_day = (
            changed_days.where(
                "former_folder IS NOT NULL AND former_folder IS DISTINCT FROM folder"
            )
            .agg(collect_set("router"), F.min("capture_day"), F.max("capture_day"))
            .first()
        )
        if routers:
            delete_router_days(
                self.jobs.warehouse, DayRange(first_day, last_day), routers
            )
