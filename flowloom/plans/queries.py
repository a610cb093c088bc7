"""Run the batch jobs on a dataset folder. Each writes to a new path under the shared folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowloom.days import DayRange
from flowloom.operators.matrix import matrix_rows
from flowloom.operators.summaries import (
    SUMMARY_COLUMNS,
    SummaryOptions,
    filter_ready_flows,
    summarize,
)
from flowloom.plans.daily import CaptureJobs
from flowloom.plans.history import (
    ledger_overview,
    load_deliveries,
    merge_into_pair_summary,
    refresh_pair_summary,
    deduplicate_history,
)
from flowloom.plans.publish import publish_matrix
from flowloom.plans.registry import upsert_corrections, store_registry
from flowloom.plans.summarize import Summarizer
from flowloom.plans.validate import quarantine_invalid_flows
from flowloom.reports.registry_audit import retagging_effect
from flowloom.schemas import AS_PAIR, CONNECTION, ROUTER_DAY
from flowloom.session import new_work_folder
from flowloom.settings import HOME_COUNTRIES, OPERATOR_AS
from flowloom.sources.captures import read_captures, store_captures
from flowloom.sources.dataset import Dataset
from flowloom.sources.summary_files import SummaryCache
from flowloom.sources.warehouse import Warehouse

# Research keywords that produce fewer false positives than the defaults.
OWN_KEYWORDS = (
    "Universi",
    "Research",
    "Institute",
    "College",
    "Laborator",
    "Polytechnic",
    "Hochschule",
    "Academy",
    "Observatory",
    "Synchrotron",
    "Telescope",
    "Supercomputer",
    "Réseau",
    "研究所",
)


def create_capture_jobs(dataset: Dataset, warehouse: Warehouse) -> CaptureJobs:
    """Create jobs for `warehouse` from the dataset's flows, registry files and pinned labels."""
    return CaptureJobs(
        warehouse,
        dataset.captures,
        dataset.public,
        dataset.private,
        matrix_options=dataset.matrix_options(),
    )


def scan_flows(
    spark: SparkSession,
    data_dir: str,
    routers: Sequence[str] = ("bdr1.velm", "bdr2.velm", "pe1.tarn"),
    days: DayRange = DayRange(date(2024, 2, 1), date(2024, 2, 7)),
) -> DataFrame:
    """Write the flows partitioned by router and day, then read back the selected partitions."""
    captures_dir = new_work_folder(spark, "captures")
    store_captures(Dataset(spark, data_dir).flows, captures_dir)
    return read_captures(spark, captures_dir, routers, days).select(
        *ROUTER_DAY, "slot", "ts", "te", *CONNECTION, "ra", *AS_PAIR, "ipkt", "ibyt"
    )


def validate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with exporter faults and count validation results per router-day."""
    flows = Dataset(spark, data_dir).flows
    return quarantine_invalid_flows(flows, new_work_folder(spark, "validated"))


def summarize_router_days(
    spark: SparkSession,
    data_dir: str,
    routers: Sequence[str] | None = None,
    days: DayRange | None = None,
) -> DataFrame:
    """Write one summary file per complete router-day and return the rows that the files hold."""
    cache = SummaryCache(spark, new_work_folder(spark, "summaries"))
    run = Summarizer(Dataset(spark, data_dir).captures, cache).run(routers, days)
    return run.rows().select(*SUMMARY_COLUMNS, "place")


def interface_filtered_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily summaries using only each router's allowlisted incoming interfaces."""
    dataset = Dataset(spark, data_dir)
    return summarize(
        filter_ready_flows(dataset.flows),
        SummaryOptions(interfaces=dataset.interface_filters),
    )


def load_ledger(
    spark: SparkSession, data_dir: str, load_date: date = date(2024, 3, 4)
) -> DataFrame:
    """Load the delivered summaries and list every file in the updated ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.continued_warehouse()
    new_entries = load_deliveries(warehouse, dataset.summary_lines, load_date)
    return ledger_overview(warehouse.ledger.read(), new_entries)


def rebuild_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full history to one row per directed AS pair and store the result."""
    return refresh_pair_summary(Dataset(spark, data_dir).continued_warehouse())


def merge_pair_summary(
    spark: SparkSession, data_dir: str, first_new_day: date = date(2024, 1, 1)
) -> DataFrame:
    """Store the pair summary for days before `first_new_day`, then merge the rest as one batch."""
    history = Dataset(spark, data_dir).history
    is_new = col("capture_day") >= first_new_day
    warehouse = Warehouse(
        spark, new_work_folder(spark, "warehouse"), history.where(~is_new)
    )
    refresh_pair_summary(warehouse)
    return merge_into_pair_summary(
        warehouse, history.where(is_new), f"from-{first_new_day}"
    )


def merge_private_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the public registry, upsert the private corrections and return the changes."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    store_registry(warehouse, dataset.public)
    return upsert_corrections(warehouse, dataset.private)


def apply_own_keywords(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = OWN_KEYWORDS
) -> DataFrame:
    """Replace the research keywords for all later runs and report the effect on research traffic."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    before = store_registry(warehouse, dataset.public, dataset.private)
    warehouse.set_keywords(keywords)
    after = store_registry(warehouse, dataset.public, dataset.private)
    return retagging_effect(before, after, dataset.history)


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows from files that were loaded twice, and reconcile with the ledger."""
    return deduplicate_history(Dataset(spark, data_dir).continued_warehouse())


def publish_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the institution-to-institution matrix for the full history; return its cells."""
    dataset = Dataset(spark, data_dir)
    site_dir = new_work_folder(spark, "site")
    return publish_matrix(
        dataset.history, dataset.registry, dataset.matrix_options(), site_dir
    )


def research_matrix(
    spark: SparkSession,
    data_dir: str,
    home: Sequence[str] = HOME_COUNTRIES,
    operator_as: int = OPERATOR_AS,
) -> DataFrame:
    """Publish research traffic to or from `home` countries, excluding the operator as a sender."""
    dataset = Dataset(spark, data_dir)
    options = dataset.matrix_options(
        research_only=True, countries=home, excluded_senders=[operator_as]
    )
    return publish_matrix(
        dataset.history, dataset.registry, options, new_work_folder(spark, "site")
    )


def download_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matrix with receivers as rows; return each row with its total."""
    dataset = Dataset(spark, data_dir)
    site_dir = new_work_folder(spark, "site")
    cells = publish_matrix(
        dataset.history,
        dataset.registry,
        dataset.matrix_options(),
        site_dir,
        by_receiver=True,
    )
    return matrix_rows(cells).withColumnRenamed("bytes", "received")


def run_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 5)
) -> DataFrame:
    """Load one day for all routers into the history and republish the matrix."""
    dataset = Dataset(spark, data_dir)
    return (
        create_capture_jobs(dataset, dataset.continued_warehouse())
        .run_day(day, dataset.captures.routers)
        .cells
    )


def backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2
) -> DataFrame:
    """Backfill one month of history for all routers and republish the matrix."""
    dataset = Dataset(spark, data_dir)
    jobs = create_capture_jobs(dataset, dataset.continued_warehouse())
    return jobs.backfill_month(year, month, dataset.captures.routers).cells


def redo_loaded_days(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = DayRange(date(2024, 1, 29), date(2024, 2, 7)),
) -> DataFrame:
    """Reprocess a date range and report the resulting changes to the history."""
    dataset = Dataset(spark, data_dir)
    return create_capture_jobs(dataset, dataset.continued_warehouse()).redo_days(days)


def rebuild_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the registry, summaries, history and matrix from scratch using the raw captures."""
    dataset = Dataset(spark, data_dir)
    return create_capture_jobs(dataset, dataset.empty_warehouse()).rebuild().cells
