"""Job that ingests capture files from the router folders into the archive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from flowloom.operators.lines import GOOD, IGNORED, judge_capture_lines
from flowloom.operators.literals import create_literal_df
from flowloom.operators.lookup import LookupTable
from flowloom.operators.ranking import top_n_per_group
from flowloom.schemas import ARCHIVED_CAPTURES, CAPTURE_FILE, TEXT
from flowloom.session import (
    release,
    with_tuning,
    materialize_with_metric,
    write_through,
)
from flowloom.sources.capture_files import RouterFolders
from flowloom.sources.captures import Archive

log = logging.getLogger(__name__)

BAD_PATH = "bad_path"

# Spark's default file open cost of 4 MB would pack only a few small captures into each task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def import_files(
    archive: Archive, folders: RouterFolders, files: DataFrame | None = None
) -> DataFrame:
    """Archive each capture's latest delivery and return the new catalog entries.

    `files` is a subset of `folders.files()` and defaults to all of them. A capture is reimported
    only if its file is newer than the archived one, or has the same timestamp but a different size,
    so import order does not matter. Invalid lines and paths go to the archive's quarantine. The
    catalog is updated last, so after a failure the same files are simply imported again.
    """
    files = write_through(folders.files() if files is None else files)
    _quarantine_invalid_paths(archive, files.where("capture_day IS NULL"))
    pending_files, count = materialize_with_metric(
        _find_pending_files(archive, files), F.count("*")
    )
    if not count:
        return create_literal_df(archive.spark, [], ARCHIVED_CAPTURES)
    file_lookup = LookupTable.of_stored(
        pending_files.select("uri", "file_name", *CAPTURE_FILE.names)
    )
    lines = file_lookup.join_to(folders.lines(pending_files), "uri").drop("uri")
    with with_tuning(folders.spark, SMALL_FILE_SETTINGS):
        validated_lines = write_through(judge_capture_lines(lines))
    invalid_lines = validated_lines.where(~col("verdict").isin(GOOD, IGNORED))
    archive.quarantine.replace_groups(
        pending_files, invalid_lines.withColumnRenamed("verdict", "reason")
    )
    entries = archive.replace(
        pending_files, validated_lines.where(col("verdict") == GOOD)
    )
    release(files, pending_files, validated_lines)
    return entries


def _find_pending_files(archive: Archive, files: DataFrame) -> DataFrame:
    newest_first = [desc("delivered_at"), desc("uri")]
    latest = top_n_per_group(
        files.where("capture_day IS NOT NULL"), 1, newest_first, CAPTURE_FILE.names
    )
    archived = archive.catalog.read().withColumnRenamed("delivered_at", "held_since")
    is_modified = (
        "delivered_at > held_since OR delivered_at = held_since AND size != checksum"
    )
    return (
        latest.join(archived, CAPTURE_FILE.names, "left")
        .where(f"held_since IS NULL OR {is_modified}")
        .selectExpr(
            *CAPTURE_FILE.names,
            "uri",
            "path file_name",
            "delivered_at",
            "size checksum",
        )
    )


def _quarantine_invalid_paths(archive: Archive, invalid_files: DataFrame) -> None:
    file_names = invalid_files.select(col("path").alias("file_name")).distinct()
    unreported = file_names.join(archive.quarantine.read(), "file_name", "left_anti")
    quarantine_cols = {"reason": lit(BAD_PATH), "line_text": lit(None).cast(TEXT)}
    rows, count = materialize_with_metric(
        unreported.withColumns(quarantine_cols), F.count("*")
    )
    if count:
        archive.quarantine.replace_groups(rows, rows)
        log.warning(
            "%d path(s) are not those of captures; the quarantine lists them", count
        )
