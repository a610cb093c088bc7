"""Read and write the chord diagram's matrix and label files. Label i names row and column i."""

import csv
import io
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    from_json,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)

from flowloom.operators.matrix import matrix_rows
from flowloom.schemas import CELLS
from flowloom.sources.files import Folder
from flowloom.sources.text_files import CSV_READING

MATRIX_FILE = "matrix.json"
LABELS_FILE = "institutions.csv"


def write_site(cells_df: DataFrame, path: str) -> None:
    """Overwrite the matrix and label files.

    Collects one row per node to the driver; the matrix options bound the node count.
    """
    rows = sorted(matrix_rows(cells_df).collect(), key=lambda row: row.idx)
    labels = io.StringIO()
    csv.writer(labels, lineterminator="\n").writerows(
        [["name"], *([row.label] for row in rows)]
    )
    site_folder = Folder(cells_df.sparkSession, path)
    site_folder.write_text(MATRIX_FILE, json.dumps([row.cells for row in rows]))
    site_folder.write_text(LABELS_FILE, labels.getvalue())


def is_published(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).exists(LABELS_FILE)


def read_site(spark: SparkSession, path: str) -> DataFrame:
    """Read the published matrix cells. Fails if the two files have different node counts."""
    matrix_df = spark.read.text(f"{path}/{MATRIX_FILE}", wholetext=True).select(
        from_json("value", "array<array<bigint>>", {"mode": "FAILFAST"}).alias("matrix")
    )
    names_df = (
        spark.read.options(**CSV_READING)
        .schema("name string")
        .csv(f"{path}/{LABELS_FILE}")
    )
    lines_df = names_df.select(
        struct(monotonically_increasing_id(), "name").alias("line")
    )
    site_df = lines_df.unionByName(matrix_df, allowMissingColumns=True).agg(
        sort_array(collect_list("line"))["name"].alias("labels"),
        first("matrix", ignorenulls=True).alias("matrix"),
    )
    validated_matrix = when(size("labels") == size("matrix"), col("matrix")).otherwise(
        raise_error(f"{MATRIX_FILE} and {LABELS_FILE} in {path} differ in length")
    )
    return (
        site_df.select("labels", posexplode(validated_matrix).alias("src_idx", "row"))
        .select("labels", "src_idx", posexplode("row").alias("dst_idx", "bytes"))
        .withColumns(
            {side: col("labels")[col(f"{side}_idx")] for side in ("src", "dst")}
        )
        .select(*CELLS.names)
    )
