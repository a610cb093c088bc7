"""Write text and CSV files with custom file names from the executors."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_csv

from flowloom.session import get_shuffle_partitions
from flowloom.sources.files import Folder

PARALLEL_RENAMES = 8

# Standard CSV that round-trips strings: doubled quotes, no trimming, "" distinct from null.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READING = {**CSV_DIALECT, "header": "true", "multiLine": "true", "nullValue": "\0"}


def write_text_files(df: DataFrame, path: str) -> None:
    """Write one file per `file_name` under `path`, with its `line_text` sorted by `line_no`.

    All files are written to a staging folder first, so readers never see a partial file.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    # The output is many small files, so set the parallelism explicitly rather than by data size.
    num_tasks = get_shuffle_partitions(spark)
    sorted_df = df.repartition(num_tasks, "file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    writer = sorted_df.select("file_name", "line_text").write.partitionBy("file_name")

    with folder.staging() as staging:

        def publish_partition(partition: str) -> None:
            file_name = unquote(partition.removeprefix("file_name="))
            if "/" in file_name:
                raise ValueError(f"not a plain file name: {file_name!r}")
            (part_file,) = folder.names(f"{staging}/{partition}")
            folder.publish(f"{staging}/{partition}/{part_file}", file_name)

        writer.option("maxRecordsPerFile", 0).text(folder / staging, compression="none")
        with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
            list(pool.map(publish_partition, folder.names(staging, "file_name=")))


def write_csv_files(
    files_df: DataFrame,
    df: DataFrame,
    header: Sequence[str],
    fields: Sequence[Column],
    path: str,
) -> None:
    """Write one CSV per `file_name` in `files_df`: a header, then `fields` sorted by `line_no`."""
    headers_df = files_df.select("file_name", lit(",".join(header)).alias("line_text"))
    csv_line = to_csv(struct(*fields), CSV_DIALECT).alias("line_text")
    body_df = df.select("file_name", "line_no", csv_line)
    write_text_files(body_df.unionByName(headers_df, allowMissingColumns=True), path)
