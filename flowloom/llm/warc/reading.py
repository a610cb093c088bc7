"""Read `.warc.zst` files into a DataFrame of records."""

import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.llm.arrays import Batches
from flowloom.llm.tasks import BATCH_BYTES, resolve_uri, map_batches
from flowloom.llm.warc.frames import ArchiveError, decode_frames
from flowloom.llm.warc.records import parse_record

MAX_RECORD_BYTES = 2**28

# Approximate per-row overhead on top of the record itself.
ROW_BYTES = 256

RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string,"
    " refers_to string, payload_digest string, payload_bytes long, headers map<string,string>,"
    " payload binary, error string"
)


def read_archives(
    spark: SparkSession,
    paths: str | Sequence[str],
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives at `paths` (files, directories or globs), returning one row per record.

    Spark distributes the files across tasks, which stream them, so files can be any size.
    Checksums, required headers, lengths and digests are validated. Invalid records populate only
    `archive`, `offset` and `error`. Records whose payload exceeds `max_record_bytes` are still
    validated and populate every column except `payload`, with the reason in `error`. Revisit
    records have a null `payload`; their digest and size describe the referenced payload. Empty
    files produce no rows, and records are not deduplicated.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(path_batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive_uri in (
            uri for batch in path_batches for uri in batch[0].to_pylist()
        ):
            for row, size in _read_records(archive_uri, max_record_bytes):
                rows.append(row)
                buffered_bytes += size + ROW_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(
        paths if isinstance(paths, str) else list(paths)
    )
    return map_batches(
        files.select("_metadata.file_path"), read_partition, RECORD_SCHEMA
    )


def _read_records(archive_uri: str, max_bytes: int) -> Iterator[tuple[dict, int]]:
    """Yield each record as a row, along with the combined size of its headers and payload."""
    fs, path = resolve_uri(archive_uri)
    with io.BufferedReader(fs.open_input_file(path), 2**20) as stream:
        for offset, content in decode_frames(stream, max_bytes):
            location = {"archive": archive_uri, "offset": offset}
            try:
                if isinstance(content, ArchiveError):
                    raise content
                row = parse_record(content, max_bytes)
                header_size = sum(
                    len(name) + len(value) for name, value in row["headers"].items()
                )
                yield location | row, header_size + len(row["payload"] or b"")
            except ArchiveError as error:
                yield location | {"error": str(error)}, 0
