"""Write a DataFrame of web pages as `.warc.zst` files."""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, regexp_extract, sha2

from flowloom.llm.arrays import Batches
from flowloom.llm.columns import text_or_empty
from flowloom.llm.steps import store
from flowloom.llm.tasks import map_batches
from flowloom.llm.warc.frames import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGICS,
    encode_skippable_frame,
)
from flowloom.llm.warc.records import format_record
from flowloom.operators.lookup import LookupTable

MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 2**15
TRAINING_BYTES = 2**20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes a
    response record and the others become revisit records. Null HTML is written as an empty payload
    and a missing URL as `about:blank`. Duplicate rows are not dropped. Rows with a null ID are
    always written as response records.

    Each task writes one file. Spark's text writer commits the files, so task retries leave no
    partial output. The line separator written after each frame is an empty skippable frame, which
    all decoders ignore.
    """
    warc_date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    revisit_targets = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    joined_df = LookupTable.of_stored(store(revisit_targets)).join_to(
        payloads, "digest", "left"
    )

    def encode_partition(batches: Batches) -> Batches:
        record_batches = (
            [_build_record(page, warc_date) for page in batch.to_pylist()]
            for batch in batches
        )
        for frames in _compress(record_batches):
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    frames_df = map_batches(joined_df, encode_partition, "frame binary").select(
        col("frame").cast("string")
    )
    separator = encode_skippable_frame(SKIPPABLE_MAGICS[0]).decode("ascii")
    # Disable file rollover: a task's frames depend on the dictionary at the start of its file.
    frames_df.write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none", lineSep=separator
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a `write_archives` record ID, or return null for other formats."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _build_record(page: dict, warc_date: str) -> bytes:
    page_id = page["page_id"]
    original_id = page["original"]
    payload = page["payload"]
    record_id = uuid.uuid4().urn if page_id is None else f"urn:page:{page_id}"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if page_id is None or original_id in (None, page_id):
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original_id}>",
    }
    return format_record(headers | revisit_headers, http_headers)


def _compress(batches: Iterator[list[bytes]]) -> Iterator[list[bytes]]:
    """Yield the zstd frames of one archive, training its dictionary on the first batch."""
    first_batch = next(batches, [])
    dictionary = _train_dictionary(first_batch)
    if dictionary is not None:
        yield [
            encode_skippable_frame(
                DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
            )
        ]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for records in chain([first_batch], batches):
        yield [compressor.compress(record) for record in records]


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the format's optional zstd dictionary, or return None if there are too few records."""
    samples = [record[: TRAINING_BYTES // len(records)] for record in records]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None
