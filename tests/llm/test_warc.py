"""Tests for Zstandard-compressed WARC archives. The corrupt archives are synthetic."""

import base64
import hashlib
import random

import zstandard
from pyspark.sql.functions import col, lit

from flowloom.llm.warc.frames import DICTIONARY_MAGIC, encode_skippable_frame
from flowloom.llm.warc.reading import read_archives
from flowloom.llm.warc.writing import extract_page_id, write_archives
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(body: bytes = b"hello") -> bytes:
    """Build a raw WARC record with a folded header line and a Base32 digest."""
    digest = base64.b32encode(hashlib.sha1(body).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
        b"WARC-Date: 2024-02-05T10:00:00Z\r\nWARC-Target-URI:\r\n http://example.org/\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(body), body)


def make_zstd_frame(content: bytes, dictionary=None) -> bytes:
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress(
        content
    )


def test_round_trip_preserves_pages(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        *(f"<p>{random_text(n, 80)}</p>" for n in range(200)),
        random_text(0, 200_000),
    ]
    htmls += ["a\r\n\r\nWARC/1.1\r\n\r\n", *["é" * 50] * 3, *["e" * 99] * 2]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [(-1, "a b\r\nX: y", "x"), (-1, "a b\r\nX: y", "x"), (None, None, "é" * 50)]
    archive_dir = tmp_path / "web archives"
    write_archives(
        table(spark, PAGES_SCHEMA, rows).withColumn("digest", lit(1)), str(archive_dir)
    )

    original_id, expected = htmls.index("é" * 50), []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = page_id in (original_id + 1, original_id + 2)
        record_fields = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                f"sha256:{hashlib.sha256(payload).hexdigest()}",
                *record_fields,
            )
        )
    records_df = read_archives(spark, str(archive_dir))
    id_cols = [extract_page_id(col(name)) for name in ("record_id", "refers_to")]
    actual_df = records_df.select(
        id_cols[0],
        "payload_bytes",
        "payload_digest",
        "record_type",
        id_cols[1],
        "payload",
    )
    assert collect_sorted_rows(actual_df) == [expected[-1], *sorted(expected[:-1])]

    # Any Zstandard decoder can read the files using the dictionary in their first frame.
    content = min(archive_dir.glob("part-*")).read_bytes()
    assert int.from_bytes(content[:4], "little") == DICTIONARY_MAGIC
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(content[8:]))
    decoder = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    assert decoder.read().count(b"\r\nWARC-Record-ID: ") > 50


def test_reports_corruption_and_recovers_valid_records(spark, tmp_path):
    valid_frame = make_zstd_frame(make_warc_record())
    dictionary = zstandard.train_dictionary(
        2000, [make_warc_record(random_text(n, 30).encode()) for n in range(99)]
    )
    dictionary_frame = encode_skippable_frame(DICTIONARY_MAGIC, dictionary.as_bytes())
    random_bytes = random.Random(1).randbytes(300_000)
    cases = {
        "empty": (b"", []),
        "raw-dictionary": (
            dictionary_frame + make_zstd_frame(make_warc_record(), dictionary) * 2,
            [None, None],
        ),
        "runs": (
            make_zstd_frame(make_warc_record(bytes(200_000)))
            + encode_skippable_frame(0x184D2A51, b"x"),
            [None],
        ),
        "no-dictionary": (
            make_zstd_frame(make_warc_record(), dictionary) + valid_frame,
            ["undecodable", None],
        ),
        "late-dictionary": (
            valid_frame + dictionary_frame + valid_frame,
            [None, "dictionary frame after"],
        ),
        "checksum": (
            valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame,
            ["undecodable", None],
        ),
        "cut": (valid_frame + valid_frame[:-9], [None, "truncated"]),
        "text": (b"plain text", ["not a Zstandard frame"]),
        "no-record": (
            make_zstd_frame(b"hello") + valid_frame,
            ["no WARC header", None],
        ),
        "two-in-one": (
            make_zstd_frame(make_warc_record() * 2),
            ["Content-Length does not match"],
        ),
        "length": (
            make_zstd_frame(make_warc_record().replace(b"Length: 5", b"Length: 7")),
            ["does not match the"],
        ),
        "negative": (
            make_zstd_frame(make_warc_record().replace(b"Length: 5", b"Length: -5")),
            ["not a number"],
        ),
        "header": (
            make_zstd_frame(make_warc_record().replace(b"WARC-Date", b"Date")),
            ["missing warc-date"],
        ),
        "date": (
            make_zstd_frame(make_warc_record().replace(b"00Z", b"00")),
            ["not a UTC time"],
        ),
        "digest": (
            make_zstd_frame(make_warc_record().replace(b"hello", b"jello")),
            ["warc-block-digest"],
        ),
        "bomb": (
            make_zstd_frame(make_warc_record(bytes(10**7)))
            + make_zstd_frame(make_warc_record(random_bytes))
            + valid_frame,
            ["more than"] * 2 + [None],
        ),
    }
    for name, (content, _) in cases.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    rows = read_archives(spark, str(tmp_path), max_record_bytes=250_000).collect()
    for name, (_, expected_errors) in cases.items():
        archive_rows = [
            row for row in rows if row.archive.endswith(f"/{name}.warc.zst")
        ]
        for row, error in zip(archive_rows, expected_errors, strict=True):
            assert (
                error in row.error if error else row.url == "http://example.org/"
            ), name


def test_oversized_page_retains_id_size_and_digest(spark, tmp_path):
    htmls = ["before", random_text(1, 100_000), "after"]
    pages = [(n, None, html) for n, html in enumerate(htmls)]
    archive_dir = str(tmp_path / "archives")
    write_archives(table(spark, PAGES_SCHEMA, pages, 1), archive_dir)
    rows = (
        read_archives(spark, archive_dir, max_record_bytes=250_000)
        .orderBy("record_id")
        .collect()
    )
    for n, (row, payload) in enumerate(zip(rows, map(str.encode, htmls), strict=True)):
        assert (row.record_id, row.record_type) == (f"<urn:page:{n}>", "response")
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    assert [row.payload for row in rows] == [b"before", None, b"after"]
    assert [row.error and "left out" in row.error for row in rows] == [None, True, None]


def test_oversized_records_are_fully_validated(spark, tmp_path):
    large_record = make_warc_record(bytes(10**6) + b"hello")
    cases = [
        (
            make_zstd_frame(large_record.replace(b"hello", b"jello")),
            "warc-block-digest",
        ),
        (make_zstd_frame(large_record + b"!"), "Content-Length does not match"),
        (
            make_zstd_frame(large_record.replace(b"WARC-Date", b"Date")),
            "missing warc-date",
        ),
        (make_zstd_frame(large_record)[:-4] + bytes(4), "undecodable"),
        (make_zstd_frame(large_record), "left out"),
        (make_zstd_frame(large_record)[:-9], "truncated"),
    ]
    (tmp_path / "large.warc.zst").write_bytes(b"".join(content for content, _ in cases))
    rows = read_archives(spark, str(tmp_path), max_record_bytes=250_000).collect()
    for row, (_, error) in zip(rows, cases, strict=True):
        assert error in row.error and (row.record_id is None) == (error != "left out")


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_max_records_per_file_does_not_split_records_from_dictionary(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "30"})
    rows = [(n, None, f"<p>{random_text(n, 80)}</p>") for n in range(200)]
    write_archives(table(spark, PAGES_SCHEMA, rows), str(tmp_path / "archives"))
    assert (
        collect_sorted_rows(read_archives(spark, str(tmp_path / "archives")), "error")
        == [(None,)] * 200
    )
