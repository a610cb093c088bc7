"""Serialization, parsing and validation of individual WARC records."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

from flowloom.llm.warc.frames import ArchiveError

BLANK_LINE = b"\r\n\r\n"
HEADER_END = re.compile(BLANK_LINE)
HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
VERSIONS = ("WARC/1.0", "WARC/1.1")

# Headers that the WARC standard requires on every record, plus those required per record type.
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(chunks: Iterator[bytes], max_bytes: int) -> dict:
    """Parse `chunks` into a row, raising `ArchiveError` unless they hold exactly one valid record.

    The whole record is validated and measured as it streams. Payloads over `max_bytes` are omitted.
    """
    raw_header, rest = _split_header(chunks, HEADER_END, max_bytes)
    version, *lines = _unfold_header_lines(raw_header)
    if version not in VERSIONS or rest is None:
        raise ArchiveError("no WARC header")
    if not all(":" in line for line in lines):
        raise ArchiveError("header line without a colon")
    headers = _parse_header_fields(lines)
    _validate_headers(headers)
    block = _verify_digest(
        headers, "warc-block-digest", _read_block(rest, int(headers["content-length"]))
    )

    http_headers, body, error = {}, block, None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, body = _split_header(block, HTTP_HEADER_END, max_bytes)
        http_headers = _parse_header_fields(_unfold_header_lines(http_head)[1:])
        body = body or ()
    is_revisit = headers["warc-type"] == "revisit"
    if not is_revisit and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        body = _verify_digest(headers, "warc-payload-digest", body)
    payload, size = _join_chunks(body, max_bytes)
    if is_revisit:
        http_length = http_headers.get("content-length", "")
        payload = None
        size = int(http_length) if LENGTH_PATTERN.fullmatch(http_length) else None
    elif payload is None:
        error = f"payload of more than {max_bytes} bytes was checked but left out"
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": size,
        "headers": headers,
        "payload": payload,
        "error": error,
    }


def _split_header(
    chunks: Iterator[bytes], separator: re.Pattern, max_bytes: int
) -> tuple[bytes, Iterator[bytes] | None]:
    """Split at the first separator into the header and remaining chunks (None if no separator)."""
    buffer = bytearray()
    for chunk in chunks:
        search_start = max(0, len(buffer) - len(BLANK_LINE))
        buffer += chunk
        if match := separator.search(buffer, search_start):
            return bytes(buffer[: match.start()]), chain(
                [bytes(buffer[match.end() :])], chunks
            )
        if len(buffer) > max_bytes:
            raise ArchiveError(f"header of more than {max_bytes} bytes")
    return bytes(buffer), None


def _read_block(chunks: Iterator[bytes], length: int) -> Iterator[bytes]:
    """Yield the first `length` bytes, then verify that exactly the record terminator remains."""
    trailer = b""
    for chunk in chunks:
        yield chunk[:length]
        trailer += chunk[length:]
        length = max(0, length - len(chunk))
        if len(trailer) > len(BLANK_LINE):
            break
    if trailer != BLANK_LINE:
        raise ArchiveError("Content-Length does not match the frame")


def _join_chunks(chunks: Iterable[bytes], max_bytes: int) -> tuple[bytes | None, int]:
    """Return the concatenated chunks (None if over `max_bytes`) and their total size."""
    buffered, size = [], 0
    for chunk in chunks:
        size += len(chunk)
        if size <= max_bytes:
            buffered.append(chunk)
    return (b"".join(buffered) if size <= max_bytes else None), size


def _unfold_header_lines(raw_header: bytes) -> list[str]:
    return re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split("\r\n")


def _parse_header_fields(lines: list[str]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining repeated fields with commas."""
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _validate_headers(headers: Mapping[str, str]) -> None:
    for name in (
        *REQUIRED_HEADERS,
        *REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise ArchiveError(f"missing {name}")
    if not LENGTH_PATTERN.fullmatch(headers["content-length"]):
        raise ArchiveError("Content-Length is not a number")
    if not DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ArchiveError("WARC-Date is not a UTC time")


def _verify_digest(
    headers: Mapping[str, str], name: str, chunks: Iterable[bytes]
) -> Iterator[bytes]:
    """Yield the chunks unchanged, then raise if their digest does not match the `name` header.

    Digests may be hex or Base32 encoded. Verification is skipped for unknown algorithms.
    """
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        yield from chunks
        return
    hasher = hashlib.new(algorithm)
    for chunk in chunks:
        hasher.update(chunk)
        yield chunk
    if expected != hasher.hexdigest():
        if expected.rstrip("=") != base64.b32encode(
            hasher.digest()
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{name} does not match")
