"""Zstandard frame encoding and decoding for `.warc.zst` files."""

import struct
from collections import deque
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, skippable frames and the dictionary frame.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

RUN_LENGTH_BLOCK = 1


class ArchiveError(ValueError):
    """Raised for malformed archive data. The message describes the format violation."""


def encode_skippable_frame(magic: int, content: bytes = b"") -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def decode_frames(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, Iterator[bytes] | ArchiveError]]:
    """Yield each data frame's offset and an iterator over its decompressed chunks.

    Each iterator is valid only until the next frame is requested. Data frames may be any size;
    `max_bytes` limits all other frames. If a frame fails to decompress, its iterator raises and
    reading resumes at the next frame. An error that loses the next frame boundary or invalidates
    the dictionary is yielded in place of an iterator and ends the iteration.
    """
    decoder = zstandard.ZstdDecompressor()
    while True:
        offset = stream.tell()
        magic_bytes = stream.read(4)
        if not magic_bytes:
            return
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic == DATA_MAGIC:
                chunks = _read_data_frame(stream, magic_bytes)
                yield offset, _decode(decoder, chunks)
                # Skip any blocks that the caller did not consume.
                deque(chunks, maxlen=0)
            elif magic not in SKIPPABLE_MAGICS:
                raise ArchiveError("not a Zstandard frame")
            elif magic != DICTIONARY_MAGIC:
                _read_skippable_content(stream, max_bytes)
            elif offset == 0:
                decoder = _dictionary_decoder(
                    _read_skippable_content(stream, max_bytes), max_bytes
                )
            else:
                raise ArchiveError("dictionary frame after the start of the file")
        except (ArchiveError, zstandard.ZstdError) as error:
            yield offset, ArchiveError(f"{error}; the rest of the file is unread")
            return


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ArchiveError("truncated frame")
    return data


def _read_skippable_content(stream: BinaryIO, max_bytes: int) -> bytes:
    size = int.from_bytes(_read_exactly(stream, 4), "little")
    if size > max_bytes:
        raise ArchiveError(f"skippable frame of more than {max_bytes} bytes")
    return _read_exactly(stream, size)


def _read_data_frame(stream: BinaryIO, magic_bytes: bytes) -> Iterator[bytes]:
    """Return an iterator over the frame's header (read eagerly) and blocks (read lazily)."""
    header = magic_bytes + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    return chain(
        [header], _blocks(stream, zstandard.get_frame_parameters(header).has_checksum)
    )


def _blocks(stream: BinaryIO, has_checksum: bool) -> Iterator[bytes]:
    """Yield blocks using the sizes in their headers. The last one includes any frame checksum."""
    is_last = False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        fields = int.from_bytes(block_header, "little")
        is_last, block_type = fields & 1, fields >> 1 & 3
        size = 1 if block_type == RUN_LENGTH_BLOCK else fields >> 3
        yield block_header + _read_exactly(
            stream, size + (4 if is_last and has_checksum else 0)
        )


def _decode(
    decoder: zstandard.ZstdDecompressor, chunks: Iterator[bytes]
) -> Iterator[bytes]:
    """Decompress one block at a time to bound memory use on highly compressed frames."""
    try:
        yield from map(decoder.decompressobj().decompress, chunks)
    except zstandard.ZstdError as error:
        raise ArchiveError(f"undecodable frame: {error}") from error


def _dictionary_decoder(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = (
            zstandard.ZstdDecompressor().stream_reader(content).read(max_bytes + 1)
        )
        if len(content) > max_bytes:
            raise ArchiveError(f"dictionary of more than {max_bytes} bytes")
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_FULLDICT
    )
    return zstandard.ZstdDecompressor(dict_data=dictionary)
