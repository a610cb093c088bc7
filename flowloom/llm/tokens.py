"""Text tokenization with a published byte-level BPE vocabulary."""

import base64
import os
import re
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from flowloom.llm.tasks import batch_column

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that this family of vocabularies applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoding an unbroken run of whitespace or non-whitespace takes superlinear time and stack space,
# so long runs are split at intervals of this many characters.
MAX_RUN_LENGTH = 2**12
RUN_PATTERN = re.compile(r"\s+|\S+")


def load_encoding(rank_file: str | None = None) -> tiktoken.Encoding:
    """Load an encoding from a local `.tiktoken` file, or the default one in `TOKENIZER_DIR`."""
    if not rank_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a rank file, or set TOKENIZER_DIR to where {DEFAULT_VOCABULARY} is"
        )
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Encode the full text as token IDs, treating special tokens as ordinary text."""
    offsets = range(MAX_RUN_LENGTH, len(text), MAX_RUN_LENGTH)
    splits = [
        pos
        for pos in offsets
        if RUN_PATTERN.fullmatch(text, pos - MAX_RUN_LENGTH, pos + 1)
    ]
    tokens = []
    for start, end in zip([0, *splits], [*splits, len(text)]):
        tokens += encoding.encode_ordinary(text[start:end])
    return tokens


def token_count(text: Column, rank_file: str | None = None) -> Column:
    """Return each text's token count, or 0 for null. The broadcast vocabulary has a fixed size."""
    encoding_bc = SparkSession.active().sparkContext.broadcast(load_encoding(rank_file))

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            len(encode(encoding_bc.value, text or "")) for text in texts.to_pylist()
        ]
        return pa.array(counts, pa.int64())

    return batch_column(count_tokens, "long", text)


def token_ids(text: Column, rank_file: str | None = None) -> Column:
    """Return each text's token IDs as an array whose length matches `token_count`."""
    encoding_bc = SparkSession.active().sparkContext.broadcast(load_encoding(rank_file))

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = [encode(encoding_bc.value, text or "") for text in texts.to_pylist()]
        return pa.array(tokens, pa.list_(pa.int32()))

    return batch_column(tokenize, "array<int>", text)
