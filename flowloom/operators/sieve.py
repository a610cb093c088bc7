"""Pre-filter a wide table to candidate rows before shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows in the filter bitmap, each holding one 64-bit word.
SIEVE_WORDS = 2**20


def sieve(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose integer `key` is in the single-column `keys_df`, allowing false positives.

    The keys are hashed into a bitmap of bounded size, which is broadcast. The false positive rate
    grows with the number of keys, so use this only as a pre-filter before an exact check.
    """
    word_idx, bit_mask = _bitmap_position(keys_df[0])
    bitmap = keys_df.groupBy(word_idx.alias("_sieve_word")).agg(
        bit_or(bit_mask).alias("_sieve_bits")
    )
    word_idx, bit_mask = _bitmap_position(key)
    is_set = (word_idx == bitmap[0]) & (bitmap[1].bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def find_duplicates(df: DataFrame, telling: Sequence[str]) -> DataFrame:
    """Return each duplicated row with its number of extra copies in `surplus`. Nulls compare equal.

    Rows are first grouped by a hash of the `telling` columns, and only those with a repeated hash
    are compared on all columns. The choice of hash columns affects performance, not the result.
    """
    fingerprint = xxhash64(*telling)
    duplicate_hashes = (
        df.groupBy(fingerprint.alias("fingerprint")).count().where("count > 1")
    )
    candidates = sieve(df, fingerprint, duplicate_hashes.select("fingerprint"))
    duplicate_counts = candidates.groupBy(*df.columns).agg(
        (count("*") - 1).alias("surplus")
    )
    return duplicate_counts.where("surplus > 0")


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for `key`.

    Adjacent keys share a word, which keeps the bitmap small for dense key ranges.
    """
    key = key.cast("long")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    return pmod(xxhash64(shiftright(key, 6)), lit(SIEVE_WORDS)), bit_mask
