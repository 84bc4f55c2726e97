"""Pre-filter rows by key with a Bloom filter, so that only possible matches need to be shuffled.

The filter is no larger than the session's broadcast limit. It has no false negatives, but its false
positive rate grows as it fills, so matching rows still need an exact check. Rows with equal keys
always fall on the same side of the split, and null is treated as a regular key. The filter stores
only bits, never the keys themselves.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrack.operators.dedup import key_hash
from sharetrack.operators.joins import broadcast_limit
from sharetrack.session import checkpoint

# In-memory size of a row holding one 64-bit word and its index.
_WORD_BYTES = 24

# Two bits per row cap false positives at about 3% of rows, however many keys are duplicated.
_ROWS_PER_WORD = 32


def bloom_filter_capacity(spark: SparkSession) -> float:
    """Return the maximum number of rows that one Bloom filter should check for duplicate keys.

    The capacity is unbounded when broadcasting is disabled, since fewer rows would not help.
    """
    n_words = broadcast_limit(spark) // _WORD_BYTES
    return n_words * _ROWS_PER_WORD if n_words > 0 else math.inf


class BloomFilterSplit(NamedTuple):
    """Rows split into possible matches (`caught`) and definite non-matches (`others`)."""

    caught: DataFrame
    others: DataFrame


class KeyBloomFilter:
    """A Bloom filter of the keys in `df`, or of only the duplicate keys if `repeated` is set."""

    def __init__(self, df: DataFrame, keys: Sequence[str], repeated: bool = False):
        self._hash = key_hash(keys)
        self._n_words = max(1, broadcast_limit(df.sparkSession) // _WORD_BYTES)
        hashes = df.select(self._hash.alias("hash"))
        if repeated:
            hashes = hashes.groupBy("hash").count().where("count > 1")
        word_index, mask = self._place(F.col("hash"))
        words = hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = checkpoint(words)

    def sift(self, df: DataFrame) -> BloomFilterSplit:
        """Split `df` by filter membership without a shuffle. Each output evaluates `df` once."""
        word_index, mask = self._place(self._hash)
        joined = df.join(F.broadcast(self._words), word_index == F.col("_word"), "left")
        might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
        candidates = joined.where(might_match)
        unmatched = joined.where(~might_match)
        return BloomFilterSplit(
            candidates.select(df.columns), unmatched.select(df.columns)
        )

    def _place(self, digest: Column) -> tuple[Column, Column]:
        """Return the word index and two-bit mask for a hash."""

        def bit_mask(shift: int) -> Column:
            position = F.shiftrightunsigned(digest, shift).bitwiseAND(63).cast("int")
            return F.call_function("shiftleft", F.lit(1).cast("long"), position)

        return F.shiftrightunsigned(digest, 12) % self._n_words, bit_mask(0).bitwiseOR(
            bit_mask(6)
        )
