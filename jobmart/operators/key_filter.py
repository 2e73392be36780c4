"""Bloom filtering to avoid shuffling rows whose join key cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from jobmart.sizing import fits_broadcast
from jobmart.sources.scratch import materialize

_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter over the rows of ``keys``, stored as a table of at most 2^20 64-bit words.

    The bounded size makes it safe to broadcast for any number of keys. There are no false negatives. Beyond roughly
    ten million keys the false positive rate climbs, which affects performance but not correctness. Lookup keys must
    have the same data types as the columns of ``keys``.
    """

    def __init__(self, keys: DataFrame) -> None:
        index, mask = _word_index_and_mask(keys.columns)
        self._words = materialize(
            keys.groupBy(index.alias("_filter_word")).agg(
                bit_or(mask).alias("_filter_bits")
            )
        )

    def hits(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._join(df, key_cols, "left_semi")

    def misses(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of ``hits``)."""
        return self._join(df, key_cols, "left_anti")

    def mark(self, df: DataFrame, flag_col: str, *key_cols: Column | str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for rows whose key might be in the filter."""
        return self._join(df, key_cols, "left").select(
            df["*"], self._words["_filter_word"].isNotNull().alias(flag_col)
        )

    def _join(
        self, df: DataFrame, key_cols: Sequence[Column | str], how: str
    ) -> DataFrame:
        index, mask = _word_index_and_mask(key_cols)
        might_contain = (self._words["_filter_word"] == index) & (
            self._words["_filter_bits"].bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self._words), might_contain, how)


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on the columns of ``keys``, Bloom filtering ``df`` before any shuffle unless either side is small."""
    if not (fits_broadcast(keys) or fits_broadcast(df)):
        df = KeyBloomFilter(keys).hits(df, *keys.columns)
    return df.join(keys.distinct(), keys.columns, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on the columns of ``keys``, shuffling only rows that might match. Both inputs are read twice."""
    bloom_filter = KeyBloomFilter(keys)
    false_positives = bloom_filter.hits(df, *keys.columns).join(
        keys, keys.columns, "left_anti"
    )
    return bloom_filter.misses(df, *keys.columns).unionByName(false_positives)


def _word_index_and_mask(key_cols: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    mask = lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_position)
        )
    return shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS), mask
