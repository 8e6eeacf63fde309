"""Bloom-style prefilter that avoids shuffling rows unaffected by a join or deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from chargemart.operators.relational import union_all
from chargemart.sources.scratch import materialize

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of keys.
MAX_WORDS = 2**20

_WORD, _BITS = "filter_word", "filter_bits"


class KeyFilterSplit(NamedTuple):
    """Rows that may match a key in the filter, and rows that definitely do not."""

    candidates: DataFrame
    others: DataFrame


class KeyFilter:
    """A single-hash Bloom filter of bounded size, materialized in the current scratch scope.

    It has no false negatives. False positives increase as it fills, but only affect performance.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]) -> None:
        word_index, mask = _word_index_and_mask(col("hash"))
        self._words = materialize(
            hashes.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
        )
        self._keys = keys

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyFilter:
        """Build a filter from all keys in the DataFrame."""
        return cls(_hash_keys(df, keys), keys)

    @classmethod
    def of_repeats(cls, dfs: Sequence[DataFrame], keys: Sequence[str]) -> KeyFilter:
        """Build a filter from the duplicate keys in the union of ``dfs``, shuffling only hashes."""
        counts = union_all(_hash_keys(df, keys) for df in dfs).groupBy("hash").count()
        return cls(counts.filter(col("count") > 1), keys)

    def split(self, df: DataFrame) -> KeyFilterSplit:
        """Split rows by filter membership without a shuffle. Key types must match the filter's."""
        word_index, mask = _word_index_and_mask(xxhash64(*self._keys))
        joined = df.join(broadcast(self._words), word_index == col(_WORD), "left")
        is_set = coalesce(_BITS, lit(0)).bitwiseAND(mask) != 0
        return KeyFilterSplit(
            *(
                joined.filter(condition).drop(_WORD, _BITS)
                for condition in (is_set, ~is_set)
            )
        )


def prefiltered_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, shuffling only the rows that may match. Both inputs are read twice."""
    candidates, unmatched = KeyFilter.of(small_df, keys).split(df)
    return union_all([candidates.join(small_df, list(keys), "left"), unmatched])


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias("hash"))


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a hash."""
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(MAX_WORDS)), mask
