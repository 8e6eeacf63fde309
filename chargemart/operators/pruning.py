"""Prune the scan of a large table with key range predicates before joining it to a small one."""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

MAX_KEY_RANGES = 64
_MAX_BLOCKS = 20_000


def prune_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose integer key falls within the key ranges of ``keys_df``.

    A join alone pushes no predicates down to a Parquet scan, whereas these ranges let it skip row
    groups and pages. Every row that the join would match is kept, however sparse the keys are.
    """
    return df.filter(in_key_ranges(keys_df, key))


def in_key_ranges(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that binary-searches the key ranges, checking only a few bounds per row."""
    ranges = key_ranges(keys_df, key)
    if not ranges:
        return expr("false")
    return expr(
        _build_range_predicate(
            f"{key} >= {ranges[0][0]}L AND {key} <= {ranges[-1][1]}L", key, ranges
        )
    )


def _build_range_predicate(bounds: str, key: str, ranges: list[tuple[int, int]]) -> str:
    """Refine ``bounds``, a predicate on the overall span of the sorted ranges, to exclude the gaps."""
    if len(ranges) == 1:
        return bounds
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    lower_predicate = _build_range_predicate(f"{key} <= {lower[-1][1]}L", key, lower)
    upper_predicate = _build_range_predicate(f"{key} >= {upper[0][0]}L", key, upper)
    return f"{bounds} AND ({lower_predicate} OR {upper_predicate})"


def key_ranges(keys_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_KEY_RANGES`` ranges that cover all keys and exclude the widest gaps.

    Keys are grouped using the smallest block size that yields few enough blocks to collect.
    """
    keys = keys_df.select(key).dropna()
    for shift in range(0, 64, 8):
        blocks = keys.groupBy(shiftright(key, shift).alias("block")).agg(
            F.min(key), F.max(key)
        )
        spans = sorted(blocks.drop("block").take(_MAX_BLOCKS + 1))
        if len(spans) <= _MAX_BLOCKS:
            break
    gap_indices = [i for i in range(1, len(spans)) if spans[i][0] > spans[i - 1][1] + 1]
    widest_gaps = nlargest(
        MAX_KEY_RANGES - 1, gap_indices, key=lambda i: spans[i][0] - spans[i - 1][1]
    )
    split_points = sorted({0, *widest_gaps, len(spans)})
    return [
        (spans[start][0], spans[end - 1][1]) for start, end in pairwise(split_points)
    ]
