"""Sort, union, grouping and join helpers with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    lit,
    when,
)

from chargemart.functions.logic import all_of


def sort_order(*keys: str) -> list[Column]:
    """Build sort expressions that treat null as the largest value. A ``-`` prefix means descending."""
    return [
        desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in keys
    ]


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(*sort_order(*keys))


def top_rows(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Return the first ``n`` rows ordered by ``keys``. Each task emits at most ``n`` rows."""
    return sort_rows(df, *keys).limit(n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def group_by_sets(
    df: DataFrame,
    label_col: str,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Iterable[Column],
) -> DataFrame:
    """Aggregate by named grouping sets in one pass; ``label_col`` identifies each row's set."""
    columns = list(
        dict.fromkeys(name for grouping in grouping_sets.values() for name in grouping)
    )
    grouping_flags = array(*(F.grouping(name) == 0 for name in columns))
    labels = (
        when(grouping_flags == lit([column in grouping for column in columns]), name)
        for name, grouping in grouping_sets.items()
    )
    grouped = df.groupingSets(list(grouping_sets.values()), *columns)
    return grouped.agg(coalesce(*labels).alias(label_col), *aggregates)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe key equality.

    Also use this to join rows to an aggregate on its grouping keys. A regular join reuses the
    aggregate's partitioning, which prevents adaptive query execution from splitting skewed
    partitions of ``left``. This join reshuffles the (small) aggregate, so skew handling applies.
    """
    aliases = {key: f"other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
