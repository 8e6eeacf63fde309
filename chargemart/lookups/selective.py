"""Selective fact lookups that avoid full table scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from chargemart.functions.logic import all_of, any_of
from chargemart.functions.times import timestamp_ntz_literal
from chargemart.model import FACT_COLUMNS, FACTS, STATION, TIME, USER, Dimension
from chargemart.operators.pruning import in_key_ranges, prune_by_key_ranges
from chargemart.session import run_concurrently
from chargemart.sources.layout import Layout
from chargemart.star import Star

NATURAL_KEY_LAYOUTS = {
    USER.table: Layout(sort_by=["user_id", "user_key"]),
    STATION.table: Layout(sort_by=["station_id", "station_key"]),
    TIME.table: Layout(sort_by=["start_time", "time_key"]),
}


def filter_facts_by_keys(facts: DataFrame, **keys: int) -> DataFrame:
    """Return facts matching all the given key values. The predicate is pushed down to the scan."""
    predicate = all_of(col(name) == value for name, value in keys.items())
    return facts.filter(predicate).select(*FACT_COLUMNS)


def filter_facts_by_members(
    facts: DataFrame, members: DataFrame, join_key: str
) -> DataFrame:
    """Join facts to a small set of dimension rows, pruning the scan to their key ranges."""
    return prune_by_key_ranges(facts.select(*FACT_COLUMNS), members, join_key).join(
        members, join_key
    )


def select_member_keys(
    star: Star, dimension: Dimension, condition: Column
) -> DataFrame:
    """Return the keys of dimension rows matching a condition, such as a given ``user_id``."""
    return star.members(dimension).filter(condition).select(dimension.key)


def run_lookups(
    facts: DataFrame, lookups: Mapping[str, Sequence[DataFrame]]
) -> DataFrame:
    """Run several lookups in one scan, returning one row per ``lookup`` and matching fact.

    Each lookup is a list of single-column DataFrames, each holding distinct keys of one dimension.
    A fact must match all of them. Only key ranges needed by at least one lookup are scanned.
    """
    unique_key_dfs = list(dict.fromkeys(chain(*lookups.values())))
    predicates = run_concurrently(
        facts.sparkSession, lambda df: in_key_ranges(df, *df.columns), unique_key_dfs
    )
    range_filters = dict(zip(unique_key_dfs, predicates))
    flag_cols = {key_df: f"selected_{i}" for i, key_df in enumerate(unique_key_dfs)}
    # A lookup that only narrows another adds no key ranges, so omit it from the scan predicate.
    broadest = [
        a
        for a in lookups.values()
        if not any(set(b) < set(a) for b in lookups.values())
    ]
    candidates = facts.filter(
        any_of(all_of(map(range_filters.get, key_dfs)) for key_dfs in broadest)
    )
    for key_df, flag in flag_cols.items():
        candidates = candidates.join(
            key_df.withColumn(flag, lit(True)), key_df.columns, "left"
        )
    labels = [
        when(all_of(col(flag_cols[key_df]) for key_df in key_dfs), name)
        for name, key_dfs in lookups.items()
    ]
    return candidates.select(
        explode(array_compact(array(*labels))).alias("lookup"), *FACT_COLUMNS
    )


def join_dimension_attributes(
    facts: DataFrame, star: Star, *dimensions: Dimension
) -> DataFrame:
    """Left-join dimensions to a small, materialized set of facts, pruning each dimension scan."""

    def prune_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        return dimension.table, prune_by_key_ranges(
            star.members(dimension), facts, dimension.key
        )

    pruned_dimensions = dict(
        run_concurrently(facts.sparkSession, prune_dimension, dimensions)
    )
    return Star.of(**pruned_dimensions, **{FACTS: facts}).join(*dimensions, how="left")


def starts_between(start: str | datetime, end: str | datetime) -> Column:
    """Build a predicate for ``start_time`` in the half-open interval ``[start, end)``."""
    return (col("start_time") >= timestamp_ntz_literal(start)) & (
        col("start_time") < timestamp_ntz_literal(end)
    )


def sessions_between(
    star: Star, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Return sessions starting in ``[start, end)``, with timestamps from the time dimension."""
    time_dim = star.members(TIME).filter(starts_between(start, end))
    return filter_facts_by_members(
        star.facts, time_dim.select(TIME.key, *TIME.lookup), TIME.key
    )
