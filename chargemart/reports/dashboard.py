"""Datasets for BI tools: trends, a precomputed cube and a denormalized extract."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from chargemart.model import (
    ATTRIBUTES,
    ENVIRONMENT,
    FACT_MEASURES,
    STATION,
    TIME,
    USER,
    VEHICLE,
)
from chargemart.reports.measures import SESSIONS, partial_aggregates, merge_partials
from chargemart.reports.report import Report
from chargemart.star import Star

GRAINS = ("day", "month", "year")
CUBE_AXES = ("year", "location_city", "charger_type", "user_type")
# Each fact expands to as many as 16 per-user cube cells, all held in memory by one task.
CUBE_FACTS_PER_TASK = 50_000

_USAGE = [SESSIONS, "total_energy_kwh", "total_cost_usd"]


def build_trend(star: Star, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate sessions, energy and cost per period. All grains share one daily aggregation."""
    if unknown := set(grains) - {*GRAINS, "week", "quarter"}:
        raise ValueError(f"unknown grains {sorted(unknown)}")
    periods = [
        struct(
            lit(grain).alias("grain"),
            (col("date") if grain == "day" else trunc("date", grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    daily_partials = (
        Report(["date"], _USAGE).parts(star).filter(col("date").isNotNull())
    )
    return (
        daily_partials.select(inline(array(*periods)), "*")
        .groupBy("grain", "period_start")
        .agg(*merge_partials(_USAGE))
        .select("grain", "period_start", *_USAGE)
    )


def build_cube(star: Star) -> DataFrame:
    """Compute usage and exact distinct users for every grouping set, named in ``grouped_by``.

    Spark's built-in ``cube`` with a distinct count would shuffle every user 16 times. Instead,
    repartition by user and roll up within each task; even the most active user has few cells.
    Only per-cell totals are shuffled after that, and their user counts are additive.

    The partition count is based on the fact count. Spark would size partitions by shuffle
    bytes, which do not account for the 16x expansion after the shuffle.
    """
    parallelism = star.facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(star.facts.count() / CUBE_FACTS_PER_TASK), parallelism)
    grouping_sets = [
        ",".join(axes) or "all" for n in range(5) for axes in combinations(CUBE_AXES, n)
    ]
    group_columns = ["grouped_by", *CUBE_AXES]
    user_partials = (
        star.join(TIME, USER, STATION)
        .groupBy("user_id", *CUBE_AXES)
        .agg(*partial_aggregates(_USAGE))
        .repartition(num_partitions, "user_id")
        .withColumn("grouped_by", explode(lit(grouping_sets)))
        .withColumns(
            {a: when(col("grouped_by").contains(a), col(a)) for a in CUBE_AXES}
        )
        .groupBy("user_id", *group_columns)
        .agg(*merge_partials(_USAGE))
    )
    return (
        user_partials.groupBy(*group_columns)
        .agg(*merge_partials(_USAGE), count("user_id").alias("users_count"))
        .select(*group_columns, *_USAGE, "users_count")
    )


def flat_sessions(star: Star) -> DataFrame:
    """Left join the facts to every dimension, keeping unmatched facts with null attributes."""
    joined = star.join(TIME, USER, STATION, VEHICLE, ENVIRONMENT, how="left")
    return joined.select(
        "session_key", *ATTRIBUTES, "date", "month", "year", *FACT_MEASURES
    )
