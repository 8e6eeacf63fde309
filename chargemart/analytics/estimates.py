"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from chargemart.functions.numbers import AMOUNT_TYPE
from chargemart.model import STATION, TIME, USER
from chargemart.operators.relational import group_by_sets
from chargemart.star import Star

PERCENTILES = (50, 90, 99)
PERCENTILE_MEASURES = (
    "energy_consumed_kwh",
    "charging_cost_usd",
    "charging_duration_min",
)
ID_COLUMNS = ("user_id", "station_id")

_USER_GRAINS = {
    "city_month": ["year", "month", "location_city"],
    "city_year": ["year", "location_city"],
    "month": ["year", "month"],
    "all": [],
}
# 2**13 hashes: exact up to 8,192 users, with a standard error of 1.1% above that.
_THETA_LG_ENTRIES = 13
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Merge per-task sketches into this many groups first, so no single task has to merge them all.
_MERGE_GROUPS = 256


def estimate_active_users(star: Star) -> DataFrame:
    """Estimate distinct users per city and month, and at each rollup level.

    Rollups union the city-month sketches. A theta sketch retains the smallest hashes, so its
    estimate depends only on the set of users and is unaffected by duplicates or row order.
    """
    base_grain = _USER_GRAINS["city_month"]
    sketches = (
        star.join(TIME, USER, STATION)
        .dropna(subset=["user_id", *base_grain])
        .groupBy(*base_grain)
        .agg(
            count("*").alias("sessions"),
            # Hash IDs first because the sketch would otherwise ignore empty strings.
            theta_sketch_agg(xxhash64("user_id"), _THETA_LG_ENTRIES).alias("users"),
        )
    )
    user_count = theta_sketch_estimate(theta_union_agg("users", _THETA_LG_ENTRIES))
    aggregates = [
        F.sum("sessions").alias("sessions_count"),
        user_count.alias("users_estimate"),
    ]
    return group_by_sets(sketches, "grain", _USER_GRAINS, aggregates).select(
        "grain", *base_grain, "sessions_count", "users_estimate"
    )


def estimate_session_percentiles(
    star: Star, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate energy, cost and duration percentiles per charger type, without interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]

    def summarize_measure(measure: str) -> Column:
        estimates = percentile_approx(measure, quantiles, _PERCENTILE_ACCURACY)
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("values_count"),
            estimates.cast(f"array<{AMOUNT_TYPE.simpleString()}>").alias("estimates"),
        )

    return (
        star.join(STATION)
        .groupBy("charger_type")
        .agg(array(*map(summarize_measure, PERCENTILE_MEASURES)).alias("measures"))
        .select("charger_type", inline("measures"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
        .select("charger_type", "measure", "percentile", "values_count", "estimate")
    )


def find_frequent_ids(staging: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find user and station IDs that appear in at least ``min_share`` of rows, in a single scan.

    The frequent-items sketch has an error below ``0.1 * min_share`` and the cutoff is
    ``0.9 * min_share``, so there are no false negatives and no ID below ``0.8 * min_share``
    is returned.
    """
    max_items = round(50 / min_share)
    top_k = round(2 / min_share)

    def estimate_top_k(column: str) -> Column:
        top_items = expr(f"approx_top_k_estimate({column}, {top_k})")
        return struct(lit(column).alias("id_column"), top_items.alias("top"))

    def build_sketch_aggs(function: str) -> list[Column]:
        return [
            expr(f"{function}({column}, {max_items})").alias(column)
            for column in ID_COLUMNS
        ]

    return (
        staging.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), *build_sketch_aggs("approx_top_k_accumulate"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            *build_sketch_aggs("approx_top_k_combine"),
        )
        .select("total_rows", inline(array(*map(estimate_top_k, ID_COLUMNS))))
        .select(
            "id_column", inline("top").alias("id_value", "rows_estimate"), "total_rows"
        )
        .dropna(subset=["id_value"])
        .filter(col("rows_estimate") >= 0.9 * min_share * col("total_rows"))
    )
