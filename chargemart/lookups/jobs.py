"""Jobs that look up or list fact rows from the star schema at ``source``.

Jobs that take a ``target`` query table copies stored there, with layouts optimized for their
access pattern. A copy is rewritten only when its source changes, and adding one access path never
replaces another. Pass the same warehouse as source and target to optimize its layout in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from chargemart.lookups import listings, selective
from chargemart.model import FACTS, STATION, TIME, USER, VEHICLE, Dimension
from chargemart.sources.access_paths import build_fact_layout
from chargemart.sources.tables import sync_tables, open_target, read_star
from chargemart.star import Star


def session_by_key(spark: SparkSession, source: str, session_key: int = 1) -> DataFrame:
    """Look up a fact row by its primary key."""
    return selective.filter_facts_by_keys(
        read_star(spark, source).facts, session_key=session_key
    )


def fact_layout_and_lookups(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    user_key: int = 101,
    vehicle_key: int = 5,
) -> DataFrame:
    """Look up facts by user and by (user, vehicle), using a layout optimized for both keys."""
    facts = _read_star_with_layouts(
        spark, source, target, facts_by=[USER, VEHICLE]
    ).facts
    user_facts = selective.filter_facts_by_keys(facts, user_key=user_key)
    labels = when(col(VEHICLE.key) == vehicle_key, lit(["user", "user_vehicle"]))
    return user_facts.select(
        explode(labels.otherwise(lit(["user"]))).alias("lookup"), "*"
    )


def sessions_by_natural_id(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    user_id: str = "U-00000101",
    station_id: str = "ST-00000002",
) -> DataFrame:
    """Look up a user's facts and a station's facts in one scan of a layout optimized for both."""
    star = _read_star_with_layouts(
        spark, source, target, facts_by=[USER, STATION], members=[USER, STATION]
    )
    user_keys = selective.select_member_keys(star, USER, col("user_id") == user_id)
    station_keys = selective.select_member_keys(
        star, STATION, col("station_id") == station_id
    )
    return selective.run_lookups(
        star.facts, {"user": [user_keys], "station": [station_keys]}
    )


def sessions_in_time_range(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: str = "2024-03-01",
    end: str = "2024-04-01",
) -> DataFrame:
    """Return sessions starting in ``[start, end)``, using tables sorted for range scans."""
    star = _read_star_with_layouts(
        spark, source, target, facts_by=[TIME], members=[TIME]
    )
    sessions = selective.sessions_between(star, start, end)
    return sessions.select(
        "session_key",
        "start_time",
        "end_time",
        "user_key",
        "station_key",
        "energy_consumed_kwh",
        "charging_cost_usd",
        "charging_duration_min",
    )


def sessions_with_user_and_vehicle(
    spark: SparkSession, source: str, strategy: str = "adaptive"
) -> DataFrame:
    """List sessions with their user and vehicle model."""
    return listings.list_sessions(
        read_star(spark, source), listings.USER_AND_VEHICLE, strategy
    )


def sessions_with_date_and_station(
    spark: SparkSession, source: str, strategy: str = "adaptive"
) -> DataFrame:
    """List sessions with their date and station."""
    return listings.list_sessions(
        read_star(spark, source), listings.DATE_AND_STATION, strategy
    )


def sessions_by_sort_merge_join(spark: SparkSession, source: str) -> DataFrame:
    """List sessions with date and station using sort-merge joins, which scale to any size."""
    return sessions_with_date_and_station(spark, source, strategy="merge")


def sessions_by_hash_join(spark: SparkSession, source: str) -> DataFrame:
    """List sessions with user and vehicle, using a shuffle hash join for the vehicle dimension."""
    return sessions_with_user_and_vehicle(spark, source, strategy="shuffle_hash")


def sessions_by_broadcast_join(spark: SparkSession, source: str) -> DataFrame:
    """List sessions with user and vehicle, using a broadcast join for the vehicle dimension."""
    return sessions_with_user_and_vehicle(spark, source, strategy="broadcast")


def session_list_preview(
    spark: SparkSession, source: str, count: int = 100
) -> DataFrame:
    """Preview the first ``count`` sessions of a large fact table, with user and vehicle model."""
    return listings.first_sessions(
        read_star(spark, source), listings.USER_AND_VEHICLE, count
    )


def _read_star_with_layouts(
    spark: SparkSession,
    source: str,
    target: str | None,
    facts_by: Sequence[Dimension],
    members: Sequence[Dimension] = (),
) -> Star:
    """Read the star schema, using layout-optimized copies of the facts and selected dimensions."""
    warehouse = open_target(spark, target)
    star = read_star(spark, source)
    fact_layout = build_fact_layout(
        star.facts, warehouse, *(dim.key for dim in facts_by)
    )
    dimension_layouts = {
        dim.table: selective.NATURAL_KEY_LAYOUTS[dim.table] for dim in members
    }
    return sync_tables(warehouse, star, {FACTS: fact_layout, **dimension_layouts})
