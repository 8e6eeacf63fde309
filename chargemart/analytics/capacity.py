"""Load and occupancy metrics based on each session's full time interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lead, lit, stack, struct, when

from chargemart.functions.charging import MAX_DURATION_MIN, has_plausible_energy
from chargemart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    from_micros,
    to_micros,
)
from chargemart.model import STATION, TIME, USER
from chargemart.operators.intervals import split_by_period
from chargemart.star import Star


def compute_hourly_load(star: Star) -> DataFrame:
    """Return the active session count and prorated energy per city and clock hour."""
    duration_micros = col("ends") - col("begins")
    sessions = (
        _with_session_intervals(star)
        .join(TIME, STATION)
        .filter(has_plausible_energy())
        .withColumn(
            "kwh_per_micro", col("energy_consumed_kwh").cast("double") / duration_micros
        )
    )
    return (
        split_by_period(sessions, MICROS_PER_HOUR)
        .groupBy("location_city", col("period").alias("hour_start"))
        .agg(
            count("*").alias("active_sessions"),
            F.sum(col("kwh_per_micro") * duration_micros).alias("energy_kwh"),
        )
        .withColumn("hour_start", from_micros(col("hour_start")))
    )


def compute_occupancy(star: Star) -> DataFrame:
    """Return each station's session count, peak concurrency, earliest peak time and busy time.

    A sweep line over start and end events avoids a self-join. Sessions are split at midnight so
    the window can be partitioned by station and day, spreading busy stations across many tasks.
    """
    sessions = (
        _with_session_intervals(star)
        .join(TIME, USER, STATION)
        .dropna(subset=["station_id"])
        .select("station_id", "user_id", "begins", "ends")
        .distinct()
        .withColumn("started", col("begins"))
    )
    is_first_segment = (col("begins") == col("started")).cast("int")
    events = stack(
        lit(2), col("begins"), lit(1), is_first_segment, col("ends"), lit(-1), lit(0)
    )
    deltas = (
        split_by_period(sessions, MICROS_PER_DAY)
        .select("station_id", "period", events.alias("instant", "change", "starts"))
        .groupBy("station_id", "period", "instant")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    )
    station_day_window = Window.partitionBy("period", "station_id").orderBy("instant")
    concurrency = deltas.withColumns(
        {
            "active": F.sum("change").over(station_day_window),
            "lasts": lead("instant").over(station_day_window) - col("instant"),
        }
    )
    peak = F.max(struct("active", (-col("instant")).alias("negated_instant")))
    busy_micros = F.sum(when(col("active") > 0, col("lasts")))
    return concurrency.groupBy("station_id").agg(
        F.sum("starts").alias("sessions_count"),
        peak["active"].alias("peak_sessions"),
        from_micros(-peak["negated_instant"]).alias("peak_time"),
        floor(busy_micros.cast("decimal(20,0)") / MICROS_PER_SECOND)
        .cast("long")
        .alias("busy_seconds"),
    )


def _with_session_intervals(star: Star) -> Star:
    """Replace the time dimension with ``begins``/``ends`` intervals, dropping invalid durations."""
    intervals = star.members(TIME).select(
        TIME.key,
        to_micros(col("start_time")).alias("begins"),
        to_micros(col("end_time")).alias("ends"),
    )
    is_valid = (col("ends") - col("begins")).between(
        1, MAX_DURATION_MIN * MICROS_PER_MINUTE
    )
    return star.with_table(TIME.table, intervals.filter(is_valid))
