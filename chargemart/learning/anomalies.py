"""Anomaly scoring for facts whose readings are within the fixed limits but mutually inconsistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from chargemart.functions.times import MICROS_PER_MINUTE, to_micros
from chargemart.model import FACTS, STATION, TIME, USER, VEHICLE
from chargemart.operators.relational import join_null_safe
from chargemart.plans.repairs import drop_outliers
from chargemart.sources.scratch import materialize
from chargemart.star import Star

ANOMALY_THRESHOLD = 6.0

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Ratios within about 5% of the median are never anomalous, however low the group's variance.
_MIN_SPREAD = 0.05
# Lower bound for readings, since the logarithm is undefined for zero and negative values.
_MIN_READING = 0.01


def score_sessions(star: Star, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each fact by how far four ratios deviate from the medians for its charger type.

    Each ``*_z`` is a robust z-score of a log ratio, using the median and IQR so that anomalies do
    not skew the baseline; it is null if a reading is missing. ``anomaly_score`` is the largest
    absolute z-score, or 0 if all are null, and ``main_reason`` names the corresponding ratio.
    """
    ratios = _log_ratios()
    context_cols = [
        "session_key",
        "user_id",
        "station_id",
        "charger_type",
        "start_time",
    ]
    star = star.with_table(FACTS, drop_outliers(star.facts))
    joined = star.join(TIME, USER, STATION, VEHICLE, how="left")
    sessions = materialize(joined.withColumns(ratios).select(*context_cols, *ratios))
    quartiles = sessions.groupBy("charger_type").agg(
        *(
            percentile_approx(name, [0.25, 0.5, 0.75], 2000).alias(f"{name}_q")
            for name in ratios
        )
    )

    def z_score(name: str) -> Column:
        q1, median, q3 = (col(f"{name}_q")[index] for index in range(3))
        spread = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_SPREAD))
        return ((col(name) - median) / spread).alias(f"{name}_z")

    score = col("anomaly_score")
    reasons = (when(F.abs(f"{name}_z") == score, name) for name in ratios)
    return (
        join_null_safe(sessions, materialize(quartiles), ["charger_type"])
        .select(*context_cols, *map(z_score, ratios))
        .withColumn(
            "anomaly_score", greatest(lit(0.0), *(F.abs(f"{n}_z") for n in ratios))
        )
        .withColumns(
            {"main_reason": coalesce(*reasons), "is_anomaly": score > threshold}
        )
    )


def _log_ratios() -> dict[str, Column]:
    energy = col("energy_consumed_kwh")
    minutes = col("charging_duration_min")
    gained_kwh = (
        (col("soc_end_pct") - col("soc_start_pct")) * col("battery_capacity_kwh") / 100
    )
    elapsed = (
        to_micros(col("end_time")) - to_micros(col("start_time"))
    ) / MICROS_PER_MINUTE
    return {
        "energy_per_charge_gained": _clamped_log(energy) - _clamped_log(gained_kwh),
        "cost_per_energy": _clamped_log(col("charging_cost_usd"))
        - _clamped_log(energy),
        "energy_per_minute": _clamped_log(energy) - _clamped_log(minutes),
        "minutes_per_clock_minute": _clamped_log(minutes) - _clamped_log(elapsed),
    }


def _clamped_log(reading: Column) -> Column:
    value = reading.cast("double")
    return log(when(value < _MIN_READING, _MIN_READING).otherwise(value))
