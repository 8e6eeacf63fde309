"""Top-down forecast of daily energy per city.

A city's daily series is too noisy to extrapolate. Instead, weekly network energy is extrapolated
from its recent trend, then allocated to cities and weekdays, whose shares change more slowly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from chargemart.analytics.cities import compute_daily_energy
from chargemart.functions.charging import has_plausible_energy
from chargemart.functions.numbers import AMOUNT_TYPE
from chargemart.operators.cleaning import fill_with_zero
from chargemart.reports.measures import SESSIONS
from chargemart.sources.scratch import materialize
from chargemart.star import Star

# Exponential decay factors: the weight of a week relative to the following week.
_TREND_DECAY = 0.8
_SHARE_DECAY = 0.96
# Session count at which a city's weekly seasonality is weighted equally with the network's.
_PATTERN_PRIOR_SESSIONS = 2000
_MIN_WEEKS_FOR_TREND = 4

_ENERGY_COLUMN = "total_energy_kwh"


def forecast_energy(star: Star, first_day: str, days: int) -> DataFrame:
    """Return forecast, actual and baseline (last observed week) energy per city and day."""
    origin = lit(first_day).cast("date")
    # Week 0 starts on the first forecast day, so historical weeks are negative.
    day_offset = datediff("date", origin)
    calendar = {
        "week": floor(day_offset / 7).cast("int"),
        "weekday": pmod(day_offset, lit(7)),
    }
    daily_energy = materialize(compute_daily_energy(star.where(has_plausible_energy())))
    history = daily_energy.withColumns(calendar).filter(col("week") < 0)

    network_energy = _collect_weekly_network_energy(history)
    trend = lit(
        _extrapolate_trend(network_energy.sum(axis=1), weeks=days // 7 + 1).tolist()
    )
    forecasts = (
        _compute_city_seasonality(history)
        .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("date", date_add(origin, "ahead"))
        .withColumns(calendar)
        .join(daily_energy, ["location_city", "date"], "left")
        .select(
            "location_city",
            "date",
            col(_ENERGY_COLUMN).alias("actual_kwh"),
            get("last_week", "weekday").cast(AMOUNT_TYPE).alias("baseline_kwh"),
            (get(trend, "week") * _weekly_energy_share(network_energy)).alias(
                "forecast_kwh"
            ),
        )
    )
    return fill_with_zero(forecasts, ["actual_kwh"])


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the RMSE and MAE of the forecast and the baseline."""
    metrics = []
    for method in ("forecast", "baseline"):
        error = (col(f"{method}_kwh") - col("actual_kwh")).cast("double")
        metrics.append(sqrt(avg(error * error)).alias(f"{method}_rmse_kwh"))
        metrics.append(avg(F.abs(error)).alias(f"{method}_mae_kwh"))
    return forecasts.agg(*metrics)


def _collect_weekly_network_energy(history: DataFrame) -> np.ndarray:
    """Collect one network energy total per day into a (week, weekday) array, latest week first."""
    daily_totals = history.groupBy("week", "weekday").sum(_ENERGY_COLUMN).collect()
    energy = np.zeros((-min((row.week for row in daily_totals), default=-1), 7))
    for week, weekday, kwh in daily_totals:
        energy[-1 - week, weekday] = kwh
    return energy


def _extrapolate_trend(totals: np.ndarray, weeks: int) -> np.ndarray:
    """Linearly extrapolate weekly totals (latest first), shrinking the slope if it is uncertain."""
    past = -1 - np.arange(len(totals))
    future = np.arange(weeks)
    weights = _TREND_DECAY ** np.arange(len(totals))
    centre = np.average(past, weights=weights)
    level = np.average(totals, weights=weights)
    slope = 0.0
    if len(totals) >= _MIN_WEEKS_FOR_TREND:
        slope_weights = (
            weights * (past - centre) / np.sum(weights * (past - centre) ** 2)
        )
        slope = slope_weights @ totals
        residual_var = np.average(
            (totals - level - slope * (past - centre)) ** 2, weights=weights
        )
        if slope_var := residual_var * np.sum(slope_weights**2):
            slope *= slope**2 / (slope**2 + slope_var)
    return np.maximum(level + slope * (future - centre), 0)


def _compute_city_seasonality(history: DataFrame) -> DataFrame:
    """Compute weighted weekday energy, weighted session count and last week's energy per city."""

    def sum_by_weekday(value: Column) -> Column:
        return array(
            *(F.sum(value * (col("weekday") == day).cast("int")) for day in range(7))
        )

    weight = F.pow(lit(_SHARE_DECAY), -1 - col("week"))
    return history.groupBy("location_city").agg(
        sum_by_weekday(col(_ENERGY_COLUMN) * weight).alias("by_weekday"),
        F.sum(col(_ENERGY_COLUMN) * weight).alias("all_week"),
        F.sum(col(SESSIONS) * weight).alias("evidence"),
        sum_by_weekday(when(col("week") == -1, col(_ENERGY_COLUMN)).otherwise(0)).alias(
            "last_week"
        ),
    )


def _weekly_energy_share(network_energy: np.ndarray) -> Column:
    """Return the share of weekly network energy allocated to a row's city and weekday."""
    weekday_totals = _SHARE_DECAY ** np.arange(len(network_energy)) @ network_energy
    network_total = float(weekday_totals.sum()) or 1.0
    prior = col("all_week") * get(
        lit((weekday_totals / network_total).tolist()), "weekday"
    )
    city_weight = col("evidence") / (col("evidence") + _PATTERN_PRIOR_SESSIONS)
    return (
        city_weight * get("by_weekday", "weekday") + (1 - city_weight) * prior
    ) / network_total
