"""Read-only analytics jobs over the tables at ``source``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargemart.analytics import capacity, cities, estimates, users, vehicles
from chargemart.analytics.outlier_limits import compute_energy_limits
from chargemart.analytics.spellings import group_similar_spellings
from chargemart.sources.scratch import materialize_with_cleanup
from chargemart.sources.tables import read_staging, read_star


def monthly_city_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compare each city's energy month over month and year over year."""
    return cities.compute_monthly_growth(read_star(spark, source))


def rolling_city_energy(spark: SparkSession, source: str) -> DataFrame:
    """Return each city's daily energy with rolling 7-day and 28-day totals."""
    return cities.compute_rolling_energy(read_star(spark, source))


def top_stations_per_city(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Return the top stations by revenue for each city and month."""
    return cities.get_top_stations(read_star(spark, source), count)


def hourly_city_load(spark: SparkSession, source: str) -> DataFrame:
    """Return each city's load curve, prorating session energy over the hours it spans."""
    return capacity.compute_hourly_load(read_star(spark, source))


def station_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Return each station's peak concurrent sessions and total busy time."""
    return capacity.compute_occupancy(read_star(spark, source))


def user_spend_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all users by spend, with their cumulative share of revenue."""
    return users.rank_users_by_spend(read_star(spark, source))


def user_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly user retention, with cohorts based on the month of the first session."""
    return users.compute_cohort_retention(read_star(spark, source))


def vehicle_efficiency_by_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Return kWh per km by vehicle model, age and temperature band."""
    return vehicles.compute_efficiency_by_temperature(read_star(spark, source))


def temperature_effect_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear regression of kWh per km on temperature for each vehicle model."""
    return vehicles.fit_temperature_effect(read_star(spark, source))


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct users per city and month, and at each rollup level."""
    return estimates.estimate_active_users(read_star(spark, source))


def approx_session_percentiles(
    spark: SparkSession, source: str, percentiles: Sequence[int] = estimates.PERCENTILES
) -> DataFrame:
    """Estimate energy, cost and duration percentiles per charger type."""
    return estimates.estimate_session_percentiles(read_star(spark, source), percentiles)


def approx_heavy_ids(
    spark: SparkSession, source: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent user and station IDs (heavy hitters) in staging."""
    return estimates.find_frequent_ids(read_staging(spark, source), share)


def adaptive_outlier_limits(spark: SparkSession, source: str) -> DataFrame:
    """Compute an energy outlier threshold for each vehicle model from its own sessions."""
    return materialize_with_cleanup(
        spark, lambda: compute_energy_limits(read_star(spark, source))
    )


def city_spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group similar city names in staging and suggest a canonical spelling for each."""
    return group_similar_spellings(read_staging(spark, source), "location_city")
