"""Reporting jobs that read the star schema at ``source`` and write any tables to ``target``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chargemart.operators.relational import union_with_label
from chargemart.reports import dashboard, standard
from chargemart.reports.measures import SESSIONS
from chargemart.reports.report import Report
from chargemart.sources.layout import BY_MONTH
from chargemart.sources.tables import open_target, read_star

FAST_CHARGING_IN_THE_COLD = {
    "temperature_c": {"below": 10},
    "charger_type": ["Dc Fast", "Ultra-Rapid 350kw"],
    "year": 2024,
}


def monthly_energy_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Return total energy and session count per month and city."""
    return standard.ENERGY_BY_CITY.run(read_star(spark, source))


def monthly_cost_by_user_type(spark: SparkSession, source: str) -> DataFrame:
    """Return mean and total cost per month and user type."""
    return standard.COST_BY_USER_TYPE.run(read_star(spark, source))


def top_stations_by_energy(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Return the top stations by energy delivered across all charger types."""
    return replace(standard.TOP_STATIONS, limit=count).run(read_star(spark, source))


def energy_by_battery_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Return mean session energy per battery capacity bucket."""
    return standard.ENERGY_BY_BATTERY.run(read_star(spark, source))


def energy_by_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Return mean session energy grouped by temperature to the nearest 0.1 degree."""
    return standard.ENERGY_BY_TEMPERATURE.run(read_star(spark, source))


def peak_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return session count, mean duration and mean cost per stored time of day, busiest first."""
    return standard.PEAK_HOURS.run(read_star(spark, source))


def monthly_revenue_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per month and city."""
    revenue = standard.REVENUE_BY_CITY.run(read_star(spark, source))
    return revenue.withColumnRenamed("total_cost_usd", "monthly_revenue")


def live_report_pack(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each of the six standard reports to its own table and return their union."""
    tables = standard.write_report_pack(
        open_target(spark, target), read_star(spark, source)
    )
    group_by = dict.fromkeys(
        name for report in standard.REPORT_PACK.values() for name in report.by
    )
    totals = [SESSIONS, "total_energy_kwh", "total_cost_usd"]
    means = ["avg_energy_kwh", "avg_cost_usd", "avg_duration_min"]
    return union_with_label("report", tables).select(
        "report", *group_by, *totals, *means
    )


def usage_trend(
    spark: SparkSession, source: str, grains: Sequence[str] = dashboard.GRAINS
) -> DataFrame:
    """Return session count, energy and cost per period (day, month and year by default)."""
    return dashboard.build_trend(read_star(spark, source), grains)


def dashboard_slice(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("user_type", "vehicle_model"),
    measures: Sequence[str] = (
        SESSIONS,
        "total_energy_kwh",
        "total_cost_usd",
        "avg_duration_min",
    ),
    where: Mapping[str, object] = FAST_CHARGING_IN_THE_COLD,
) -> DataFrame:
    """Filter and group by any attributes. Defaults to cold-weather fast charging in 2024."""
    return Report(by, measures, where).run(read_star(spark, source))


def dashboard_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write totals for every combination of year, city, charger type and user type."""
    cube = dashboard.build_cube(read_star(spark, source))
    return open_target(spark, target).replace("dashboard_cube", cube)


def dashboard_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the star schema as one denormalized table, partitioned by year and month."""
    sessions = dashboard.flat_sessions(read_star(spark, source))
    return open_target(spark, target).replace("dashboard_extract", sessions, BY_MONTH)
