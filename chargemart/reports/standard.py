"""Standard report definitions. Any stored duplicate sessions and outliers are included."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chargemart.reports.measures import SESSIONS
from chargemart.reports.report import Report, compute_report_partials
from chargemart.sources.scratch import scratch_scope
from chargemart.sources.tables import replace_tables
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star

ENERGY_BY_CITY = Report(
    by=["year", "month", "location_city"],
    measures=["total_energy_kwh", SESSIONS],
    order=["year", "month", "location_city"],
)
COST_BY_USER_TYPE = Report(
    by=["year", "month", "user_type"],
    measures=["avg_cost_usd", "total_cost_usd", SESSIONS],
    order=["year", "month", "user_type"],
)
# Nulls sort first in descending order, so a station with no energy readings ranks highest.
TOP_STATIONS = Report(
    by=["station_id", "location_city"],
    measures=["total_energy_kwh", SESSIONS],
    order=["-total_energy_kwh", "station_id", "location_city"],
    limit=10,
)
ENERGY_BY_BATTERY = Report(
    by=["battery_bucket"],
    measures=["avg_energy_kwh", SESSIONS],
    order=["battery_bucket"],
)
ENERGY_BY_TEMPERATURE = Report(
    by=["temp_rounded"],
    measures=["avg_energy_kwh", SESSIONS],
    order=["temp_rounded"],
)
PEAK_HOURS = Report(
    by=["time_of_day"],
    measures=[SESSIONS, "avg_duration_min", "avg_cost_usd"],
    order=[f"-{SESSIONS}", "time_of_day"],
)
REVENUE_BY_CITY = Report(
    by=["year", "month", "location_city"],
    measures=["total_cost_usd"],
    order=["year", "month", "location_city"],
)

REPORT_PACK = {
    "city": ENERGY_BY_CITY,
    "user_type": COST_BY_USER_TYPE,
    "stations": TOP_STATIONS,
    "battery": ENERGY_BY_BATTERY,
    "temperature": ENERGY_BY_TEMPERATURE,
    "peak": PEAK_HOURS,
}


def write_report_pack(warehouse: Warehouse, star: Star) -> dict[str, DataFrame]:
    """Replace the six ``report_<name>`` tables together, from one snapshot of the star schema."""
    with scratch_scope(warehouse.spark):
        partials = compute_report_partials(star, REPORT_PACK)
        reports = {
            f"report_{name}": REPORT_PACK[name].present(partials[name])
            for name in partials
        }
        return dict(zip(partials, replace_tables(warehouse, reports).values()))
