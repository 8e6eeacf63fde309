"""Definitions of the three monthly summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from chargemart.reports.measures import SESSIONS
from chargemart.reports.report import Report
from chargemart.sources.layout import Layout


@dataclass(frozen=True)
class Summary:
    """A report materialized as a table, with its expected unique key and storage layout."""

    name: str
    report: Report
    intended_key: Sequence[str]
    layout: Layout


MONTHLY_CITY = Summary(
    "monthly_city_summary",
    Report(
        ["year", "month", "location_city"],
        ["total_energy_kwh", "total_cost_usd", SESSIONS],
    ),
    intended_key=["year", "month", "location_city"],
    layout=Layout(
        ["year"], sort_by=["month", "location_city"], bloom_filters=["location_city"]
    ),
)
MONTHLY_USER_TYPE = Summary(
    "monthly_user_type_summary",
    Report(
        ["year", "month", "user_type"], [SESSIONS, "avg_cost_usd", "total_energy_kwh"]
    ),
    intended_key=["year", "month", "user_type"],
    layout=Layout(
        ["year"], sort_by=["month", "user_type"], bloom_filters=["user_type"]
    ),
)
# The grain is finer than the intended key, so a second charger type or city causes duplicate keys.
STATION_MONTHLY = Summary(
    "station_monthly_summary",
    Report(
        ["year", "month", "station_id", "location_city", "charger_type"],
        [SESSIONS, "total_energy_kwh", "total_cost_usd", "avg_duration_min"],
    ),
    intended_key=["year", "month", "station_id"],
    layout=Layout(["year", "month"], sort_by=["station_id"]),
)

SUMMARIES = {s.name: s for s in (MONTHLY_CITY, MONTHLY_USER_TYPE, STATION_MONTHLY)}
# All grouping columns, in an order consistent with each summary's column order.
GROUPING_ORDER = (
    "year",
    "month",
    "station_id",
    "location_city",
    "charger_type",
    "user_type",
)
# All measures except the session count.
AMOUNT_COLUMNS = (
    "total_energy_kwh",
    "total_cost_usd",
    "avg_cost_usd",
    "avg_duration_min",
)
