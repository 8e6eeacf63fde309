"""DuckDB reference queries that the tests use to validate the summary jobs."""

from __future__ import annotations

from chargemart.functions.sql import (
    TOTAL_COST,
    TOTAL_ENERGY,
    MEAN_COST,
    MEAN_DURATION,
    SESSION_COUNT,
    WITHIN_LIMITS,
    join_facts_to_dimensions,
    sum_amount,
)


def city_totals_sql(from_clause: str) -> str:
    return f"""
    SELECT year, month, location_city, {TOTAL_ENERGY}, {TOTAL_COST}, {SESSION_COUNT} FROM {from_clause} GROUP BY ALL"""


def _user_type_totals_sql(condition: str) -> str:
    return f"""
    SELECT year, month, user_type, {SESSION_COUNT}, {MEAN_COST}, {TOTAL_ENERGY}
    FROM {join_facts_to_dimensions("time", "user")} WHERE {condition} GROUP BY ALL"""


MONTHLY_CITY = city_totals_sql(join_facts_to_dimensions("time", "station"))
MONTHLY_USER_TYPE = _user_type_totals_sql("true")
STATION_MONTHLY = f"""
SELECT year, month, station_id, location_city, charger_type,
    {SESSION_COUNT}, {TOTAL_ENERGY}, {TOTAL_COST}, {MEAN_DURATION}
FROM {join_facts_to_dimensions("time", "station")} GROUP BY ALL"""

# Each summary's query and its grouping columns other than year and month.
# A summary's key is year, month and the first listed column.
_SUMMARIES = {
    "monthly_city_summary": (MONTHLY_CITY, ["location_city"]),
    "monthly_user_type_summary": (MONTHLY_USER_TYPE, ["user_type"]),
    "station_monthly_summary": (
        STATION_MONTHLY,
        ["station_id", "location_city", "charger_type"],
    ),
}

SUMMARY_DESCRIPTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS summary_name, count(*) AS row_count,
        coalesce(sum(sessions_count), 0)::BIGINT AS sessions_count,
        {sum_amount("total_energy_kwh")} AS total_energy_kwh,
        (SELECT count(*) FROM (
            SELECT 1 FROM ({query}) WHERE ({grain[0]} || year || month) IS NOT NULL
            GROUP BY year, month, {grain[0]} HAVING count(*) > 1)) AS repeated_keys
    FROM ({query})""" for name, (query, grain) in _SUMMARIES.items()
)

_NUMBERED_ROWS = " UNION ALL BY NAME ".join(f"""SELECT '{name}' AS summary_name, *,
        row_number() OVER (ORDER BY year, month, {", ".join(grain)})::INTEGER AS row_no
    FROM ({query})""" for name, (query, grain) in _SUMMARIES.items())
SUMMARY_PREVIEW = f"""
SELECT summary_name, row_no, year, month, station_id, location_city, charger_type, user_type,
    sessions_count, total_energy_kwh, total_cost_usd, avg_cost_usd, avg_duration_min
FROM ({_NUMBERED_ROWS}) WHERE row_no <= 50"""

ONE_STATION_YEAR = f"""
SELECT * FROM ({STATION_MONTHLY}) WHERE station_id = 'ST-00000002' AND year = 2024"""

BEFORE_AND_AFTER_PURGE = f"""
SELECT 'stale' AS phase, * FROM ({MONTHLY_USER_TYPE})
UNION ALL SELECT 'refreshed', * FROM ({_user_type_totals_sql(WITHIN_LIMITS)})"""

STATION_KEY_VIOLATIONS = f"""
SELECT year, month, station_id, count(*) AS summary_rows,
    count(DISTINCT [location_city]) AS cities_count,
    count(DISTINCT [charger_type]) AS charger_types_count
FROM ({STATION_MONTHLY}) WHERE (station_id || year || month) IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""
