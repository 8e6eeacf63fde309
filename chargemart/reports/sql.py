"""DuckDB reference queries that the tests compare with the output of the report jobs."""

from __future__ import annotations

from chargemart.functions.sql import (
    TOTAL_COST,
    TOTAL_ENERGY,
    MEAN_COST,
    MEAN_ENERGY,
    MEAN_DURATION,
    SESSION_COUNT,
    join_facts_to_dimensions,
    sum_amount,
)
from chargemart.model import ATTRIBUTES, FACT_MEASURES

_ALL_DIMENSIONS = ("user", "vehicle", "station", "time", "environment")

ENERGY_BY_CITY = f"""
SELECT year, month, location_city, {TOTAL_ENERGY}, {SESSION_COUNT}
FROM {join_facts_to_dimensions("time", "station")} GROUP BY ALL ORDER BY 1, 2, 3"""

COST_BY_USER_TYPE = f"""
SELECT year, month, user_type, {MEAN_COST}, {TOTAL_COST}, {SESSION_COUNT}
FROM {join_facts_to_dimensions("time", "user")} GROUP BY ALL ORDER BY 1, 2, 3"""

TOP_STATIONS = f"""
SELECT station_id, location_city, {TOTAL_ENERGY}, {SESSION_COUNT}
FROM {join_facts_to_dimensions("station")} GROUP BY ALL ORDER BY 3 DESC NULLS FIRST, 1, 2 LIMIT 10"""

ENERGY_BY_BATTERY = f"""
SELECT CASE
        WHEN battery_capacity_kwh < 40 THEN '<40'
        WHEN battery_capacity_kwh < 60 THEN '40-59.99'
        WHEN battery_capacity_kwh < 80 THEN '60-79.99'
        ELSE '>=80' END AS battery_bucket,
    {MEAN_ENERGY}, {SESSION_COUNT}
FROM {join_facts_to_dimensions("vehicle")} GROUP BY ALL ORDER BY 1"""

ENERGY_BY_TEMPERATURE = f"""
SELECT round(temperature_c, 1)::DECIMAL(5,1) AS temp_rounded, {MEAN_ENERGY}, {SESSION_COUNT}
FROM {join_facts_to_dimensions("environment")} GROUP BY ALL ORDER BY 1"""

PEAK_HOURS = f"""
SELECT time_of_day, {SESSION_COUNT}, {MEAN_DURATION}, {MEAN_COST}
FROM {join_facts_to_dimensions("time")} GROUP BY ALL ORDER BY 2 DESC, 1"""

REVENUE_BY_CITY = f"""
SELECT year, month, location_city, {sum_amount("charging_cost_usd")} AS monthly_revenue
FROM {join_facts_to_dimensions("time", "station")} GROUP BY ALL ORDER BY 1, 2, 3"""

STACKED_REPORTS = f"""
SELECT report, year, month, location_city, user_type, station_id, battery_bucket, temp_rounded,
    time_of_day, sessions_count, total_energy_kwh, total_cost_usd, avg_energy_kwh, avg_cost_usd,
    avg_duration_min
FROM (
    SELECT 'city' AS report, * FROM ({ENERGY_BY_CITY})
    UNION ALL BY NAME SELECT 'user_type' AS report, * FROM ({COST_BY_USER_TYPE})
    UNION ALL BY NAME SELECT 'stations' AS report, * FROM ({TOP_STATIONS})
    UNION ALL BY NAME SELECT 'battery' AS report, * FROM ({ENERGY_BY_BATTERY})
    UNION ALL BY NAME SELECT 'temperature' AS report, * FROM ({ENERGY_BY_TEMPERATURE})
    UNION ALL BY NAME SELECT 'peak' AS report, * FROM ({PEAK_HOURS}))"""

USAGE_PER_PERIOD = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', date)::DATE AS period_start,
        {SESSION_COUNT}, {TOTAL_ENERGY}, {TOTAL_COST}
    FROM {join_facts_to_dimensions("time")} WHERE date IS NOT NULL GROUP BY ALL"""
    for grain in ("day", "month", "year")
)

FAST_CHARGING_IN_THE_COLD = f"""
SELECT user_type, vehicle_model, {SESSION_COUNT}, {TOTAL_ENERGY}, {TOTAL_COST}, {MEAN_DURATION}
FROM {join_facts_to_dimensions(*_ALL_DIMENSIONS)}
WHERE year = 2024 AND temperature_c < 10 AND charger_type IN ('Dc Fast', 'Ultra-Rapid 350kw')
GROUP BY ALL"""

_AXES = ("year", "location_city", "charger_type", "user_type")
_AXIS_NAMES = ", ".join(f"if(grouping({axis}) = 0, '{axis}', NULL)" for axis in _AXES)
CUBE_CELLS = f"""
SELECT coalesce(nullif(concat_ws(',', {_AXIS_NAMES}), ''), 'all') AS grouped_by,
    {", ".join(_AXES)}, {SESSION_COUNT}, {TOTAL_ENERGY}, {TOTAL_COST}, count(DISTINCT user_id) AS users_count
FROM {join_facts_to_dimensions("time", "station", "user")}
GROUP BY CUBE ({", ".join(_AXES)}) HAVING count(*) > 0"""

FLAT_SESSIONS = f"""
SELECT session_key, {", ".join(ATTRIBUTES)}, date, month, year, {", ".join(FACT_MEASURES)}
FROM {join_facts_to_dimensions(*_ALL_DIMENSIONS, join="LEFT JOIN")}"""
