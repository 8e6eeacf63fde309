"""DuckDB reference queries that the tests use to validate the lookup jobs."""

from __future__ import annotations

from chargemart.functions.sql import join_facts_to_dimensions

FIRST_FACT = "SELECT * FROM fact_charging_sessions WHERE session_key = 1"

FACTS_OF_USER_AND_VEHICLE = """
WITH of_user AS (FROM fact_charging_sessions WHERE user_key = 101)
SELECT 'user' AS lookup, * FROM of_user
UNION ALL SELECT 'user_vehicle', * FROM of_user WHERE vehicle_key = 5"""

FACTS_OF_NATURAL_IDS = f"""
SELECT 'user' AS lookup, fact_charging_sessions.*
FROM {join_facts_to_dimensions("user")} WHERE user_id = 'U-00000101'
UNION ALL SELECT 'station', fact_charging_sessions.*
FROM {join_facts_to_dimensions("station")} WHERE station_id = 'ST-00000002'"""

SESSIONS_OF_ONE_MONTH = f"""
SELECT session_key, start_time, end_time, user_key, station_key,
    energy_consumed_kwh, charging_cost_usd, charging_duration_min
FROM {join_facts_to_dimensions("time")} WHERE strftime(start_time, '%Y-%m') = '2024-03'"""

WITH_USER_AND_VEHICLE = f"""
SELECT session_key, user_id, vehicle_model FROM {join_facts_to_dimensions("user", "vehicle")}"""

WITH_DATE_AND_STATION = f"SELECT session_key, date, station_id FROM {join_facts_to_dimensions('time', 'station')}"

FIRST_LISTED_SESSIONS = f"{WITH_USER_AND_VEHICLE} ORDER BY session_key LIMIT 100"
