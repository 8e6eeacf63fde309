"""DuckDB reference queries for testing the ML job output columns that do not depend on a model."""

from __future__ import annotations

from chargemart.functions.sql import SESSION_COUNT, join_facts_to_dimensions

CHARGING_PROFILES = f"""
SELECT user_id, {SESSION_COUNT}, avg(energy_consumed_kwh) AS mean_energy_kwh,
    avg(soc_start_pct) AS mean_soc_start, avg(soc_end_pct) AS mean_soc_end
FROM {join_facts_to_dimensions("user")}
WHERE user_id IS NOT NULL AND energy_consumed_kwh BETWEEN 0 AND 500
    AND soc_start_pct BETWEEN 0 AND 100 AND soc_end_pct BETWEEN 0 AND 100
GROUP BY user_id"""

SCORED_FACTS = f"""
SELECT session_key, if(energy_consumed_kwh IS NULL, 'missing', 'test') AS role, energy_consumed_kwh
FROM {join_facts_to_dimensions("time")}
WHERE start_time >= '2024-10-01' OR (start_time IS NOT NULL AND role = 'missing')"""

SCORED_REPORTS = """
SELECT session_id, if(label IS NULL, 'missing', 'test') AS role, label
FROM (SELECT *, nullif(lower(trim(user_type, ' ')), '') AS label FROM staging_sessions)
WHERE label IS NULL OR start_time >= '2025-10-01'"""

FORECAST_DAYS = f"""
WITH used AS (
    SELECT location_city, date - DATE '2024-12-01' AS day, energy_consumed_kwh AS energy
    FROM {join_facts_to_dimensions("time", "station")}
    WHERE location_city IS NOT NULL AND energy_consumed_kwh BETWEEN 0 AND 500),
wanted AS (
    SELECT location_city, unnest(range(28))::INTEGER AS ahead
    FROM (SELECT DISTINCT location_city FROM used WHERE day < 0))
SELECT location_city, DATE '2024-12-01' + ahead AS date,
    sum(if(day = ahead, energy, 0))::DECIMAL(18,2) AS actual_kwh,
    sum(if(day = ahead % 7 - 7, energy, 0))::DECIMAL(18,2) AS baseline_kwh
FROM wanted JOIN used USING (location_city) GROUP BY location_city, ahead"""
