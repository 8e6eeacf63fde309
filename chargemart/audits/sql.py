"""DuckDB reference queries that the tests use to verify the audit jobs."""

from __future__ import annotations

from chargemart.functions.sql import (
    COMPLETE,
    DAY_PART,
    HAS_NATURAL_KEY,
    INVALID_SOC,
    NEGATIVE_READING,
    join_facts_to_dimensions,
    sum_amount,
)
from chargemart.model import (
    DIMENSIONS,
    FOREIGN_KEYS,
    REPORTED_COLUMNS,
    STAR_TABLES,
    TEXT_LIMITS,
)
from chargemart.plans.sql import (
    CLEAN_FIRST_FACTS,
    CLEANED_STAGING,
    LATEST_REPORTS,
    LOAD_FIRST_FACTS,
    STANDARD_LABELS,
)

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in STAR_TABLES
)

FOREIGN_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{dim.table}' AS table_name,
        count(session_key) FILTER (m.{dim.key} IS NOT NULL) AS matched_facts,
        count(session_key) FILTER (f.{dim.key} IS NULL) AS null_facts,
        count(f.{dim.key}) FILTER (m.{dim.key} IS NULL) AS orphan_facts,
        count(DISTINCT f.{dim.key}) FILTER (m.{dim.key} IS NULL) AS orphan_keys,
        count(*) FILTER (session_key IS NULL) AS unused_members
    FROM fact_charging_sessions f FULL JOIN {dim.table} m ON f.{dim.key} = m.{dim.key}"""
    for dim in DIMENSIONS
)

LOOKUP_AMBIGUITY = " UNION ALL ".join(
    f"""SELECT '{dim.table}' AS table_name, members AS row_count,
        (members - reachable)::BIGINT AS unreachable_members,
        ambiguous_values, ambiguous_members, max_members
    FROM (
        SELECT (SELECT count(*) FROM {dim.table}) AS members, coalesce(sum(n), 0) AS reachable,
            count(*) FILTER (n > 1) AS ambiguous_values,
            coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS ambiguous_members,
            coalesce(max(n), 0) AS max_members
        FROM (SELECT count(*) AS n FROM {dim.table}
              WHERE {" AND ".join(f"{name} IS NOT NULL" for name in dim.lookup)}
              GROUP BY {", ".join(dim.lookup)}))""" for dim in DIMENSIONS
)

DUPLICATE_SESSIONS = f"""
SELECT user_id, station_id, start_time, count(*) AS fact_rows,
    min(session_key) AS first_session_key,
    coalesce(sum(energy_consumed_kwh) FILTER (copy > 1), 0)::DECIMAL(18,2) AS excess_energy_kwh,
    coalesce(sum(charging_cost_usd) FILTER (copy > 1), 0)::DECIMAL(18,2) AS excess_cost_usd
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, station_id, start_time ORDER BY session_key)
        AS copy
    FROM {join_facts_to_dimensions("user", "station", "time")} WHERE {HAS_NATURAL_KEY})
GROUP BY ALL HAVING count(*) > 1"""

CLEANED_COUNT = f"SELECT count(*) AS cleaned_records FROM ({CLEANED_STAGING})"

REDELIVERED_FILES = """
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS first_file_name,
    len(content) AS data_lines
FROM (SELECT file_name, list(line_no || ':' || line_text ORDER BY line_no) AS content
      FROM session_csv_lines WHERE line_no > 1 GROUP BY file_name)
QUALIFY file_name <> first_file_name"""

SUPERSEDED_REPORTS = f"""
SELECT old.session_id, user_id, start_time, station_id, kept.session_id AS kept_session_id,
    {" AND ".join(f"(old.{c} IS NOT DISTINCT FROM kept.{c})" for c in REPORTED_COLUMNS)}
        AS same_values
FROM staging_sessions old JOIN ({LATEST_REPORTS}) kept USING (user_id, start_time, station_id)
WHERE old.session_id <> kept.session_id"""

RULE_VIOLATIONS = f"""
SELECT station_id, count(*) AS row_count,
    count(*) FILTER ({NEGATIVE_READING}) AS negative_rows,
    count(*) FILTER ({INVALID_SOC}) AS bad_soc_rows,
    count(*) FILTER (coalesce(battery_capacity_kwh, 0) <= 0) AS bad_battery_rows,
    count(*) FILTER (NOT {COMPLETE}) AS incomplete_rows,
    count(*) FILTER (charging_cost_usd > 1000) AS high_cost_rows,
    count(*) FILTER (energy_consumed_kwh > 500 OR charging_duration_hr > 16.67) AS outlier_rows,
    count(*) FILTER (end_time < start_time) AS reversed_time_rows,
    count(start_time) FILTER (lower(trim(time_of_day, ' ')) <> lower({DAY_PART}))
        AS wrong_day_part_rows
FROM staging_sessions GROUP BY station_id"""


def _build_profile_query(column: str) -> str:
    kind = (
        "text"
        if column in TEXT_LIMITS
        else "time" if column.endswith("_time") else "number"
    )
    number, time, text = (
        column if kind == k else "NULL" for k in ("number", "time", "text")
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count,
        min({number}::DECIMAL(8,2)) AS min_number, max({number}::DECIMAL(8,2)) AS max_number,
        min({time}::TIMESTAMP) AS min_time, max({time}::TIMESTAMP) AS max_time,
        max(length({text}::VARCHAR))::INTEGER AS max_length
    FROM staging_sessions"""


COLUMN_PROFILE = " UNION ALL ".join(map(_build_profile_query, REPORTED_COLUMNS))

RESOLVED_KEYS = f"""
SELECT session_id, {", ".join(f"min({key}) AS {key}" for key in FOREIGN_KEYS)},
    count(*) FILTER ({" AND ".join(f"{key} IS NOT NULL" for key in FOREIGN_KEYS)}) AS fact_rows
FROM (
    SELECT * REPLACE ({STANDARD_LABELS}, coalesce(battery_capacity_kwh, 0) AS battery_capacity_kwh,
        coalesce(vehicle_age_years, 0) AS vehicle_age_years,
        coalesce(temperature_c, 0) AS temperature_c)
    FROM staging_sessions)
{" ".join(f"LEFT JOIN {dim.table} USING ({', '.join(dim.lookup)})" for dim in DIMENSIONS)}
GROUP BY session_id"""

ROW_OUTCOMES = f"""
SELECT session_id,
    CASE WHEN facts > 1 THEN 'repeated' WHEN facts = 1 THEN 'loaded'
        WHEN session_id IN (SELECT session_id FROM ({CLEANED_STAGING})) THEN 'incomplete'
        WHEN session_id IN (SELECT session_id FROM ({LATEST_REPORTS})) THEN 'invalid'
        ELSE 'superseded' END AS outcome,
    coalesce(facts, 0) AS fact_rows
FROM staging_sessions LEFT JOIN (
    SELECT session_id, count(*) AS facts FROM ({CLEAN_FIRST_FACTS}) GROUP BY session_id)
USING (session_id)"""

LOAD_DIFFERENCES = f"""
WITH etl AS ({CLEAN_FIRST_FACTS}), elt AS ({LOAD_FIRST_FACTS}),
facts AS (
    SELECT start_time, session_id AS etl_id, energy_consumed_kwh AS etl_energy,
        charging_cost_usd AS etl_cost, session_id IN (SELECT session_id FROM elt) AS in_both,
        EXISTS (FROM elt WHERE elt.session_id = etl.session_id
                AND elt.charging_cost_usd IS DISTINCT FROM etl.charging_cost_usd) AS changed
    FROM etl
    UNION ALL BY NAME
    SELECT start_time, session_id AS elt_id, energy_consumed_kwh AS elt_energy,
        charging_cost_usd AS elt_cost
    FROM elt)
SELECT *, etl_facts = elt_facts AND (etl_energy_kwh IS NOT DISTINCT FROM elt_energy_kwh)
    AND (etl_cost_usd IS NOT DISTINCT FROM elt_cost_usd) AS agree
FROM (
    SELECT year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month,
        count(etl_id) AS etl_facts, count(elt_id) AS elt_facts,
        {sum_amount("etl_energy")} AS etl_energy_kwh, {sum_amount("elt_energy")} AS elt_energy_kwh,
        {sum_amount("etl_cost")} AS etl_cost_usd, {sum_amount("elt_cost")} AS elt_cost_usd,
        count(DISTINCT etl_id) FILTER (NOT in_both) AS only_etl_sessions,
        count(DISTINCT etl_id) FILTER (changed) AS cost_changed_sessions
    FROM facts GROUP BY ALL)"""
