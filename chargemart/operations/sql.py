"""DuckDB reference queries that the tests use to validate the operations jobs."""

from __future__ import annotations

from chargemart.functions.sql import (
    TOTAL_COST,
    TOTAL_ENERGY,
    HAS_NATURAL_KEY,
    MEAN_COST,
    MEAN_DURATION,
    SESSION_COUNT,
    VALID,
    join_facts_to_dimensions,
    sum_amount,
)
from chargemart.model import DIMENSIONS, FACTS, SCHEMAS, STAR_TABLES
from chargemart.plans.sql import (
    CLEAN_FIRST_FACTS,
    COUNTS_AROUND_RELOAD,
    CSV_RECORDS,
    MINUTES,
    STANDARD_LABELS,
    UPSERTED_FACTS,
    latest_reports_sql,
)

_STORED_FACTS = join_facts_to_dimensions(
    "user", "vehicle", "station", "time", join="LEFT JOIN"
)
_START_MONTH = "year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month"
_MEASUREMENT_COLUMNS = "start_time, energy_consumed_kwh, charging_cost_usd"

_ARCHIVED_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{d.table}', {d.key}, '{d.table}' != 'dim_time' OR used IS NULL, used IS NOT NULL
    FROM {d.table} LEFT JOIN (SELECT DISTINCT {d.key}, true AS used FROM moved) USING ({d.key})"""
    for d in DIMENSIONS
)
ROWS_AFTER_ARCHIVING = f"""
WITH moved AS (FROM {join_facts_to_dimensions("time")} WHERE start_time < '2024-01-01')
SELECT '{FACTS}' AS table_name, session_key AS row_key,
    session_key NOT IN (SELECT session_key FROM moved) AS in_live,
    session_key IN (SELECT session_key FROM moved) AS in_archive
FROM {FACTS} UNION ALL {_ARCHIVED_MEMBERS}"""

LOOKUPS_AROUND_RELOAD = f"""
WITH phases AS (
    SELECT 'before' AS phase, * FROM {_STORED_FACTS}
    UNION ALL BY NAME SELECT 'after' AS phase, * FROM ({CLEAN_FIRST_FACTS}))
SELECT phase,
    unnest(if(vehicle_model = 'Solvarro S3', ['user', 'user_vehicle'], ['user'])) AS lookup,
    user_id, vehicle_model, station_id, charger_type, {_MEASUREMENT_COLUMNS}
FROM phases WHERE user_id = 'U-00000101'"""

_IN_PERIOD = "start_time >= '2024-11-01' AND start_time < '2024-12-01'"
_SHARED_LOOKUPS = " UNION ALL ".join(
    f"""SELECT phase, '{name}' AS lookup, previous_key, user_id, station_id, {_MEASUREMENT_COLUMNS}
    FROM phases WHERE {condition}"""
    for name, condition in {
        "user": "user_id = 'U-00000101'",
        "station": "station_id = 'ST-00000002'",
        "period": _IN_PERIOD,
        "station_period": f"station_id = 'ST-00000002' AND {_IN_PERIOD}",
        "vehicle": "phase = 'stored' AND vehicle_key = 5",
    }.items()
)
LOOKUPS_AROUND_MERGE = f"""
WITH phases AS (
    SELECT 'stored' AS phase, session_key AS previous_key, * FROM {_STORED_FACTS}
    UNION ALL BY NAME SELECT 'merged' AS phase, * FROM ({UPSERTED_FACTS}))
{_SHARED_LOOKUPS}"""

# Per summary: additional grouping columns, aggregates, and the dimension required besides time.
_SUMMARIES = {
    "monthly_city_summary": (["location_city"], [TOTAL_ENERGY, TOTAL_COST], "station"),
    "monthly_user_type_summary": (["user_type"], [TOTAL_ENERGY, MEAN_COST], "user"),
    "station_monthly_summary": (
        ["station_id", "location_city", "charger_type"],
        [TOTAL_ENERGY, TOTAL_COST, MEAN_DURATION],
        "station",
    ),
}
_ALL_MEMBERS = "true AS has_time, true AS has_user, true AS has_station"
_STORED_SESSIONS = f"""
SELECT *, dim_time.time_key IS NOT NULL AS has_time, dim_user.user_key IS NOT NULL AS has_user,
    dim_station.station_key IS NOT NULL AS has_station
FROM {_STORED_FACTS}"""


def _summaries_sql(sessions: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"""SELECT '{name}' AS summary_name, year, month, {", ".join([*grain, SESSION_COUNT, *aggregates])}
        FROM {sessions} WHERE has_time AND has_{dimension} GROUP BY ALL"""
        for name, (grain, aggregates, dimension) in _SUMMARIES.items()
    )


def _merge_sql(sessions: str, staging: str) -> str:
    return f"""
    WITH batch AS (
        SELECT * REPLACE ({STANDARD_LABELS}), {MINUTES} AS charging_duration_min,
            {_START_MONTH}, {_ALL_MEMBERS}
        FROM ({latest_reports_sql(staging)}) WHERE {HAS_NATURAL_KEY} AND {VALID})
    FROM {sessions} ANTI JOIN batch USING (user_id, start_time, station_id)
    UNION ALL BY NAME FROM batch"""


_GROUP_KEYS = (
    "summary_name year month station_id location_city charger_type user_type".split()
)
SUMMARIES_AFTER_BOTH_BATCHES = f"""
WITH stored AS ({_STORED_SESSIONS}),
delivered AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS session_id, *
    FROM ({CSV_RECORDS}) WHERE good),
after_staging AS ({_merge_sql("stored", "staging_sessions")}),
after_files AS ({_merge_sql("after_staging", "delivered")})
SELECT {", ".join(f"later.{name}" for name in _GROUP_KEYS)}, later.sessions_count,
    coalesce(earlier.sessions_count, 0) AS previous_sessions_count, later.total_energy_kwh,
    later.total_cost_usd, later.avg_cost_usd, later.avg_duration_min
FROM ({_summaries_sql("after_files")}) later LEFT JOIN ({_summaries_sql("stored")}) earlier
    ON {" AND ".join(f"later.{name} IS NOT DISTINCT FROM earlier.{name}" for name in _GROUP_KEYS)}"""


def _catalog_sql(phase: str, star_state: str, summary_state: str) -> str:
    """Build the catalog query for a phase. Each state is either 'before' or 'after' the reload."""
    entries = [
        (
            name,
            f"SELECT rows_{star_state} FROM counts WHERE table_name = '{name}'",
            f"SELECT {TOTAL_ENERGY} FROM sessions_{star_state} WHERE '{name}' = '{FACTS}'",
            SCHEMAS[name].names,
        )
        for name in STAR_TABLES
    ] + [
        (
            name,
            f"SELECT count(*) FROM summaries_{summary_state} WHERE summary_name = '{name}'",
            f"""SELECT {sum_amount("total_energy_kwh")}
            FROM summaries_{summary_state} WHERE summary_name = '{name}'""",
            [
                "year",
                "month",
                *grain,
                *(expr.rpartition(" ")[2] for expr in [SESSION_COUNT, *aggregates]),
            ],
        )
        for name, (grain, aggregates, _) in _SUMMARIES.items()
    ]
    return " UNION ALL ".join(
        f"""SELECT '{phase}' AS phase, '{name}' AS table_name, ({count_sql}) AS row_count,
        ({energy_sql}) AS total_energy_kwh, '{",".join(sorted(columns))}' AS column_names"""
        for name, count_sql, energy_sql, columns in entries
    )


CATALOG_IN_EACH_PHASE = f"""
WITH counts AS ({COUNTS_AROUND_RELOAD}),
sessions_before AS ({_STORED_SESSIONS}),
sessions_after AS (SELECT *, {_START_MONTH}, {_ALL_MEMBERS} FROM ({CLEAN_FIRST_FACTS})),
summaries_before AS ({_summaries_sql("sessions_before")}),
summaries_after AS ({_summaries_sql("sessions_after")})
{_catalog_sql("imported", "before", "before")}
UNION ALL {_catalog_sql("reloaded", "after", "before")}
UNION ALL {_catalog_sql("refreshed", "after", "after")}"""
