"""DuckDB reference queries that the tests compare with the output of the load jobs."""

from __future__ import annotations

from chargemart.functions.sql import (
    COMPLETE,
    DAY_PART,
    HAS_NATURAL_KEY,
    VALID,
    WITHIN_LIMITS,
    join_facts_to_dimensions,
    mean,
    rounded_quotient,
    title_case,
)
from chargemart.model import (
    ATTRIBUTES,
    COLUMN_TYPES,
    DIMENSIONS,
    FACT_MEASURES,
    LABEL_COLUMNS,
    REPORTED_COLUMNS,
    TEXT_LIMITS,
)

LOADED_COLUMNS = ", ".join(["session_id", *ATTRIBUTES, *FACT_MEASURES])
STANDARD_LABELS = ", ".join(
    f"{title_case(label)} AS {label}" for label in LABEL_COLUMNS
)
MINUTES = "round(charging_duration_hr * 60)::INTEGER"
_COST_IN_DOLLARS = """if(charging_cost_usd > 1000, round(charging_cost_usd * 0.01, 2),
    coalesce(charging_cost_usd, 0))::DECIMAL(8,2) AS charging_cost_usd"""
_ZERO_FILLED = ", ".join(
    f"coalesce({name}, 0)::{COLUMN_TYPES[name].simpleString()} AS {name}"
    for name in (
        "battery_capacity_kwh",
        "energy_consumed_kwh",
        "soc_start_pct",
        "soc_end_pct",
        "distance_driven_km",
        "vehicle_age_years",
    )
)
_EFFICIENCY = f"""CASE WHEN distance_driven_km > 0
    THEN {rounded_quotient("energy_consumed_kwh", "distance_driven_km", 4)}
    END::DECIMAL(12,4) AS charging_efficiency"""
_SESSION_KEY = """row_number() OVER (
    ORDER BY start_time, end_time, day_of_week, time_of_day, session_id, charger_type
) AS session_key"""


def latest_reports_sql(staging: str = "staging_sessions") -> str:
    return f"""
    SELECT * FROM {staging}
    QUALIFY NOT {HAS_NATURAL_KEY}
        OR session_id = max(session_id) OVER (PARTITION BY user_id, start_time, station_id)"""


def cleaned_staging_sql(staging: str = "staging_sessions") -> str:
    return f"""
    WITH survivors AS ({latest_reports_sql(staging)})
    FROM (
        SELECT * REPLACE ({_COST_IN_DOLLARS}, {_ZERO_FILLED}, {STANDARD_LABELS},
            coalesce(temperature_c, (SELECT {mean("temperature_c")} FROM survivors))::DECIMAL(5,2)
                AS temperature_c)
        FROM survivors)
    WHERE {VALID}"""


def _fan_out_sql(sessions: str) -> str:
    """Build SQL that repeats each loadable session per station charger type and time label pair."""
    return f"""
    WITH sessions AS ({sessions})
    FROM (SELECT * EXCLUDE (charger_type, day_of_week, time_of_day) FROM sessions
          WHERE {COMPLETE} AND battery_capacity_kwh + vehicle_age_years + temperature_c IS NOT NULL)
    NATURAL JOIN (SELECT DISTINCT station_id, location_city, charger_type FROM sessions)
    NATURAL JOIN (SELECT DISTINCT start_time, end_time, day_of_week, time_of_day FROM sessions)"""


def _guarded_facts_sql(sessions: str) -> str:
    return f"""
    SELECT {_SESSION_KEY}, {LOADED_COLUMNS}
    FROM (SELECT * REPLACE ({_COST_IN_DOLLARS}), coalesce({MINUTES}, 0) AS charging_duration_min
          FROM ({sessions}))"""


def clean_first_facts_sql(staging: str = "staging_sessions") -> str:
    return _guarded_facts_sql(_fan_out_sql(cleaned_staging_sql(staging)))


def _dimension_sql(
    name: str, attributes: str, required: str, columns: str = "*"
) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {attributes}) AS {name}_key, {columns}
    FROM (SELECT DISTINCT {attributes} FROM ({cleaned_staging_sql()}) WHERE ({required}) IS NOT NULL)"""


def _csv_value_sql(position: int, name: str) -> str:
    field = f"fields[{position}]"
    text = f"""if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), nullif({field}, ''))"""
    if name in TEXT_LIMITS:
        return f"if(length({text}) <= {TEXT_LIMITS[name]}, {text}, NULL)"
    if name.endswith("_time"):
        timestamp = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
        return f"if({timestamp}::VARCHAR = {text} AND length({text}) = 19, {timestamp}, NULL)"
    rounded = f"round(TRY_CAST({text} AS DECIMAL(38,18)), 2)"
    number = f"TRY_CAST({rounded} AS {COLUMN_TYPES[name].simpleString()})"
    return rf"if(regexp_full_match({text}, '-?\d+(\.\d+)?'), {number}, NULL)"


_CSV_FIELDS = list(enumerate(REPORTED_COLUMNS, start=1))
CSV_RECORDS = f"""
SELECT * EXCLUDE (fields), coalesce(
    line_no > 1 AND len(fields) = 20 AND array_to_string(fields, ',') = line_text
    AND {" AND ".join(f"({name} IS NOT NULL OR fields[{pos}] = '')" for pos, name in _CSV_FIELDS)},
    false) AS good
FROM (
    SELECT *, {", ".join(f"{_csv_value_sql(pos, name)} AS {name}" for pos, name in _CSV_FIELDS)}
    FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
          FROM session_csv_lines))"""

FILE_VALIDATION_RESULTS = f"""
SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND NOT good) AS bad_lines,
    min(line_no) FILTER (line_no > 1 AND NOT good) AS first_bad_line, bad_lines = 0 AS loadable
FROM ({CSV_RECORDS}) GROUP BY file_name"""

APPENDED_FILES = f"""
SELECT file_name, rows_added, rows_rejected,
    if(rows_added > 0, last_id - rows_added + 1, NULL)::BIGINT AS first_session_id,
    if(rows_added > 0, last_id, NULL)::BIGINT AS last_session_id
FROM (
    SELECT file_name, data_lines - bad_lines AS rows_added, bad_lines AS rows_rejected,
        sum(rows_added) OVER (ORDER BY file_name)
            + (SELECT coalesce(max(session_id), 0) FROM staging_sessions) AS last_id
    FROM ({FILE_VALIDATION_RESULTS}))"""

LATEST_REPORTS = latest_reports_sql()
CLEANED_STAGING = cleaned_staging_sql()
CHECKED_STAGING = f"SELECT * FROM ({LATEST_REPORTS}) WHERE {VALID} AND {COMPLETE}"
CHECKED_SESSIONS = f"""
SELECT * REPLACE ({STANDARD_LABELS}), {MINUTES} AS charging_duration_min FROM ({CHECKED_STAGING})"""

USER_MEMBERS = _dimension_sql("user", "user_id, user_type", "user_id || user_type")
VEHICLE_MEMBERS = _dimension_sql(
    "vehicle", "vehicle_model, battery_capacity_kwh, vehicle_age_years", "vehicle_model"
)
STATION_MEMBERS = _dimension_sql(
    "station", "station_id, location_city, charger_type", "station_id || location_city"
)
TIME_MEMBERS = _dimension_sql(
    "time",
    "start_time, end_time, day_of_week, time_of_day",
    "end_time - start_time",
    """start_time, end_time, start_time::DATE AS date, day_of_week,
    month(start_time)::INTEGER AS month, year(start_time)::INTEGER AS year, time_of_day""",
)
ENVIRONMENT_MEMBERS = _dimension_sql("environment", "temperature_c", "temperature_c")

CLEAN_FIRST_FACTS = clean_first_facts_sql()
SINGLE_GRAIN_FACTS = _guarded_facts_sql(
    f"SELECT * FROM ({CLEANED_STAGING}) WHERE {COMPLETE} AND temperature_c IS NOT NULL"
)
LOAD_FIRST_FACTS = f"""
SELECT * REPLACE ({DAY_PART} AS time_of_day), {_EFFICIENCY}
FROM (SELECT {_SESSION_KEY}, {LOADED_COLUMNS} FROM ({_fan_out_sql(CHECKED_SESSIONS)}))
WHERE {WITHIN_LIMITS}"""

COUNTS_AROUND_RELOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        (SELECT count(*) FROM ({reload_sql})) AS rows_after"""
    for table, reload_sql in {
        "staging_sessions": CLEANED_STAGING,
        "dim_user": USER_MEMBERS,
        "dim_vehicle": VEHICLE_MEMBERS,
        "dim_station": STATION_MEMBERS,
        "dim_time": TIME_MEMBERS,
        "dim_environment": ENVIRONMENT_MEMBERS,
        "fact_charging_sessions": CLEAN_FIRST_FACTS,
    }.items()
)

_DIMENSIONS = ("user", "vehicle", "station", "time", "environment")
_DANGLING = " OR ".join(
    f"({name}_key IS NOT NULL AND {name}_key NOT IN (SELECT {name}_key FROM dim_{name}))"
    for name in _DIMENSIONS
)
IMPORT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
        count(*) FILTER (NOT rejected) AS rows_loaded, count(*) FILTER (rejected) AS rows_rejected
    FROM (SELECT {reject_condition} AS rejected FROM {table})"""
    for table, reject_condition in [
        *((f"dim_{name}", "false") for name in _DIMENSIONS),
        ("fact_charging_sessions", _DANGLING),
    ]
)

REPAIRED_VEHICLES = f"""
SELECT * REPLACE (
    if(repaired, (SELECT {mean("battery_capacity_kwh")} FROM dim_vehicle),
       battery_capacity_kwh)::DECIMAL(6,2) AS battery_capacity_kwh)
FROM (SELECT *, coalesce(battery_capacity_kwh, 0) <= 0 AS repaired FROM dim_vehicle)"""

RECOMPUTED_DAY_PARTS = f"""
SELECT t.* REPLACE ({DAY_PART} AS time_of_day), t.time_of_day IS DISTINCT FROM {DAY_PART} AS changed
FROM dim_time t"""

REPAIRED_FACTS = (
    f"SELECT *, {_EFFICIENCY} FROM fact_charging_sessions WHERE {WITHIN_LIMITS}"
)

DEDUPLICATED_FACTS = f"""
SELECT fact_charging_sessions.* FROM {join_facts_to_dimensions("user", "time", "station", join="LEFT JOIN")}
QUALIFY NOT {HAS_NATURAL_KEY}
    OR session_key = min(session_key) OVER (PARTITION BY user_id, start_time, station_id)"""

_CANONICAL_KEY_JOINS = " ".join(
    f"""LEFT JOIN (SELECT {d.key}, min({d.key}) OVER (PARTITION BY {", ".join(d.columns)}) AS kept
        FROM {d.table}) {d.table} USING ({d.key})"""
    for d in DIMENSIONS
)
REMAPPED_FACTS = f"""
SELECT f.* REPLACE (
    {", ".join(f"coalesce({d.table}.kept, f.{d.key}) AS {d.key}" for d in DIMENSIONS)})
FROM fact_charging_sessions f {_CANONICAL_KEY_JOINS}"""

MERGED_USERS = f"""
SELECT user_key, user_key AS previous_key, user_id, user_type FROM dim_user
UNION ALL
SELECT row_number() OVER (ORDER BY user_id, user_type)
    + (SELECT coalesce(max(user_key), 0) FROM dim_user), NULL, user_id, user_type
FROM (
    SELECT user_id, {title_case("user_type")} AS user_type FROM staging_sessions
    WHERE user_id IS NOT NULL AND user_type IS NOT NULL
    EXCEPT SELECT user_id, user_type FROM dim_user)"""

# Omit session_key, since an inserted fact may be assigned any unused key.
UPSERTED_FACTS = f"""
WITH old AS (FROM {join_facts_to_dimensions("user", "time", "station", join="LEFT JOIN")}),
batch AS (FROM ({LATEST_REPORTS}) WHERE {HAS_NATURAL_KEY} AND {VALID})
SELECT session_key AS previous_key, NULL::BIGINT AS session_id, 'kept' AS action,
    user_id, start_time, station_id, energy_consumed_kwh, charging_cost_usd
FROM old ANTI JOIN batch USING (user_id, start_time, station_id)
UNION ALL
SELECT lowest, session_id, if(lowest IS NULL, 'inserted', 'updated'),
    user_id, start_time, station_id, energy_consumed_kwh, charging_cost_usd
FROM batch NATURAL LEFT JOIN (
    SELECT user_id, start_time, station_id, min(session_key) AS lowest FROM old GROUP BY ALL)"""

USER_TYPE_VERSIONS = f"""
WITH typed AS (
    SELECT user_id, start_time, arg_max({title_case("user_type")}, session_id) AS user_type
    FROM staging_sessions WHERE (user_id || user_type || start_time) IS NOT NULL
    GROUP BY user_id, start_time),
marked AS (
    SELECT *, user_type IS DISTINCT FROM
        lag(user_type) OVER (PARTITION BY user_id ORDER BY start_time) AS opens FROM typed),
versions AS (
    SELECT user_id, version, user_type, min(start_time) AS valid_from, count(*) AS sessions_count
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY start_time)::INTEGER
              AS version FROM marked)
    GROUP BY ALL)
SELECT user_id, version, user_type, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, sessions_count
FROM versions"""

_REPAIRED_FOREIGN_KEYS = ", ".join(
    f"""coalesce({d.table}.{d.key},
        (SELECT min({d.key}) FROM {d.table}
         WHERE {" AND ".join(f"{column} IS NULL" for column in d.columns)}),
        (SELECT least(min({d.key}), 0) - 1 FROM {d.table})) AS {d.key}"""
    for d in DIMENSIONS
)
FACTS_WITH_UNKNOWN_MEMBERS = f"""
SELECT session_key, {_REPAIRED_FOREIGN_KEYS}, {", ".join(FACT_MEASURES)},
    {" + ".join(f"({d.table}.{d.key} IS NULL)::INTEGER" for d in DIMENSIONS)} AS repaired_keys
FROM {join_facts_to_dimensions(*_DIMENSIONS, join="LEFT JOIN")}"""
