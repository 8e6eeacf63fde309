"""DuckDB reference queries that produce the expected results for analytics job tests."""

from __future__ import annotations

from chargemart.functions.sql import (
    TOTAL_COST,
    TOTAL_ENERGY,
    SESSION_COUNT,
    join_facts_to_dimensions,
    sum_amount,
)

_EFFICIENCY_FACTS = f"""{join_facts_to_dimensions("vehicle", "environment")}
    WHERE energy_consumed_kwh <= 500 AND distance_driven_km > 0"""
_VALID_DURATION = (
    "end_time > start_time AND end_time <= start_time + INTERVAL 1000 MINUTE"
)

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT location_city, date_trunc('month', date)::DATE AS month_start, {TOTAL_ENERGY}
    FROM {join_facts_to_dimensions("time", "station")} WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, total_energy_kwh / nullif(previous_month_kwh, 0) AS month_ratio,
    total_energy_kwh / nullif(previous_year_kwh, 0) AS year_ratio
FROM (
    SELECT m.location_city, m.month_start, m.total_energy_kwh,
        sum(e.total_energy_kwh) FILTER (year(e.month_start) = year(m.month_start))::DECIMAL(18,2)
            AS year_to_date_kwh,
        max(e.total_energy_kwh) FILTER (e.month_start + INTERVAL 1 MONTH = m.month_start)
            AS previous_month_kwh,
        max(e.total_energy_kwh) FILTER (e.month_start + INTERVAL 1 YEAR = m.month_start)
            AS previous_year_kwh
    FROM months m JOIN months e
        ON e.location_city IS NOT DISTINCT FROM m.location_city AND e.month_start <= m.month_start
    GROUP BY ALL)"""

ROLLING_ENERGY = f"""
WITH days AS (
    SELECT location_city, date, {SESSION_COUNT},
        {sum_amount("coalesce(energy_consumed_kwh, 0)")} AS total_energy_kwh
    FROM {join_facts_to_dimensions("time", "station")}
    WHERE date IS NOT NULL AND location_city IS NOT NULL GROUP BY ALL)
SELECT d.*, {sum_amount("if(d.date - e.date < 7, e.total_energy_kwh, 0)")} AS energy_7d_kwh,
    {sum_amount("e.total_energy_kwh")} AS energy_28d_kwh
FROM days d JOIN days e ON e.location_city = d.location_city AND d.date - e.date BETWEEN 0 AND 27
GROUP BY ALL"""

TOP_STATIONS_PER_CITY = f"""
SELECT year, month, location_city,
    row_number() OVER (city ORDER BY total_cost_usd DESC, station_id)::INTEGER AS station_rank,
    station_id, total_cost_usd,
    total_cost_usd / nullif(sum(total_cost_usd) OVER city, 0) AS revenue_share
FROM (
    SELECT year, month, location_city, station_id, {TOTAL_COST} FROM {join_facts_to_dimensions("time", "station")}
    WHERE (location_city || station_id || year || month || charging_cost_usd) IS NOT NULL
    GROUP BY ALL)
WINDOW city AS (PARTITION BY year, month, location_city)
QUALIFY station_rank <= 3"""

HOURLY_LOAD = f"""
SELECT location_city, hour_start, count(*) AS active_sessions,
    sum(energy_consumed_kwh::DOUBLE
        * epoch(least(end_time, hour_start + INTERVAL 1 HOUR) - greatest(start_time, hour_start))
        / epoch(end_time - start_time)) AS energy_kwh
FROM (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM {join_facts_to_dimensions("time", "station")}
    WHERE energy_consumed_kwh BETWEEN 0 AND 500 AND {_VALID_DURATION})
GROUP BY ALL"""

STATION_OCCUPANCY = f"""
WITH sessions AS (
    SELECT DISTINCT station_id, user_id, start_time, end_time
    FROM {join_facts_to_dimensions("time", "station", "user")}
    WHERE station_id IS NOT NULL AND {_VALID_DURATION}),
instants AS (
    SELECT DISTINCT station_id, unnest([start_time, end_time]) AS instant FROM sessions),
covered AS (
    SELECT i.station_id, instant, count(start_time) AS active,
        count(*) FILTER (start_time = instant) AS starting,
        epoch_us(lead(instant) OVER (PARTITION BY i.station_id ORDER BY instant))
            - epoch_us(instant) AS micros
    FROM instants i LEFT JOIN sessions s
        ON s.station_id = i.station_id AND start_time <= instant AND instant < end_time
    GROUP BY i.station_id, instant)
SELECT station_id, sum(starting)::BIGINT AS sessions_count, max(active) AS peak_sessions,
    first(instant ORDER BY active DESC, instant) AS peak_time,
    (sum(micros) FILTER (active > 0) // 1000000)::BIGINT AS busy_seconds
FROM covered GROUP BY station_id"""

SPEND_RANKING = f"""
SELECT *, row_number() OVER ranking AS spend_rank,
    (sum(total_cost_usd) OVER ranking)::DECIMAL(18,2) AS cumulative_cost_usd,
    sum(total_cost_usd) OVER ranking / nullif(sum(total_cost_usd) OVER (), 0) AS cumulative_share
FROM (
    SELECT user_id, {SESSION_COUNT}, {sum_amount("coalesce(charging_cost_usd, 0)")} AS total_cost_usd
    FROM {join_facts_to_dimensions("user")} WHERE user_id IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY total_cost_usd DESC, user_id)"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT user_id, date FROM {join_facts_to_dimensions("user", "time")} WHERE (user_id || date) IS NOT NULL),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (SELECT user_id, date_trunc('month', min(date))::DATE AS cohort_month
          FROM visits GROUP BY user_id))
SELECT cohort_month, date_diff('month', cohort_month, date)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users,
    count(DISTINCT user_id) / cohort_users AS retention
FROM visits JOIN cohorts USING (user_id) GROUP BY cohort_month, months_since, cohort_users"""

EFFICIENCY_BY_TEMPERATURE = f"""
SELECT vehicle_model, floor(vehicle_age_years)::INTEGER AS age_years,
    (floor(temperature_c / 5) * 5)::INTEGER AS temp_band, {SESSION_COUNT}, {TOTAL_ENERGY},
    {sum_amount("distance_driven_km")} AS total_distance_km,
    sum(energy_consumed_kwh) / sum(distance_driven_km) AS kwh_per_km
FROM {_EFFICIENCY_FACTS} GROUP BY ALL"""

TEMPERATURE_EFFECT = f"""
SELECT vehicle_model, {SESSION_COUNT},
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT vehicle_model, temperature_c AS x,
        (energy_consumed_kwh * 100)::BIGINT / (distance_driven_km * 100)::BIGINT AS y
    FROM {_EFFICIENCY_FACTS} AND temperature_c IS NOT NULL)
GROUP BY vehicle_model"""

SPELLING_GROUPS = """
WITH RECURSIVE spellings AS (
    SELECT lower(trim(location_city, ' ')) AS spelling, count(*) AS row_count
    FROM staging_sessions WHERE spelling <> '' GROUP BY ALL),
shortened AS (
    SELECT spelling, cut, spelling[:cut - 1] || spelling[cut + 1:] AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS cut FROM spellings)),
edits AS (
    SELECT a.spelling AS a, b.spelling AS b FROM shortened a JOIN shortened b USING (cut, rest)
    UNION SELECT spelling, rest FROM shortened WHERE rest IN (SELECT spelling FROM spellings)),
links AS (SELECT a, b FROM edits UNION SELECT b, a FROM edits),
reach AS (
    SELECT spelling, spelling AS other FROM spellings
    UNION SELECT spelling, b FROM reach JOIN links ON a = other)
SELECT own.spelling, own.row_count,
    first(other ORDER BY peer.row_count DESC, other) AS main_spelling, count(*) AS group_size
FROM spellings own JOIN reach USING (spelling) JOIN spellings peer ON peer.spelling = other
GROUP BY ALL"""
