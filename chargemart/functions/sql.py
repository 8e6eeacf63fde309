"""DuckDB SQL fragments shared by each package's ``sql`` module.

Those modules define reference queries for each job's expected output, written for clarity rather
than scalability. The tests compare job results against them; the library itself never runs them.
"""

from __future__ import annotations


def title_case(column: str) -> str:
    tokens = rf"regexp_extract_all(trim({column}, ' '), '[\p{{L}}\p{{Nd}}]+|[^\p{{L}}\p{{Nd}}]+')"
    words = f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce(array_to_string({words}, ''), '') END"


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Divide as integers, rounding half away from zero; DuckDB would divide decimals as doubles."""
    numerator = f"(({dividend})::DECIMAL(30,2) * {100 * 10**scale})::HUGEINT"
    denominator = f"(nullif({divisor}, 0)::DECIMAL(30,2) * 100)::HUGEINT"
    unscaled = f"sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"(({unscaled})::DECIMAL(24,0) * {10**-scale:.{scale}f})"


def mean(column: str) -> str:
    return rounded_quotient(f"sum({column})", f"count({column})", 2) + "::DECIMAL(18,2)"


def sum_amount(column: str) -> str:
    return f"sum({column})::DECIMAL(18,2)"


def join_facts_to_dimensions(
    *dimensions: str, join: str = "JOIN", facts: str = "fact_charging_sessions"
) -> str:
    return " ".join(
        [facts, *(f"{join} dim_{name} USING ({name}_key)" for name in dimensions)]
    )


SESSION_COUNT = "count(*) AS sessions_count"
TOTAL_ENERGY = f"{sum_amount('energy_consumed_kwh')} AS total_energy_kwh"
TOTAL_COST = f"{sum_amount('charging_cost_usd')} AS total_cost_usd"
MEAN_ENERGY = f"{mean('energy_consumed_kwh')} AS avg_energy_kwh"
MEAN_COST = f"{mean('charging_cost_usd')} AS avg_cost_usd"
MEAN_DURATION = f"{mean('charging_duration_min')} AS avg_duration_min"

DAY_PART = """CASE
    WHEN start_time IS NULL OR hour(start_time) < 6 THEN 'Night'
    WHEN hour(start_time) < 12 THEN 'Morning'
    WHEN hour(start_time) < 18 THEN 'Afternoon'
    ELSE 'Evening' END"""
NEGATIVE_READING = "least(energy_consumed_kwh, charging_cost_usd, distance_driven_km, vehicle_age_years) < 0"
INVALID_SOC = "least(soc_start_pct, soc_end_pct) < 0 OR greatest(soc_start_pct, soc_end_pct) > 100"
VALID = (
    f"({NEGATIVE_READING} OR {INVALID_SOC} OR battery_capacity_kwh <= 0) IS NOT TRUE"
)
HAS_NATURAL_KEY = "(user_id || station_id || start_time) IS NOT NULL"
COMPLETE = f"({HAS_NATURAL_KEY} AND (user_type || vehicle_model || location_city || end_time) IS NOT NULL)"
WITHIN_LIMITS = """(
    charging_duration_min > 1000 OR energy_consumed_kwh > 500
    OR soc_start_pct < 0 OR soc_end_pct > 100) IS NOT TRUE"""
