"""Business rules and derived columns for charging sessions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from chargemart.functions.logic import any_null, any_of, is_true
from chargemart.functions.numbers import assignment_cast
from chargemart.model import COLUMN_TYPES

# Costs above this threshold are assumed to be reported in cents.
MAX_COST_USD = 1000
# Sessions beyond these limits are outliers.
MAX_DURATION_MIN = 1000
MAX_ENERGY_KWH = 500

NON_NEGATIVE_COLUMNS = (
    "energy_consumed_kwh",
    "charging_cost_usd",
    "distance_driven_km",
    "vehicle_age_years",
)
SOC_COLUMNS = ("soc_start_pct", "soc_end_pct")
REQUIRED_COLUMNS = (
    "user_id",
    "user_type",
    "vehicle_model",
    "station_id",
    "location_city",
    "start_time",
    "end_time",
)

# Battery bucket labels keyed by exclusive upper bound in kWh, followed by the fallback bucket.
BATTERY_BUCKETS = {40: "<40", 60: "40-59.99", 80: "60-79.99"}
LARGEST_BATTERY_BUCKET = ">=80"


def has_negative_reading() -> Column:
    return is_true(any_of(col(name) < 0 for name in NON_NEGATIVE_COLUMNS))


def has_invalid_soc() -> Column:
    return is_true(any_of(~col(name).between(0, 100) for name in SOC_COLUMNS))


def lacks_battery_capacity() -> Column:
    """Check whether the battery capacity is null, zero or negative."""
    return ~is_true(col("battery_capacity_kwh") > 0)


def is_invalid() -> Column:
    """Check whether a report has an out-of-range numeric value. Nulls are not violations."""
    has_invalid_capacity = is_true(col("battery_capacity_kwh") <= 0)
    return has_negative_reading() | has_invalid_soc() | has_invalid_capacity


def is_incomplete() -> Column:
    """Check whether any required column is null."""
    return any_null(REQUIRED_COLUMNS)


def exceeds_limits(minutes: Column) -> Column:
    """Check whether a session exceeds the maximum plausible duration or energy."""
    return is_true(
        (minutes > MAX_DURATION_MIN) | (col("energy_consumed_kwh") > MAX_ENERGY_KWH)
    )


def is_outlier() -> Column:
    """Check for excessive duration or energy, a start SOC below 0 or an end SOC above 100."""
    soc_out_of_range = is_true((col("soc_start_pct") < 0) | (col("soc_end_pct") > 100))
    return exceeds_limits(col("charging_duration_min")) | soc_out_of_range


def has_plausible_energy() -> Column:
    return col("energy_consumed_kwh").between(0, MAX_ENERGY_KWH)


def rescale_cost(cost: Column) -> Column:
    """Convert costs above ``MAX_COST_USD`` from cents to dollars, rounded to the cent."""
    cost_usd = when(cost > MAX_COST_USD, cost / 100).otherwise(cost)
    return cost_usd.cast(COLUMN_TYPES["charging_cost_usd"])


def hours_to_minutes(hours: Column) -> Column:
    return assignment_cast(hours * 60, COLUMN_TYPES["charging_duration_min"])


def charging_efficiency(energy: Column, distance: Column) -> Column:
    """Return kWh per km to four decimal places, or null unless the distance is positive."""
    # Widen the divisor so Spark keeps enough scale for the final cast to be the only rounding.
    kwh_per_km = when(distance > 0, energy / distance.cast("decimal(14,2)"))
    return kwh_per_km.cast(COLUMN_TYPES["charging_efficiency"])


def battery_bucket(capacity: Column) -> Column:
    """Return the bucket label for a battery capacity. Nulls map to the largest bucket."""
    cases = [when(capacity < bound, label) for bound, label in BATTERY_BUCKETS.items()]
    return coalesce(*cases, lit(LARGEST_BATTERY_BUCKET))
