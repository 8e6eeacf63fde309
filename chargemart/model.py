"""Data model of the charging warehouse: table names, columns, types and dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STAGING = "staging_sessions"
CSV_LINES = "session_csv_lines"
FACTS = "fact_charging_sessions"

# A column has the same type in every table that contains it.
COLUMN_TYPES: dict[str, DataType] = {
    "session_id": LongType(),
    "session_key": LongType(),
    "user_key": LongType(),
    "user_id": StringType(),
    "user_type": StringType(),
    "vehicle_key": LongType(),
    "vehicle_model": StringType(),
    "battery_capacity_kwh": DecimalType(6, 2),
    "vehicle_age_years": DecimalType(5, 2),
    "station_key": LongType(),
    "station_id": StringType(),
    "location_city": StringType(),
    "charger_type": StringType(),
    "time_key": LongType(),
    "start_time": TimestampNTZType(),
    "end_time": TimestampNTZType(),
    "date": DateType(),
    "day_of_week": StringType(),
    "month": IntegerType(),
    "year": IntegerType(),
    "time_of_day": StringType(),
    "environment_key": LongType(),
    "temperature_c": DecimalType(5, 2),
    "energy_consumed_kwh": DecimalType(8, 2),
    "charging_cost_usd": DecimalType(8, 2),
    "charging_duration_hr": DecimalType(5, 2),
    "charging_duration_min": IntegerType(),
    "charging_rate_kw": DecimalType(6, 2),
    "charging_efficiency": DecimalType(12, 4),
    "distance_driven_km": DecimalType(8, 2),
    "soc_start_pct": DecimalType(5, 2),
    "soc_end_pct": DecimalType(5, 2),
    "file_name": StringType(),
    "line_no": LongType(),
    "line_text": StringType(),
    "reason": StringType(),
    "hour_start": TimestampNTZType(),
    "reports_count": LongType(),
    "sessions_count": LongType(),
}

# Maximum length, in characters, of each string column in staging.
TEXT_LIMITS = {
    "user_id": 50,
    "vehicle_model": 100,
    "station_id": 50,
    "location_city": 100,
    "time_of_day": 20,
    "day_of_week": 15,
    "charger_type": 50,
    "user_type": 30,
}

# Source columns of a session record, in CSV field order.
REPORTED_COLUMNS = (
    "user_id",
    "vehicle_model",
    "battery_capacity_kwh",
    "station_id",
    "location_city",
    "start_time",
    "end_time",
    "energy_consumed_kwh",
    "charging_duration_hr",
    "charging_rate_kw",
    "charging_cost_usd",
    "time_of_day",
    "day_of_week",
    "soc_start_pct",
    "soc_end_pct",
    "distance_driven_km",
    "temperature_c",
    "vehicle_age_years",
    "charger_type",
    "user_type",
)
STAGING_COLUMNS = ("session_id", *REPORTED_COLUMNS)

# Records that match on these columns describe the same session. The timestamp comes first
# because Spark sorts by a prefix of the first key, and IDs tend to share a common prefix.
SESSION_NATURAL_KEY = ("start_time", "user_id", "station_id")

# Free-text columns that are standardized on load. IDs are never modified.
LABEL_COLUMNS = (
    "vehicle_model",
    "location_city",
    "time_of_day",
    "day_of_week",
    "charger_type",
    "user_type",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one surrogate key per distinct combination of source attributes.

    ``lookup`` lists the join keys that a full load uses to find a session's member. If it omits
    some attributes, a session can match multiple members. ``columns`` lists the columns stored
    after the key, in order, including derived columns.
    """

    table: str
    key: str
    columns: tuple[str, ...]
    lookup: tuple[str, ...]

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that come directly from the source record."""
        return tuple(name for name in self.columns if name in REPORTED_COLUMNS)


USER = Dimension(
    "dim_user",
    "user_key",
    columns=("user_id", "user_type"),
    lookup=("user_id", "user_type"),
)
VEHICLE = Dimension(
    "dim_vehicle",
    "vehicle_key",
    columns=("vehicle_model", "battery_capacity_kwh", "vehicle_age_years"),
    lookup=("vehicle_model", "battery_capacity_kwh", "vehicle_age_years"),
)
STATION = Dimension(
    "dim_station",
    "station_key",
    columns=("station_id", "location_city", "charger_type"),
    lookup=("station_id", "location_city"),
)
TIME = Dimension(
    "dim_time",
    "time_key",
    columns=(
        "start_time",
        "end_time",
        "date",
        "day_of_week",
        "month",
        "year",
        "time_of_day",
    ),
    lookup=("start_time", "end_time"),
)
ENVIRONMENT = Dimension(
    "dim_environment",
    "environment_key",
    columns=("temperature_c",),
    lookup=("temperature_c",),
)
DIMENSIONS = (USER, VEHICLE, STATION, TIME, ENVIRONMENT)

ATTRIBUTES = tuple(name for dimension in DIMENSIONS for name in dimension.attributes)
FOREIGN_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
FACT_MEASURES = (
    "energy_consumed_kwh",
    "charging_cost_usd",
    "charging_duration_min",
    "distance_driven_km",
    "soc_start_pct",
    "soc_end_pct",
)
FACT_COLUMNS = ("session_key", *FOREIGN_KEYS, *FACT_MEASURES)

# Primary keys of the six star schema tables, dimensions first.
PRIMARY_KEYS = {**{d.table: d.key for d in DIMENSIONS}, FACTS: "session_key"}
STAR_TABLES = tuple(PRIMARY_KEYS)


def schema_of(*columns: str) -> StructType:
    """Build a schema from the given column names, in order."""
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in columns])


SCHEMAS = {
    STAGING: schema_of(*STAGING_COLUMNS),
    CSV_LINES: schema_of("file_name", "line_no", "line_text"),
    FACTS: schema_of(*FACT_COLUMNS),
    **{d.table: schema_of(d.key, *d.columns) for d in DIMENSIONS},
}
