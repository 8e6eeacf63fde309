"""Data quality fixes for tables that are already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from chargemart.functions.charging import (
    charging_efficiency,
    is_outlier,
    lacks_battery_capacity,
)
from chargemart.functions.times import day_part
from chargemart.operators.cleaning import (
    conform_to_schema,
    delete_where,
    replace_with_mean,
)
from chargemart.sources.warehouse import Warehouse


def repair_batteries(vehicles: DataFrame) -> DataFrame:
    """Impute missing or invalid battery capacities with the unweighted mean of all members."""
    return replace_with_mean(
        vehicles, "battery_capacity_kwh", where=lacks_battery_capacity()
    )


def recompute_day_parts(times: DataFrame) -> DataFrame:
    """Recompute ``time_of_day`` from the start time, without deduplicating members."""
    return times.withColumn("time_of_day", day_part(col("start_time")))


def drop_outliers(facts: DataFrame) -> DataFrame:
    return delete_where(facts, is_outlier())


def add_efficiency(facts: DataFrame) -> DataFrame:
    efficiency = charging_efficiency(
        col("energy_consumed_kwh"), col("distance_driven_km")
    )
    return facts.withColumn("charging_efficiency", efficiency)


def repair_facts(facts: DataFrame) -> DataFrame:
    """Add ``charging_efficiency`` and remove outliers. Surrogate keys are not renumbered."""
    return add_efficiency(drop_outliers(facts))


def retype_column(
    warehouse: Warehouse, table: str, column: str, data_type: DataType
) -> DataFrame:
    """Cast a stored column to a new type. If any value fails the cast, the table is unchanged."""
    df = warehouse.read(table)
    if column not in df.columns:
        raise ValueError(f"{table} has no column {column}")
    fields = [
        StructField(column, data_type) if f.name == column else f for f in df.schema
    ]
    return warehouse.replace(table, conform_to_schema(df, StructType(fields)))
