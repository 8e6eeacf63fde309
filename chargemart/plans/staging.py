"""Staging data cleaning for the clean-first (ETL) and load-first (ELT) full loads.

Deduplication always runs before validation, so a session is dropped entirely if its latest
report is invalid, even if an earlier report was valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chargemart.functions.charging import (
    NON_NEGATIVE_COLUMNS,
    SOC_COLUMNS,
    is_incomplete,
    is_invalid,
    lacks_battery_capacity,
    rescale_cost,
)
from chargemart.model import LABEL_COLUMNS, SESSION_NATURAL_KEY
from chargemart.operators.cleaning import (
    delete_where,
    fill_with_zero,
    replace_with_mean,
    standardize_text,
)
from chargemart.operators.dedup import keep_last, last_values


def latest_reports(staging: DataFrame) -> DataFrame:
    """Return the most recently loaded report for each user, start time and station."""
    return keep_last(staging, SESSION_NATURAL_KEY, "session_id")


def standardized_reports(staging: DataFrame) -> DataFrame:
    """Deduplicate reports and standardize their labels. This is the first step of every load."""
    return standardize_text(latest_reports(staging), LABEL_COLUMNS)


def repair_values(
    reports: DataFrame, temperatures: DataFrame | None = None
) -> DataFrame:
    """Convert costs reported in cents to dollars and impute missing numeric values.

    This runs before invalid reports are dropped, so the mean temperature includes them.
    Pass the temperature column as ``temperatures`` when it is cheaper to compute separately.
    """
    return (
        reports.withColumn("charging_cost_usd", rescale_cost(col("charging_cost_usd")))
        .transform(
            fill_with_zero,
            [*NON_NEGATIVE_COLUMNS, *SOC_COLUMNS, "battery_capacity_kwh"],
        )
        .transform(replace_with_mean, "temperature_c", over=temperatures)
    )


def is_beyond_repair() -> Column:
    """Return the clean-first reject condition. Zero-filled battery capacities are rejected too."""
    return is_invalid() | lacks_battery_capacity()


def is_unloadable() -> Column:
    """Return the load-first reject condition."""
    return is_invalid() | is_incomplete()


def clean_staging(staging: DataFrame) -> DataFrame:
    """Deduplicate, repair, validate and standardize staging rows for the clean-first load."""
    return standardize_text(repaired_reports(staging), LABEL_COLUMNS)


def repaired_reports(staging: DataFrame) -> DataFrame:
    """Clean staging rows without standardizing their labels, which no rule depends on."""
    temperatures = last_values(
        staging, SESSION_NATURAL_KEY, "session_id", "temperature_c"
    )
    return delete_where(
        repair_values(latest_reports(staging), temperatures), is_beyond_repair()
    )


def filter_valid_staging(staging: DataFrame) -> DataFrame:
    """Drop duplicates and rows that fail load-first validation, leaving values unchanged."""
    return delete_where(latest_reports(staging), is_unloadable())
