"""Jobs that maintain summaries of the star schema at ``source`` in the warehouse at ``target``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from chargemart.functions.numbers import sum_amount
from chargemart.model import FACTS
from chargemart.operators.relational import union_with_label
from chargemart.plans.repairs import drop_outliers
from chargemart.reports.measures import SESSIONS
from chargemart.sources.scratch import materialize
from chargemart.sources.tables import resolve_star, open_target, read_star
from chargemart.sources.warehouse import Warehouse
from chargemart.summaries import maintenance
from chargemart.summaries.definitions import (
    AMOUNT_COLUMNS,
    GROUPING_ORDER,
    MONTHLY_CITY,
    MONTHLY_USER_TYPE,
    STATION_MONTHLY,
    SUMMARIES,
    Summary,
)

log = logging.getLogger(__name__)


def monthly_city_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize energy, cost and sessions per month and city."""
    return _rebuild(spark, source, target, MONTHLY_CITY)


def monthly_user_type_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize sessions, mean cost and energy per month and user type."""
    return _rebuild(spark, source, target, MONTHLY_USER_TYPE)


def station_monthly_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize sessions, energy, cost and mean duration per month, station and charger type."""
    return _rebuild(spark, source, target, STATION_MONTHLY)


def summary_build_and_verify(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild, verify and preview all three summaries, and return a row of statistics for each."""
    warehouse = open_target(spark, target)
    star = read_star(spark, source)
    duplicate_key_counts = maintenance.rebuild_summaries(
        warehouse, star, verify=[MONTHLY_CITY.name]
    )
    for row in maintenance.preview_summaries(warehouse).collect():
        log.info("%s", row)
    summary_stats = {
        name: warehouse.read(name).agg(
            count("*").alias("row_count"),
            coalesce(F.sum(SESSIONS), lit(0)).alias(SESSIONS),
            sum_amount("total_energy_kwh").alias("total_energy_kwh"),
            lit(duplicate_key_counts[name]).cast("long").alias("repeated_keys"),
        )
        for name in SUMMARIES
    }
    return union_with_label("summary_name", summary_stats)


def summary_preview(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize all three summaries in full, and return the first 50 rows of each."""
    warehouse = open_target(spark, target)
    maintenance.refresh_summaries(warehouse, read_star(spark, source))
    return preview_stored_summaries(spark, warehouse.location)


def preview_stored_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Return the first 50 rows of each summary stored in the warehouse at ``source``."""
    previews_df = maintenance.preview_summaries(Warehouse(spark, source))
    return previews_df.select(
        "summary_name", "row_no", *GROUPING_ORDER, SESSIONS, *AMOUNT_COLUMNS
    )


def summary_station_read(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    station_id: str = "ST-00000002",
    year: int = 2024,
) -> DataFrame:
    """Materialize the station summary in full, and return the rows for one station and year."""
    warehouse = open_target(spark, target)
    maintenance.refresh_summaries(
        warehouse, read_star(spark, source), [STATION_MONTHLY.name]
    )
    return read_stored_station_year(spark, warehouse.location, station_id, year)


def read_stored_station_year(
    spark: SparkSession, source: str, station_id: str, year: int
) -> DataFrame:
    """Read the stored summary rows for one station and year from the warehouse at ``source``."""
    summary_df = maintenance.read_summary(
        Warehouse(spark, source), STATION_MONTHLY.name
    )
    return summary_df.filter((col("station_id") == station_id) & (col("year") == year))


def summary_refresh_after_purge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = MONTHLY_USER_TYPE.name,
) -> DataFrame:
    """Delete outliers from the facts and return a summary's 'stale' and 'refreshed' versions."""
    warehouse = open_target(spark, target)
    star = resolve_star(warehouse, source)
    if name not in warehouse:
        maintenance.refresh_summaries(warehouse, star, [name])
    warehouse.replace(FACTS, drop_outliers(star.facts))
    stale_df = maintenance.read_summary(warehouse, name)
    maintenance.refresh_summaries(warehouse, resolve_star(warehouse, source), [name])
    return union_with_label(
        "phase",
        {"stale": stale_df, "refreshed": maintenance.read_summary(warehouse, name)},
    )


def summary_incremental_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = STATION_MONTHLY.name,
    batches: int = 3,
) -> DataFrame:
    """Refresh a summary incrementally by merging added and removed facts in batches."""
    warehouse = open_target(spark, target)
    maintenance.refresh_incrementally(
        warehouse, read_star(spark, source), name, batches
    )
    return maintenance.read_summary(warehouse, name)


def summary_staleness(
    spark: SparkSession, source: str, name: str = MONTHLY_CITY.name
) -> DataFrame:
    """Compare a summary stored in the warehouse at ``source`` with its live totals."""
    warehouse = Warehouse(spark, source)
    return maintenance.build_staleness_report(warehouse, warehouse.star(), name)


def station_summary_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate station-month keys with their distinct city and charger type counts."""

    def count_distinct_with_nulls(column: str) -> Column:
        return count_distinct(struct(column))

    key_columns = STATION_MONTHLY.intended_key
    summary_df = STATION_MONTHLY.report.run(read_star(spark, source)).dropna(
        subset=key_columns
    )
    violations_df = materialize(
        summary_df.groupBy(*key_columns)
        .agg(
            count("*").alias("summary_rows"),
            count_distinct_with_nulls("location_city").alias("cities_count"),
            count_distinct_with_nulls("charger_type").alias("charger_types_count"),
        )
        .filter(col("summary_rows") > 1)
    )
    maintenance.log_duplicate_keys(STATION_MONTHLY.name, violations_df)
    return violations_df


def _rebuild(
    spark: SparkSession, source: str, target: str | None, summary: Summary
) -> DataFrame:
    warehouse = open_target(spark, target)
    maintenance.rebuild_summaries(warehouse, read_star(spark, source), [summary.name])
    return maintenance.read_summary(warehouse, summary.name)
