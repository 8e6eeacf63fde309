"""Streaming jobs that watch the folder ``source`` and update the warehouse at ``target``.

Without ``every``, a job processes the available files, stops and returns its table; rerun it with
the same target to resume. With a trigger interval such as "1 minute", it runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargemart.model import FACTS, STAGING
from chargemart.plans.reload import loaded_sessions
from chargemart.sources.layout import BY_MONTH
from chargemart.sources.tables import open_target, read_star
from chargemart.streaming import feeds
from chargemart.streaming.runner import read_csv_line_stream, read_table_stream
from chargemart.summaries.definitions import MONTHLY_CITY
from chargemart.summaries.maintenance import read_summary


def ingest_csv_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest CSV files as they arrive, processing each line exactly once."""
    warehouse = open_target(spark, target)
    lines_df = read_csv_line_stream(spark, source, files_per_batch)
    feeds.ingest_lines(lines_df, warehouse, every, inbox=source).awaitTermination()
    return warehouse.read(feeds.INGESTED_LINES)


def follow_latest_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest report for each session as staging files arrive."""
    warehouse = open_target(spark, target)
    reports_df = read_table_stream(spark, source, STAGING, files_per_batch)
    feeds.upsert_latest_sessions(reports_df, warehouse, every).awaitTermination()
    return warehouse.read(feeds.LATEST_SESSIONS).drop(*BY_MONTH.partition_by)


def follow_warehouse_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load the star schema from incoming staging files, replacing or retracting corrected facts."""
    warehouse = open_target(spark, target)
    reports_df = read_table_stream(spark, source, STAGING, files_per_batch)
    feeds.load_star(reports_df, warehouse, every).awaitTermination()
    return loaded_sessions(warehouse.star()).drop("session_key")


def follow_hourly_usage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count reports and sessions per station and hour as staging files arrive."""
    warehouse = open_target(spark, target)
    reports_df = read_table_stream(spark, source, STAGING, files_per_batch)
    feeds.count_hourly_usage(reports_df, warehouse, every).awaitTermination()
    return warehouse.read(feeds.HOURLY_USAGE).drop(*BY_MONTH.partition_by)


def follow_summary(
    spark: SparkSession,
    source: str,
    dimensions: str,
    target: str | None = None,
    name: str = MONTHLY_CITY.name,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update a summary as fact files arrive, reading the dimension tables from ``dimensions``."""
    warehouse = open_target(spark, target)
    facts_df = read_table_stream(spark, source, FACTS, files_per_batch)
    dimension_tables = read_star(spark, dimensions)
    feeds.maintain_summary(
        facts_df, dimension_tables, warehouse, name, every
    ).awaitTermination()
    return read_summary(warehouse, name)
