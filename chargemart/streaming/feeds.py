"""Streaming feeds: the micro-batch logic that applies each kind of stream to the warehouse.

Growing tables are partitioned by session start month, with bounded file sizes. A batch scans
only its own months, appends new rows, and rewrites only the files containing changed rows.
Results do not depend on batch boundaries or batch order.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from chargemart.functions.times import hour_start
from chargemart.model import (
    FACTS,
    LABEL_COLUMNS,
    SESSION_NATURAL_KEY,
    STAGING_COLUMNS,
    schema_of,
)
from chargemart.operators.cleaning import standardize_text
from chargemart.operators.dedup import keep_last_with_count
from chargemart.operators.key_filter import KeyFilter
from chargemart.plans.filing import start_time_layout, start_months, with_start_month
from chargemart.plans.ingest import record_skipped_files
from chargemart.plans.merge import merge_sessions, prepare_for_merges
from chargemart.plans.staging import is_unloadable, latest_reports
from chargemart.session import run_concurrently
from chargemart.sources import csv
from chargemart.sources.layout import BY_MONTH
from chargemart.sources.scratch import materialize
from chargemart.sources.tables import append_tables, merge_into
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star
from chargemart.streaming.runner import start_streaming_query
from chargemart.summaries.maintenance import create_summary, merge_facts

INGESTED_LINES = "ingested_lines"
INGESTED_BAD_LINES = "ingested_bad_lines"
LATEST_SESSIONS = "latest_sessions"
DECIDING_REPORTS = "deciding_reports"
COUNTED_SESSIONS = "counted_sessions"
HOURLY_USAGE = "hourly_station_usage"

_IDENTITY_COLUMNS = list(SESSION_NATURAL_KEY)
_MONTH_COLUMNS = list(BY_MONTH.partition_by)
_USAGE_COUNTS = ("reports_count", "sessions_count")


def ingest_lines(
    lines_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    inbox: str | None = None,
) -> StreamingQuery:
    """Parse and append valid CSV lines to ``ingested_lines``, and quarantine malformed ones.

    Files in ``inbox`` that the stream skips are recorded at startup and with every batch.
    """

    def record_skipped() -> None:
        if inbox:
            record_skipped_files(warehouse, inbox)

    with warehouse.transaction():
        record_skipped()
        warehouse.create(INGESTED_LINES, schema_of(*csv.VALID_LINE_COLUMNS))
        warehouse.create(INGESTED_BAD_LINES, schema_of(*csv.MALFORMED_LINE_COLUMNS))

    def process_batch(batch_df: DataFrame) -> None:
        record_skipped()
        records_df = csv.read_records(batch_df)
        valid_df = csv.select_valid_lines(records_df)
        malformed_df = csv.select_malformed_lines(records_df)
        append_tables(
            warehouse, {INGESTED_LINES: valid_df, INGESTED_BAD_LINES: malformed_df}
        )

    return start_streaming_query(
        lines_df, warehouse, INGESTED_LINES, process_batch, every
    )


def upsert_latest_sessions(
    reports_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each session's latest report and its report count into ``latest_sessions``."""
    schema = schema_of(*STAGING_COLUMNS, "reports_count", *_MONTH_COLUMNS)
    warehouse.create(
        LATEST_SESSIONS, schema, start_time_layout("start_time", "session_id")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_last_with_count(
            df, _IDENTITY_COLUMNS, "session_id", "reports_count"
        )

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = with_start_month(batch_df.withColumn("reports_count", lit(1)))
        merge_into(
            warehouse,
            LATEST_SESSIONS,
            updates_df,
            updates_df.select(_IDENTITY_COLUMNS).dropna(),
            deduplicate,
        )

    return start_streaming_query(
        reports_df, warehouse, LATEST_SESSIONS, process_batch, every
    )


def load_star(
    reports_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one fact per session whose latest report is valid and complete, and none otherwise.

    ``deciding_reports`` tracks every report applied to a session, even if it produced no fact,
    so that an older, late-arriving valid report cannot reinsert the session. Facts loaded
    before the stream are treated as older than any report in it.
    """
    schema = schema_of(*_IDENTITY_COLUMNS, *_MONTH_COLUMNS, "session_id")
    with warehouse.transaction():
        prepare_for_merges(warehouse)
        warehouse.create(DECIDING_REPORTS, schema, BY_MONTH)

    def process_batch(batch_df: DataFrame) -> None:
        keyed_df = batch_df.dropna(subset=_IDENTITY_COLUMNS)
        months = start_months(keyed_df)
        latest_df = deciding_reports(keyed_df, warehouse.read(DECIDING_REPORTS, months))
        updates_df = materialize(
            with_start_month(standardize_text(latest_df, LABEL_COLUMNS))
        )
        write_tasks = [
            lambda: warehouse.append(
                DECIDING_REPORTS, updates_df.select(*schema.names)
            ),
            lambda: merge_sessions(
                warehouse, updates_df, months, retracts=is_unloadable()
            ),
        ]
        run_concurrently(warehouse.spark, operator.call, write_tasks)

    return start_streaming_query(reports_df, warehouse, FACTS, process_batch, every)


def deciding_reports(reports_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return each session's latest report, unless ``applied_df`` has one at least as recent.

    A session's only report needs no deduplication, so it bypasses the shuffle.
    """
    duplicate_filter = KeyFilter.of_repeats([reports_df, applied_df], _IDENTITY_COLUMNS)
    candidates_df, unique_df = duplicate_filter.split(reports_df)
    latest_df = latest_reports(candidates_df).alias("latest")
    existing_df = duplicate_filter.split(applied_df).candidates.alias("rivals")
    is_superseded = [
        col(f"latest.{name}") == col(f"rivals.{name}") for name in _IDENTITY_COLUMNS
    ]
    is_superseded.append(col("latest.session_id") <= col("rivals.session_id"))
    return unique_df.unionByName(latest_df.join(existing_df, is_superseded, "anti"))


def maintain_summary(
    facts_df: DataFrame,
    dimensions: Star,
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming facts into the summary ``name``, using ``dimensions`` for lookups."""
    create_summary(warehouse, dimensions.with_table(FACTS, facts_df), name)

    def process_batch(batch_df: DataFrame) -> None:
        merge_facts(warehouse, name, dimensions.with_table(FACTS, batch_df))

    return start_streaming_query(facts_df, warehouse, name, process_batch, every)


def count_hourly_usage(
    reports_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count reports and distinct sessions per station and start hour.

    ``counted_sessions`` tracks the sessions seen so far, so a late duplicate increments only
    the report count.
    """
    schema = schema_of("station_id", "hour_start", *_USAGE_COUNTS, *_MONTH_COLUMNS)
    with warehouse.transaction():
        warehouse.create(
            HOURLY_USAGE, schema, start_time_layout("hour_start", "station_id")
        )
        warehouse.create(
            COUNTED_SESSIONS, schema_of(*_IDENTITY_COLUMNS, *_MONTH_COLUMNS), BY_MONTH
        )

    def aggregate_usage(usage_df: DataFrame) -> DataFrame:
        grouped = usage_df.groupBy("station_id", "hour_start", *_MONTH_COLUMNS)
        return grouped.agg(*(F.sum(column).alias(column) for column in _USAGE_COUNTS))

    def process_batch(batch_df: DataFrame) -> None:
        keyed_df = with_start_month(batch_df.dropna(subset=_IDENTITY_COLUMNS))
        counted_df = warehouse.read(COUNTED_SESSIONS, start_months(keyed_df))
        sessions_df = materialize(
            keyed_df.groupBy(*_IDENTITY_COLUMNS, *_MONTH_COLUMNS)
            .agg(count("*").alias("reports_count"))
            .join(
                counted_df.withColumn("sessions_count", lit(0)),
                [*_IDENTITY_COLUMNS, *_MONTH_COLUMNS],
                "left",
            )
            .fillna({"sessions_count": 1})
        )
        usage_df = sessions_df.withColumn("hour_start", hour_start(col("start_time")))
        usage_df, merge_keys_df = usage_df.select(*schema.names), usage_df.select(
            "station_id", "hour_start"
        )
        new_sessions_df = sessions_df.filter(col("sessions_count") == 1).select(
            *_IDENTITY_COLUMNS, *_MONTH_COLUMNS
        )
        write_tasks = [
            lambda: merge_into(
                warehouse, HOURLY_USAGE, usage_df, merge_keys_df, aggregate_usage
            ),
            lambda: warehouse.append(COUNTED_SESSIONS, new_sessions_df),
        ]
        run_concurrently(warehouse.spark, operator.call, write_tasks)

    return start_streaming_query(
        reports_df, warehouse, HOURLY_USAGE, process_batch, every
    )
