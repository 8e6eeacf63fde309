"""File stream readers and exactly-once micro-batch writes to a warehouse.

Corrections apply however late they arrive, so there is no watermark, and Spark's state store
would grow without bound. State is kept in the warehouse instead: each micro-batch is an ordinary
batch merge, committed atomically with its batch ID.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from chargemart.model import SCHEMAS
from chargemart.sources.csv import TEXT_OPTIONS, with_file_metadata
from chargemart.sources.scratch import scratch_scope
from chargemart.sources.warehouse import Warehouse


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, using the table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(source_dir)
    )


def read_csv_line_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from the CSV files in a directory."""
    lines_df = (
        _create_stream_reader(spark, files_per_batch)
        .schema("value string")
        .text(source_dir, **TEXT_OPTIONS)
    )
    return with_file_metadata(lines_df, source_dir)


def start_streaming_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch once, at an interval such as "5 minutes" or else until caught up.

    The checkpoint is stored inside the warehouse, so the two cannot get out of sync by being
    copied or restored separately.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            warehouse.apply_once(name, batch_id, lambda: process_batch(batch_df))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # With the default maxFileAge, Spark would skip files over a week older than the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
