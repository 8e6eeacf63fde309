"""Load raw CSV lines into the staging table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from chargemart.model import REPORTED_COLUMNS, SCHEMAS, STAGING
from chargemart.operators.constraints import require_no_violations
from chargemart.operators.numbering import get_max_key, running_total
from chargemart.sources import csv
from chargemart.sources.scratch import scratch_scope
from chargemart.sources.tables import append_tables, replace_tables
from chargemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_LINES = "rejected_lines"
LOADED_FILES = "loaded_files"
SKIPPED_FILES = "skipped_files"
CHECKED_FILES = "checked_files"
CHECKED_BAD_LINES = "checked_bad_lines"

# IDs are assigned in chunks of this many lines, so no single task holds an entire large file.
LINES_PER_CHUNK = 50_000


def load_folder(warehouse: Warehouse, folder: str, strict: bool = False) -> DataFrame:
    """Run ``load_staging`` on a folder's files. If ``strict``, skipped files also fail the load."""
    with warehouse.transaction():
        skipped = record_skipped_files(warehouse, folder)
        if strict and skipped:
            raise ValueError(f"a strict load cannot skip {skipped[0]}; rename it")
        return load_staging(warehouse, csv.read_lines(warehouse.spark, folder), strict)


def record_skipped_files(warehouse: Warehouse, folder: str) -> list[str]:
    """Record files whose names prevent loading in ``skipped_files``, and log a warning."""
    skipped = csv.list_skipped_files(warehouse.spark, folder)
    if skipped:
        log.warning(
            "skipping %d files whose names begin with _ or a dot: %s",
            len(skipped),
            skipped,
        )
    if skipped or SKIPPED_FILES in warehouse:
        names = explode(lit(skipped).cast("array<string>")).alias("file_name")
        warehouse.replace(
            SKIPPED_FILES, warehouse.spark.range(1, numPartitions=1).select(names)
        )
    return skipped


def load_staging(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite staging with the valid lines, numbered from 1 by file name and line number.

    Malformed lines go to ``rejected_lines`` with a reason or, if ``strict``, fail the whole load.
    Returns the stored staging table.
    """
    with scratch_scope(warehouse.spark):
        records = csv.read_records(lines)
        if strict:
            require_no_violations(
                csv.select_malformed_lines(records), "bad line in a strict load"
            )
        return replace_tables(warehouse, number_sessions(records, after=0))[STAGING]


def append_staging(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append files that have not been loaded yet to staging, continuing its session ID sequence.

    Valid rows, rejected lines and the ``loaded_files`` manifest are committed atomically, so no
    file is loaded twice. Returns the manifest rows for all input files, new or already loaded.
    """
    input_files = lines.select("file_name")
    if LOADED_FILES in warehouse:
        lines = csv.with_scan_positions(lines).join(
            warehouse.read(LOADED_FILES), "file_name", "anti"
        )
    with scratch_scope(warehouse.spark), warehouse.transaction():
        warehouse.create(STAGING, SCHEMAS[STAGING])
        max_session_id = get_max_key(warehouse.read(STAGING), "session_id")
        append_tables(
            warehouse, number_sessions(csv.read_records(lines), max_session_id)
        )
    return warehouse.read(LOADED_FILES).join(
        input_files.distinct(), "file_name", "semi"
    )


def validate_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Report whether each file would pass a strict load, and store malformed lines with reasons."""
    bad_line_no = when(csv.is_malformed_line(), col("line_no"))
    with scratch_scope(warehouse.spark):
        records = csv.read_records(lines, with_values=False)
        results = records.groupBy("file_name").agg(
            count_if(col("line_no") > 1).alias("data_lines"),
            count(bad_line_no).alias("bad_lines"),
            F.min(bad_line_no).alias("first_bad_line"),
            (count(bad_line_no) == 0).alias("loadable"),
        )
        tables = {
            CHECKED_FILES: results,
            CHECKED_BAD_LINES: csv.select_malformed_lines(records),
        }
        return replace_tables(warehouse, tables)[CHECKED_FILES]


def _chunk_id() -> Column:
    return expr(f"line_no div {LINES_PER_CHUNK}").alias("chunk")


def number_sessions(records: DataFrame, after: int) -> dict[str, DataFrame]:
    """Assign session IDs and return the new staging, quarantine and file manifest rows.

    A running total of valid lines gives each chunk an ID offset, so it is numbered independently.
    """
    chunk_keys = ["file_name", "chunk"]
    counts = records.groupBy("file_name", _chunk_id()).agg(
        count_if(csv.is_valid_line()).alias("good"),
        count_if(csv.is_malformed_line()).alias("bad"),
    )
    chunks = running_total(counts, "good", chunk_keys, "good_so_far").withColumn(
        "id_before", col("good_so_far") - col("good") + after
    )
    chunk_row_number = row_number().over(
        Window.partitionBy(*chunk_keys).orderBy("line_no")
    )
    sessions = (
        csv.select_valid_lines(records)
        .select("*", _chunk_id())
        .join(chunks.select(*chunk_keys, "id_before"), chunk_keys)
        .select(
            (col("id_before") + chunk_row_number).alias("session_id"), *REPORTED_COLUMNS
        )
    )
    rows_added = F.sum("good")
    id_offset = F.min("id_before")
    manifest = chunks.groupBy("file_name").agg(
        rows_added.alias("rows_added"),
        F.sum("bad").alias("rows_rejected"),
        when(rows_added > 0, id_offset + 1).alias("first_session_id"),
        when(rows_added > 0, id_offset + rows_added).alias("last_session_id"),
    )
    return {
        STAGING: sessions,
        REJECTED_LINES: csv.select_malformed_lines(records),
        LOADED_FILES: manifest,
    }
