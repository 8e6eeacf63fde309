"""Routine incremental load: merge new data into the star schema and refresh the summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from chargemart.model import STAGING
from chargemart.operators.relational import join_null_safe, union_with_label
from chargemart.plans.ingest import REJECTED_LINES, number_sessions
from chargemart.plans.merge import MergeResult, merge_staging
from chargemart.reports.measures import SESSIONS
from chargemart.sources import csv
from chargemart.sources.scratch import scratch_scope
from chargemart.sources.tables import append_tables
from chargemart.sources.warehouse import Warehouse
from chargemart.summaries import maintenance
from chargemart.summaries.changes import FactChanges
from chargemart.summaries.definitions import (
    AMOUNT_COLUMNS,
    GROUPING_ORDER,
    MONTHLY_CITY,
    SUMMARIES,
)

COUNTS_BEFORE_RUN = "summary_counts_before_run"

_GROUP_KEYS = ["summary_name", *GROUPING_ORDER]


def run_routine_load(
    warehouse: Warehouse, staging: DataFrame, lines: DataFrame, run_id: str
) -> None:
    """Merge staging and then the valid CSV lines, refreshing all summaries after each merge.

    ``run_id`` identifies this load. Each step is committed exactly once and the summaries track
    their own progress, so rerunning with the same ID resumes a run interrupted at any point.
    """
    steps = [
        lambda: _store_counts(warehouse),
        lambda: merge_staging(warehouse, staging),
        lambda: _merge_lines(warehouse, lines),
    ]
    maintenance.refresh_all_incrementally(warehouse, warehouse.star())
    for step_index, step in enumerate(steps):
        _run_step(warehouse, f"routine load {run_id}", step_index, step)
    maintenance.require_up_to_date(warehouse, warehouse.star(), MONTHLY_CITY.name)


def summaries_with_previous_counts(warehouse: Warehouse) -> DataFrame:
    """Return all stored summaries with each group's session count before the latest routine load."""
    previous_df = warehouse.read(COUNTS_BEFORE_RUN).withColumnRenamed(
        SESSIONS, "before"
    )
    previous_count = zeroifnull("before").alias("previous_sessions_count")
    joined = join_null_safe(
        _read_summaries(warehouse), previous_df, _GROUP_KEYS, "left"
    )
    return joined.select(*_GROUP_KEYS, SESSIONS, previous_count, *AMOUNT_COLUMNS)


def _run_step(
    warehouse: Warehouse,
    feed: str,
    step_index: int,
    step: Callable[[], MergeResult | None],
) -> None:
    """Apply a step unless already committed, then propagate its fact changes to the summaries."""
    fact_changes = None

    def apply_step() -> None:
        nonlocal fact_changes
        if result := step():
            fact_changes = FactChanges(result.before, result.written, result.removed)

    with scratch_scope(warehouse.spark):
        warehouse.apply_once(feed, step_index, apply_step)
        maintenance.refresh_all_incrementally(warehouse, warehouse.star(), fact_changes)


def _store_counts(warehouse: Warehouse) -> None:
    warehouse.replace(
        COUNTS_BEFORE_RUN, _read_summaries(warehouse).select(*_GROUP_KEYS, SESSIONS)
    )


def _read_summaries(warehouse: Warehouse) -> DataFrame:
    return union_with_label(
        "summary_name", {n: maintenance.read_summary(warehouse, n) for n in SUMMARIES}
    )


def _merge_lines(warehouse: Warehouse, lines: DataFrame) -> MergeResult:
    tables = number_sessions(csv.read_records(lines), after=0)
    rejected = tables[REJECTED_LINES]
    if REJECTED_LINES in warehouse:
        rejected = rejected.join(
            warehouse.read(REJECTED_LINES), ["file_name", "line_no"], "anti"
        )
    append_tables(warehouse, {REJECTED_LINES: rejected})
    return merge_staging(warehouse, tables[STAGING])
