"""Refresh and validate the materialized summary tables.

Each summary stores the additive partial aggregates behind its averages alongside the averages
themselves, and records the state of its source tables. This allows an incremental refresh that
adds newly inserted facts and subtracts deleted ones.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from chargemart.model import FACTS, TIME
from chargemart.operators.constraints import find_duplicate_keys, require_no_violations
from chargemart.operators.pruning import prune_by_key_ranges
from chargemart.operators.reconcile import MATCH, reconcile
from chargemart.operators.relational import (
    sort_order,
    sort_rows,
    union_with_label,
    top_rows,
)
from chargemart.reports.measures import (
    SESSIONS,
    nullify_empty_sums,
    negate_partials,
    merge_partials,
    finalize_measures,
)
from chargemart.reports.report import compute_report_partials
from chargemart.session import run_concurrently
from chargemart.sources.scratch import materialize, scratch_scope
from chargemart.sources.tables import merge_into, replace_tables
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star
from chargemart.summaries.changes import (
    SIGN,
    ChangeTracker,
    FactChanges,
    get_source_states,
)
from chargemart.summaries.definitions import GROUPING_ORDER, SUMMARIES

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50


def read_summary(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored summary. It is stale if the facts have changed since its last refresh."""
    return warehouse.read(name).select(*SUMMARIES[name].report.columns)


def refresh_summaries(
    warehouse: Warehouse, star: Star, names: Iterable[str] = SUMMARIES
) -> None:
    """Fully recompute the summaries and replace them in a single transaction."""
    reports = {name: SUMMARIES[name].report for name in names}
    with scratch_scope(warehouse.spark), warehouse.transaction():
        partials = compute_report_partials(star, reports)
        tables = {name: _with_measure_values(name, df) for name, df in partials.items()}
        replace_tables(
            warehouse, tables, {name: SUMMARIES[name].layout for name in tables}
        )
        for name, report in reports.items():
            warehouse.annotate(name, covers=get_source_states(star, report))


def rebuild_summaries(
    warehouse: Warehouse,
    star: Star,
    names: Iterable[str] = SUMMARIES,
    verify: Iterable[str] = (),
) -> dict[str, int]:
    """Drop, recreate and populate summaries; commit if those in ``verify`` match the star schema.

    Returns the number of duplicated values of each summary's intended key. Duplicates are logged
    but do not fail the rebuild.
    """
    names = list(names)
    with warehouse.transaction():
        for name in names:
            warehouse.drop(name)
            create_summary(warehouse, star, name)
        refresh_summaries(warehouse, star, names)
        for name in verify:
            require_up_to_date(warehouse, star, name)

    def check_duplicate_keys(name: str) -> int:
        duplicates_df = find_duplicate_keys(
            warehouse.read(name), SUMMARIES[name].intended_key
        )
        return log_duplicate_keys(name, duplicates_df)

    return dict(
        zip(names, run_concurrently(warehouse.spark, check_duplicate_keys, names))
    )


def log_duplicate_keys(name: str, violations_df: DataFrame) -> int:
    if duplicate_count := violations_df.count():
        key = ", ".join(SUMMARIES[name].intended_key)
        log.warning(
            "%s: %d values of (%s) occur in several rows", name, duplicate_count, key
        )
    return duplicate_count


def create_summary(warehouse: Warehouse, star: Star, name: str) -> None:
    """Create an empty summary table if it does not exist."""
    if name not in warehouse:
        summary = SUMMARIES[name]
        warehouse.create(
            name,
            _with_measure_values(name, summary.report.parts(star)).schema,
            summary.layout,
        )


def merge_facts(
    warehouse: Warehouse, name: str, new_facts: Star, withdrawn: DataFrame | None = None
) -> None:
    """Merge ``new_facts`` into a summary, subtract ``withdrawn`` facts and drop empty groups.

    The time dimension is as large as the fact table, so it is pruned to the batch's key ranges.
    Only summary files that contain a group affected by the batch are rewritten.
    """
    report = SUMMARIES[name].report
    time_keys_df = new_facts.facts.select(TIME.key)
    if withdrawn is not None:
        time_keys_df = time_keys_df.union(withdrawn.select(TIME.key))
    star = new_facts.with_table(
        TIME.table, prune_by_key_ranges(new_facts.members(TIME), time_keys_df, TIME.key)
    )
    delta_df = report.parts(star)
    if withdrawn is not None:
        retractions_df = report.parts(star.with_table(FACTS, withdrawn))
        delta_df = delta_df.union(
            retractions_df.withColumns(negate_partials(report.measures))
        )

    def reaggregate(partials_df: DataFrame) -> DataFrame:
        merged_df = partials_df.groupBy(*report.by).agg(
            *merge_partials(report.measures)
        )
        non_empty_df = merged_df.filter(col(SESSIONS) > 0).withColumns(
            nullify_empty_sums(report.measures)
        )
        return _with_measure_values(name, non_empty_df)

    with scratch_scope(warehouse.spark):
        delta_df = materialize(delta_df)
        merge_into(warehouse, name, delta_df, delta_df.select(*report.by), reaggregate)


def refresh_incrementally(
    warehouse: Warehouse, star: Star, name: str, batches: int = 1
) -> int:
    """Merge changes into a summary in ``session_key`` order, giving the same result as a rebuild.

    Each batch commits with its last key as a high-water mark, so replays are idempotent and a
    restart resumes after the last completed batch. Falls back to a full refresh if the changes
    cannot be determined, for example after a reload. Returns the number of batches merged.
    """
    with scratch_scope(warehouse.spark):
        return _refresh_incrementally(warehouse, ChangeTracker(star), name, batches)


def refresh_all_incrementally(
    warehouse: Warehouse, star: Star, known_changes: FactChanges | None = None
) -> None:
    """Incrementally refresh all summaries in a single transaction, building any missing ones."""
    tracker = ChangeTracker(star, known_changes)
    with scratch_scope(warehouse.spark), warehouse.transaction():
        refresh_summaries(
            warehouse, star, [name for name in SUMMARIES if name not in warehouse]
        )
        run_concurrently(
            warehouse.spark,
            lambda name: _refresh_incrementally(warehouse, tracker, name),
            SUMMARIES,
        )


def _refresh_incrementally(
    warehouse: Warehouse, tracker: ChangeTracker, name: str, batches: int = 1
) -> int:
    """Merge changes in batches, checkpointing the target state and last key in table metadata."""
    star = tracker.star
    report = SUMMARIES[name].report
    key = col("session_key")
    create_summary(warehouse, star, name)
    progress = warehouse.tables[name].notes
    target_state = get_source_states(star, report)
    if not progress and not warehouse.tables[name].folders:
        progress = {"began_empty": True}
    watermark = progress.get("last_session_key")
    if (
        target_state is not None
        and watermark is None
        and progress.get("covers") == target_state
    ):
        return 0
    if watermark is not None and (
        target_state is None or progress.get("aim") != target_state
    ):
        changes_df = None
    elif progress.get("began_empty"):
        changes_df = star.facts.withColumn(SIGN, lit(1))
    else:
        changes_df = tracker.since(progress.get("covers"), report)
    if changes_df is None:
        refresh_summaries(warehouse, star, [name])
        return 0
    key_ranges = _split_key_ranges(
        changes_df if watermark is None else changes_df.filter(key > watermark), batches
    )
    for first_key, last_key in key_ranges:
        batch_df = changes_df.filter(key.between(first_key, last_key))
        inserted_df = batch_df.filter(col(SIGN) > 0)
        deleted_df = batch_df.filter(col(SIGN) < 0)
        with warehouse.transaction():
            merge_facts(
                warehouse, name, star.with_table(FACTS, inserted_df), deleted_df
            )
            warehouse.annotate(
                name, **progress | {"aim": target_state, "last_session_key": last_key}
            )
    warehouse.annotate(
        name, covers=target_state, began_empty=False, aim=None, last_session_key=None
    )
    return len(key_ranges)


def _split_key_ranges(facts_df: DataFrame, count: int) -> list[tuple[int, int]]:
    min_key, max_key = facts_df.agg(F.min("session_key"), F.max("session_key")).first()
    if min_key is None:
        return []
    boundaries = sorted(
        {min_key + (max_key - min_key + 1) * i // count for i in range(count + 1)}
    )
    return [(start, next_start - 1) for start, next_start in pairwise(boundaries)]


def preview_summaries(warehouse: Warehouse, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return each summary's first ``count`` rows in grouping key order, numbered by ``row_no``."""
    previews = {
        name: top_rows(read_summary(warehouse, name), count, *summary.report.by)
        for name, summary in SUMMARIES.items()
    }
    window = Window.partitionBy("summary_name").orderBy(*sort_order(*GROUPING_ORDER))
    return union_with_label("summary_name", previews).withColumn(
        "row_no", row_number().over(window)
    )


def compare_with_live(
    warehouse: Warehouse, star: Star, name: str, pair_nulls: bool = True
) -> DataFrame:
    """Reconcile each group of a stored summary with the live aggregate from the star schema."""
    report = SUMMARIES[name].report
    stored_df = read_summary(warehouse, name)
    return reconcile(
        report.run(star), stored_df, report.by, report.measures, pair_nulls
    )


def require_up_to_date(warehouse: Warehouse, star: Star, name: str) -> None:
    comparison_df = compare_with_live(warehouse, star, name)
    mismatches_df = comparison_df.filter(col("comparison_status") != MATCH)
    require_no_violations(mismatches_df, f"{name} differs from the live totals")


def build_staleness_report(warehouse: Warehouse, star: Star, name: str) -> DataFrame:
    """Return the comparison for display, sorted by keys cast to strings. Null keys never match."""
    grain = SUMMARIES[name].report.by
    comparison_df = compare_with_live(warehouse, star, name, pair_nulls=False)
    formatted_df = comparison_df.withColumns(
        {key: col(key).cast("string") for key in grain}
    )
    return sort_rows(formatted_df, *grain)


def _with_measure_values(name: str, partials_df: DataFrame) -> DataFrame:
    return partials_df.withColumns(finalize_measures(SUMMARIES[name].report.measures))
