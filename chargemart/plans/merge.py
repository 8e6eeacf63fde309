"""Upsert a batch of sessions into a populated star schema.

A correction has the same start time as the session it corrects. Facts are therefore partitioned
by start month and carry their session's natural key, so a merge finds matches without joining to
dimensions. It scans only the batch's partitions, appends the new facts, and rewrites only the
size-limited files that contain a replaced fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chargemart.functions.charging import is_invalid
from chargemart.functions.logic import all_of
from chargemart.functions.times import calendar_parts
from chargemart.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACTS,
    LABEL_COLUMNS,
    SESSION_NATURAL_KEY,
    STATION,
    TIME,
    USER,
    Dimension,
    schema_of,
)
from chargemart.operators.cleaning import delete_where, standardize_text
from chargemart.operators.key_filter import KeyFilter, prefiltered_left_join
from chargemart.operators.numbering import fill_missing_numbers
from chargemart.plans.dimensions import LAST_KEY, add_members, last_key, match_exactly
from chargemart.plans.filing import to_mergeable_layout, start_months, with_start_month
from chargemart.plans.reload import create_star
from chargemart.plans.repairs import add_efficiency
from chargemart.plans.rules import reported_measures
from chargemart.plans.staging import latest_reports
from chargemart.session import run_concurrently
from chargemart.sources.access_paths import optimize_for_lookups, with_lookup_keys
from chargemart.sources.layout import DEFAULT_LAYOUT, BY_MONTH
from chargemart.sources.scratch import materialize, scratch_scope
from chargemart.sources.tables import read_star, prepare_working_copy
from chargemart.sources.warehouse import FILE_PATH_COLUMN, Warehouse
from chargemart.star import Star

_NATURAL_KEY = list(SESSION_NATURAL_KEY)
_MERGEABLE_FACT_SCHEMA = schema_of(
    *FACT_COLUMNS, "session_id", *_NATURAL_KEY, *BY_MONTH.partition_by
)


class MergeResult(NamedTuple):
    """A merge's fact changes and the table state ``before`` it, valid within one scratch scope.

    A ``written`` fact that replaces ``removed`` facts has their lowest key as ``previous_key``.
    """

    before: dict
    written: DataFrame
    removed: DataFrame


def facts_with_natural_key(star: Star) -> DataFrame:
    """Add the session's natural key columns to facts, null where a dimension member is missing."""
    columns = [
        name
        for name in star.facts.columns
        if name not in (*_NATURAL_KEY, *BY_MONTH.partition_by)
    ]
    facts = star.join(TIME, USER, STATION, how="left").select(*columns, *_NATURAL_KEY)
    if "session_id" not in columns:
        facts = facts.withColumn("session_id", lit(None).cast("long"))
    return with_start_month(facts)


def prepare_for_merges(warehouse: Warehouse) -> None:
    """Create the star schema if absent; partition reloaded or imported facts by month if needed."""
    layout = to_mergeable_layout(warehouse.layout(FACTS))
    with warehouse.transaction():
        warehouse.create(FACTS, _MERGEABLE_FACT_SCHEMA, layout)
        create_star(warehouse)
        if warehouse.layout(FACTS).partition_by != layout.partition_by:
            warehouse.replace(FACTS, facts_with_natural_key(warehouse.star()), layout)


def mergeable_copy(
    spark: SparkSession, source: str, target: str | None, *lookup_keys: str
) -> Warehouse:
    """Return the target warehouse ready for merges, copying missing star tables from the source."""
    warehouse = prepare_working_copy(
        spark, source, target, *(d.table for d in DIMENSIONS)
    )
    if FACTS not in warehouse:
        layout = with_lookup_keys(to_mergeable_layout(DEFAULT_LAYOUT), *lookup_keys)
        warehouse.replace(
            FACTS, facts_with_natural_key(read_star(spark, source)), layout
        )
    prepare_for_merges(warehouse)
    optimize_for_lookups(warehouse, *lookup_keys)
    return warehouse


def upsert_staging(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Upsert staging and return each written fact's ``session_key, previous_key, session_id``."""
    with scratch_scope(warehouse.spark):
        written = merge_staging(warehouse, staging).written
        changes = written.select("session_key", "previous_key", "session_id")
        return materialize(changes, outlive_scope=True)


def merge_staging(warehouse: Warehouse, staging: DataFrame) -> MergeResult:
    """Merge the latest record for each non-null natural key, unless that record is invalid."""
    keyed = staging.dropna(subset=_NATURAL_KEY)
    duplicates, unique = KeyFilter.of_repeats([keyed], _NATURAL_KEY).split(keyed)
    latest = standardize_text(
        unique.unionByName(latest_reports(duplicates)), LABEL_COLUMNS
    )
    batch = materialize(delete_where(latest, is_invalid()))
    return merge_sessions(warehouse, batch, start_months(batch))


def merge_sessions(
    warehouse: Warehouse,
    batch: DataFrame,
    months: Sequence[Row],
    retracts: Column | None = None,
) -> MergeResult:
    """Upsert exactly one fact per batch session, or delete its facts where ``retracts`` is true.

    A session reuses the lowest key of the facts it replaces, or else gets a new key. The batch
    is read several times and must have one row per natural key, with start times in ``months``.
    All six tables are updated in one transaction.
    """
    sessions = batch if retracts is None else delete_where(batch, retracts)
    # Prefilter by start time to avoid shuffling stored facts and time members that cannot match.
    start_filter = KeyFilter.of(batch, ["start_time"])

    def extend_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        candidates = _candidate_members(
            warehouse.read(dimension.table), dimension, sessions, months
        )
        if dimension is TIME:
            candidates = start_filter.split(candidates).candidates
        return (
            dimension.table,
            add_members(warehouse, dimension, sessions, candidates).members,
        )

    with warehouse.transaction():
        prepare_for_merges(warehouse)
        previous_state = warehouse.star().state(FACTS)
        dimensions = Star.of(
            **dict(run_concurrently(warehouse.spark, extend_dimension, DIMENSIONS))
        )
        # Shuffle only keys and file paths to find the matched facts, which are usually few.
        stored = warehouse.read(FACTS, months, located=True).select(
            "session_key", *_NATURAL_KEY, FILE_PATH_COLUMN
        )
        matched = materialize(
            start_filter.split(stored).candidates.join(batch, _NATURAL_KEY, "semi")
        )
        high_water_mark = last_key(warehouse, FACTS, "session_key")
        upserts, max_key = fill_missing_numbers(
            _build_facts(sessions, dimensions, matched),
            "session_key",
            [],
            high_water_mark,
        )
        removed = _replace_facts(warehouse, matched, add_efficiency(upserts))
        warehouse.annotate(FACTS, **{LAST_KEY: max_key})
    return MergeResult(previous_state, upserts, removed)


def _replace_facts(
    warehouse: Warehouse, matched: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Write ``upserts``, delete the ``matched`` facts and return the deleted rows in full.

    Other rows in the affected files are already sorted, so nearly all are copied without a shuffle.
    """
    affected_files = [
        file for (file,) in matched.select(FILE_PATH_COLUMN).distinct().collect()
    ]
    stored = warehouse.read_files(FACTS, affected_files)
    if affected_files:
        stored, unchanged = KeyFilter.of(matched, ["session_key"]).split(stored)
        warehouse.append(FACTS, unchanged, arranged=True)
        stored = materialize(stored)
    unmatched = stored.join(matched, "session_key", "anti")
    warehouse.replace_files(
        FACTS, affected_files, unmatched.unionByName(upserts.select(*stored.columns))
    )
    return stored.join(matched, "session_key", "semi")


def _candidate_members(
    members: DataFrame, dimension: Dimension, sessions: DataFrame, months: Sequence[Row]
) -> DataFrame:
    """Filter to the members a batch could match, so small batches don't shuffle large dimensions.

    Time members whose calendar columns are inconsistent with ``start_time`` are excluded.
    """
    if dimension is TIME:
        month_filters = [
            col(name).isin(*{m[name] for m in months}) for name in BY_MONTH.partition_by
        ]
        calendar_checks = [
            col(name) == part
            for name, part in calendar_parts(col("start_time")).items()
        ]
        return members.filter(all_of([*month_filters, *calendar_checks]))
    join_keys = [name for name in dimension.attributes if name in _NATURAL_KEY]
    if join_keys:
        return members.join(sessions.select(*join_keys).distinct(), join_keys, "semi")
    return members


def _build_facts(
    sessions: DataFrame, dimensions: Star, matched: DataFrame
) -> DataFrame:
    """Build one fact per session, leaving ``session_key`` null unless an existing key is reused."""
    previous_keys = matched.groupBy(*_NATURAL_KEY).agg(
        F.min("session_key").alias("previous_key")
    )
    sessions = prefiltered_left_join(
        reported_measures(sessions), previous_keys, _NATURAL_KEY
    )
    return (
        with_start_month(match_exactly(sessions, dimensions))
        .withColumn("session_key", col("previous_key"))
        .select(*_MERGEABLE_FACT_SCHEMA.names, "previous_key")
    )
