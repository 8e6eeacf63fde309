"""Fully reload the star schema from staging.

New tables are written as drafts and swapped in atomically, so readers see the old tables until
the reload is complete. Every table keeps its layout. An interrupted reload with a ``run`` ID is
resumed from its last checkpoint by the next reload with the same ID.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from chargemart.audits.integrity import count_table_rows
from chargemart.model import (
    ATTRIBUTES,
    DIMENSIONS,
    ENVIRONMENT,
    FACT_MEASURES,
    FACTS,
    FOREIGN_KEYS,
    SCHEMAS,
    SESSION_NATURAL_KEY,
    STAGING,
    STAR_TABLES,
    STATION,
    TIME,
    USER,
    VEHICLE,
    Dimension,
)
from chargemart.operators.numbering import number_rows
from chargemart.plans.dimensions import assign_keys
from chargemart.plans.filing import with_start_month
from chargemart.plans.rules import ETL, LoadRules
from chargemart.plans.staging import standardized_reports
from chargemart.session import run_concurrently
from chargemart.sources.scratch import scratch_scope
from chargemart.sources.warehouse import Warehouse, draft_table_name
from chargemart.star import Star

log = logging.getLogger(__name__)

_STANDARDIZED = "standardized_reports"
_STANDARDIZED_DRAFT = draft_table_name(_STANDARDIZED)


def create_star(warehouse: Warehouse) -> None:
    """Create any of the six star schema tables that do not exist yet."""
    with warehouse.transaction():
        for name in STAR_TABLES:
            warehouse.create(name, SCHEMAS[name])


def reload_star(
    warehouse: Warehouse,
    staging: DataFrame,
    rules: LoadRules = ETL,
    run: str | None = None,
    checks: Sequence[Callable[[Star], None]] = (),
) -> dict[str, int]:
    """Rebuild the star schema with keys restarting at 1, rolling back if any check raises.

    Returns the row count of each table; the staging entry counts the cleaned rows.
    """
    sessions = draft_dimensions(warehouse, staging, rules, run or uuid4().hex)
    with warehouse.transaction():
        _draft_facts(warehouse, sessions, rules)
        for name in STAR_TABLES:
            warehouse.promote(name)
        warehouse.drop(_STANDARDIZED_DRAFT)
        _repair_dimensions(warehouse, rules)
        run_concurrently(warehouse.spark, lambda check: check(warehouse.star()), checks)
    counts = dict(
        count_table_rows({STAGING: sessions, **warehouse.star().tables()}).collect()
    )
    warehouse.discard_draft(_STANDARDIZED)
    log.info(
        "%s load finished; cleaned staging rows and table sizes: %s", rules.name, counts
    )
    return counts


def draft_dimensions(
    warehouse: Warehouse, staging: DataFrame, rules: LoadRules, run: str
) -> DataFrame:
    """Write draft dimensions and return the cleaned sessions, skipping steps this run completed."""
    checkpoint_id = f"{rules.name}/{run}"
    if warehouse.note(_STANDARDIZED_DRAFT, "deduplicated") != checkpoint_id:
        with warehouse.transaction():
            create_star(warehouse)
            warehouse.replace(
                _STANDARDIZED_DRAFT, rules.screen(standardized_reports(staging))
            )
            warehouse.annotate(_STANDARDIZED_DRAFT, deduplicated=checkpoint_id)
    sessions = rules.sessions(warehouse.read(_STANDARDIZED_DRAFT))

    def write_dimension(dimension: Dimension) -> None:
        members = assign_keys(rules.members(sessions, dimension), dimension)
        _write_draft(warehouse, dimension.table, members, rules)

    if warehouse.note(_STANDARDIZED_DRAFT, "dimensions_drafted") != checkpoint_id:
        with scratch_scope(warehouse.spark), warehouse.transaction():
            run_concurrently(warehouse.spark, write_dimension, DIMENSIONS)
            warehouse.annotate(_STANDARDIZED_DRAFT, dimensions_drafted=checkpoint_id)
    return sessions


def loaded_sessions(star: Star) -> DataFrame:
    """Return the denormalized facts, with dimension attributes in place of the foreign keys."""
    derived = [name for name in star.facts.columns if name == "charging_efficiency"]
    columns = ["session_key", "session_id", *ATTRIBUTES, *FACT_MEASURES, *derived]
    # Join the largest dimensions first, so facts are shuffled before string columns widen them.
    return star.join(TIME, USER, STATION, VEHICLE, ENVIRONMENT).select(*columns)


def _draft_facts(warehouse: Warehouse, sessions: DataFrame, rules: LoadRules) -> None:
    drafts = Star(lambda name: warehouse.read(draft_table_name(name)))
    facts = rules.match(rules.measure(sessions), drafts)
    columns = [*FOREIGN_KEYS, *FACT_MEASURES, "session_id"]
    if warehouse.layout(FACTS).partition_by:
        facts = with_start_month(facts.select(*columns, *SESSION_NATURAL_KEY))
    else:
        facts = facts.select(*columns)
    with scratch_scope(warehouse.spark):
        # This sort order lets both session key lookups and time range scans skip most row groups.
        keyed = number_rows(
            facts, "session_key", ["time_key", "session_id", "station_key"]
        )
        _write_draft(warehouse, FACTS, keyed.rows, rules)


def _write_draft(
    warehouse: Warehouse, name: str, df: DataFrame, rules: LoadRules
) -> None:
    """Write a draft table, applying repairs first to avoid writing large tables twice."""
    warehouse.replace(
        draft_table_name(name), rules.repaired(name, df), warehouse.layout(name)
    )


def _repair_dimensions(warehouse: Warehouse, rules: LoadRules) -> None:
    for name, repair in rules.repairs_after_lookup.items():
        warehouse.replace(name, repair(warehouse.read(name)))
