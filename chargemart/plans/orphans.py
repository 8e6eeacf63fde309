"""Map orphan facts to the dimension's *unknown member*, whose non-key columns are all null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from chargemart.audits.integrity import find_orphan_facts
from chargemart.functions.logic import all_of, any_null
from chargemart.model import DIMENSIONS, FACTS, FOREIGN_KEYS, Dimension
from chargemart.operators.constraints import require_no_violations
from chargemart.session import run_concurrently
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star

REPAIRED_KEYS = "repaired_keys"

_LOWEST_KEY = -(2**63)


def repair_orphan_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Repair null and dangling foreign keys, store the facts and return them with ``REPAIRED_KEYS``.

    Dimension and fact changes are committed atomically, after a referential integrity check. An
    existing fact table is not rewritten if no facts need repair.
    """
    original_star = warehouse.star().with_table(FACTS, facts)
    with warehouse.transaction():
        unknown_keys = run_concurrently(
            warehouse.spark,
            lambda d: _get_or_create_unknown_key(warehouse, d),
            DIMENSIONS,
        )
        repaired = facts.withColumn(REPAIRED_KEYS, lit(0))
        if FACTS in warehouse and _find_orphan_facts(original_star).isEmpty():
            return repaired
        for dimension, unknown_key in zip(DIMENSIONS, unknown_keys):
            repaired = _repair_foreign_key(
                repaired, original_star.members(dimension), dimension.key, unknown_key
            )
        stored = warehouse.replace(
            FACTS, repaired.select(*facts.columns, REPAIRED_KEYS)
        )
        warehouse.drop_column(FACTS, REPAIRED_KEYS)
        require_no_violations(
            _find_orphan_facts(warehouse.star()), "a fact still lacks a member"
        )
    return stored


def _find_orphan_facts(star: Star) -> DataFrame:
    null_key_facts = star.facts.filter(any_null(FOREIGN_KEYS))
    return null_key_facts.select("session_key").union(
        find_orphan_facts(star).select("session_key")
    )


def _get_or_create_unknown_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the lowest unknown member key, inserting a member below all keys if none exists."""
    members = warehouse.read(dimension.table)
    key = col(dimension.key)
    is_unknown = all_of(map(isnull, dimension.columns))
    unknown_key, min_key = members.agg(F.min(when(is_unknown, key)), F.min(key)).first()
    if unknown_key is not None:
        return unknown_key
    if min_key == _LOWEST_KEY:
        raise ValueError(f"{dimension.table} has no key left for an unknown member")
    values = {dimension.key: min(min_key or 0, 0) - 1}
    columns = [
        lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in members.schema
    ]
    warehouse.append(
        dimension.table, warehouse.spark.range(1, numPartitions=1).select(columns)
    )
    return values[dimension.key]


def _repair_foreign_key(
    facts: DataFrame, members: DataFrame, key: str, unknown_key: int
) -> DataFrame:
    joined = facts.join(members.select(key, col(key).alias("found")), key, "left")
    column_updates = {
        key: coalesce("found", lit(unknown_key)),
        REPAIRED_KEYS: col(REPAIRED_KEYS) + isnull("found").cast("int"),
    }
    return joined.withColumns(column_updates).drop("found")
