"""Build and extend dimensions from sessions, and look up each session's surrogate keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull

from chargemart.functions.times import calendar_parts
from chargemart.model import ENVIRONMENT, FACTS, STATION, TIME, USER, VEHICLE, Dimension
from chargemart.operators.numbering import (
    fill_missing_numbers,
    get_max_key,
    number_rows,
)
from chargemart.operators.relational import join_null_safe
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star

LAST_KEY = "last_key"

# Join the smallest dimensions first, so keys replace string columns before the large shuffles.
_LOOKUP_ORDER = (VEHICLE, ENVIRONMENT, STATION, USER, TIME)
# Generated keys never reach this value, so dangling foreign keys beyond it can be ignored.
_UNREACHABLE_KEY = 2**62


class DimensionUpdate(NamedTuple):
    """The distinct members a batch of sessions needs; new ones have keys above ``last_old_key``."""

    members: DataFrame
    last_old_key: int


def distinct_members(sessions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct attribute combinations in ``sessions``, treating null as a value."""
    return sessions.select(*dimension.attributes).distinct()


def assign_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table keyed in attribute order, which clusters it by ID or start time."""
    return _select_dimension_columns(
        number_rows(members, dimension.key, dimension.attributes).rows, dimension
    )


def match_by_lookup(sessions: DataFrame, star: Star) -> DataFrame:
    """Add the five foreign keys by joining on each dimension's lookup columns.

    Sessions with a null join key are dropped, and those matching several members are duplicated.
    """
    for dimension in _LOOKUP_ORDER:
        members = star.members(dimension).select(dimension.key, *dimension.lookup)
        sessions = sessions.join(members, list(dimension.lookup))
    return sessions


def match_exactly(sessions: DataFrame, star: Star) -> DataFrame:
    """Add the five foreign keys using null-safe joins on all dimension attributes."""
    for dimension in _LOOKUP_ORDER:
        members = star.members(dimension).select(dimension.key, *dimension.attributes)
        sessions = join_null_safe(sessions, members, dimension.attributes)
    return sessions


def last_key(warehouse: Warehouse, table: str, key: str) -> int:
    """Return the high-water mark above which a table's new surrogate keys are assigned.

    It also covers dangling foreign keys; otherwise orphan facts could match a new member.
    """
    recorded_key = warehouse.note(table, LAST_KEY)
    if recorded_key is not None:
        return recorded_key
    keys = warehouse.read(table).select(key)
    if table != FACTS and FACTS in warehouse:
        keys = keys.union(
            warehouse.read(FACTS).select(key).filter(col(key) < _UNREACHABLE_KEY)
        )
    return get_max_key(keys, key)


def add_members(
    warehouse: Warehouse,
    dimension: Dimension,
    sessions: DataFrame,
    candidates: DataFrame | None = None,
) -> DimensionUpdate:
    """Append the members in ``sessions`` that the dimension lacks, preserving existing keys.

    Duplicate stored members resolve to the lowest key. ``candidates`` limits the comparison to a
    subset of the stored members and must include all that could match.
    """
    key = dimension.key
    attributes = dimension.attributes
    candidates = warehouse.read(dimension.table) if candidates is None else candidates
    # A single aggregation replaces a distinct on each side plus a join.
    required_members = (
        candidates.select(key, *attributes)
        .unionByName(sessions.select(*attributes), allowMissingColumns=True)
        .groupBy(*attributes)
        .agg(F.min(key).alias(key), bool_or(isnull(key)).alias("needed"))
        .filter("needed")
        .drop("needed")
    )
    high_water_mark = last_key(warehouse, dimension.table, key)
    members, max_key = fill_missing_numbers(
        required_members, key, attributes, high_water_mark
    )
    with warehouse.transaction():
        if max_key > high_water_mark:
            new_members = members.filter(col(key) > high_water_mark)
            warehouse.append(
                dimension.table, _select_dimension_columns(new_members, dimension)
            )
        warehouse.annotate(dimension.table, **{LAST_KEY: max_key})
    return DimensionUpdate(members, high_water_mark)


def _select_dimension_columns(members: DataFrame, dimension: Dimension) -> DataFrame:
    if dimension is TIME:
        members = members.withColumns(calendar_parts(col("start_time")))
    return members.select(dimension.key, *dimension.columns)
