"""Dimension attributes for grouping and filtering facts."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, trunc

from chargemart.functions.charging import battery_bucket
from chargemart.functions.logic import all_of
from chargemart.model import DIMENSIONS, ENVIRONMENT, TIME, VEHICLE, Dimension
from chargemart.star import Star

# Attributes that are computed from a dimension's columns instead of stored.
DERIVED: dict[str, tuple[Dimension, Callable[[], Column]]] = {
    "battery_bucket": (VEHICLE, lambda: battery_bucket(col("battery_capacity_kwh"))),
    "age_years": (VEHICLE, lambda: floor("vehicle_age_years").cast("int")),
    "temp_rounded": (ENVIRONMENT, lambda: F.round("temperature_c", 1)),
    "temp_band": (
        ENVIRONMENT,
        lambda: (floor(col("temperature_c") / 5) * 5).cast("int"),
    ),
    "month_start": (TIME, lambda: trunc("date", "month")),
}

_DIMENSION_OF = {
    **{name: dimension for dimension in DIMENSIONS for name in dimension.columns},
    **{name: dimension for name, (dimension, _) in DERIVED.items()},
}
_BOUND_OPERATORS = {
    "below": operator.lt,
    "at_most": operator.le,
    "at_least": operator.ge,
    "above": operator.gt,
}


def dimension_of(attribute: str) -> Dimension:
    if attribute not in _DIMENSION_OF:
        raise ValueError(
            f"unknown attribute {attribute}; choose from {list(_DIMENSION_OF)}"
        )
    return _DIMENSION_OF[attribute]


def with_derived(star: Star, attributes: Iterable[str]) -> Star:
    """Return the star with any requested derived attributes added to their dimensions."""
    for name in attributes:
        if name in DERIVED:
            dimension, build_column = DERIVED[name]
            members = star.members(dimension).withColumn(name, build_column())
            star = star.with_table(dimension.table, members)
    return star


def with_filters(star: Star, filters: Mapping[str, object]) -> Star:
    """Return the star with its dimensions filtered. Null values never match a filter.

    A filter is a value, a list of values or bounds such as ``{"at_least": 0, "below": 10}``.
    """
    star = with_derived(star, filters)
    for name, filter_spec in filters.items():
        dimension = dimension_of(name)
        members = star.members(dimension).filter(
            _build_filter_condition(col(name), filter_spec)
        )
        star = star.with_table(dimension.table, members)
    return star


def _build_filter_condition(column: Column, filter_spec: object) -> Column:
    if isinstance(filter_spec, Mapping):
        if unknown := filter_spec.keys() - _BOUND_OPERATORS.keys():
            raise ValueError(
                f"unknown bounds {sorted(unknown)}; choose from {list(_BOUND_OPERATORS)}"
            )
        return all_of(
            _BOUND_OPERATORS[op](column, bound) for op, bound in filter_spec.items()
        )
    if isinstance(filter_spec, (list, tuple, set)):
        return column.isin(list(filter_spec))
    return column == filter_spec
