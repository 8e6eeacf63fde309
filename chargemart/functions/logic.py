"""Boolean column expressions with explicit null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Evaluate a condition with null treated as false, like SQL ``IS TRUE``."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test null-safe inequality: null differs from every value except another null."""
    return ~left.eqNullSafe(right)


def any_null(columns: Iterable[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)
