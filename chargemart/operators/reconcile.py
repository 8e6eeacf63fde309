"""Reconcile a stored aggregate against a live one, group by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from chargemart.functions.logic import all_of, any_of, is_distinct_from

MATCH = "match"


def reconcile(
    live: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Return one row per group, with a ``live_`` and an ``mv_`` (stored) column per measure.

    ``comparison_status`` is 'in_mv_not_in_live', 'in_live_not_in_mv', 'value_mismatch' or
    'match'. If ``null_safe`` is false, keys use standard SQL equality: a group with a null key
    appears once per side, and a live group whose first key is null is treated as missing.
    """

    def prefix_columns(prefix: str, df: DataFrame) -> DataFrame:
        columns = [col(name).alias(f"{prefix}_{name}") for name in (*keys, *measures)]
        marker = lit(True) if null_safe else col(keys[0])
        return df.select(*columns, marker.alias(f"{prefix}_marker"))

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"live_{name}"), col(f"mv_{name}")

    join_condition = all_of(
        a.eqNullSafe(b) if null_safe else a == b for a, b in map(get_column_pair, keys)
    )
    status = (
        when(col("live_marker").isNull(), "in_mv_not_in_live")
        .when(col("mv_marker").isNull(), "in_live_not_in_mv")
        .when(
            any_of(is_distinct_from(*get_column_pair(name)) for name in measures),
            "value_mismatch",
        )
        .otherwise(MATCH)
    )
    joined = prefix_columns("live", live).join(
        prefix_columns("mv", stored), join_condition, "full"
    )
    return joined.select(
        *(coalesce(*get_column_pair(key)).alias(key) for key in keys),
        *(column for name in measures for column in get_column_pair(name)),
        status.alias("comparison_status"),
    )
