"""Data cleaning operators that preserve column types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, length, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from chargemart.functions.logic import is_true
from chargemart.functions.numbers import assignment_cast, exact_mean
from chargemart.functions.text import title_case


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Rows where it is null are kept."""
    return rows.filter(~is_true(condition))


def fill_with_zero(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    schema = rows.schema
    return rows.withColumns(
        {name: coalesce(name, lit(0).cast(schema[name].dataType)) for name in columns}
    )


def replace_with_mean(
    rows: DataFrame,
    column: str,
    where: Column | None = None,
    over: DataFrame | None = None,
) -> DataFrame:
    """Impute the column mean for values that match ``where`` (nulls by default).

    The mean is computed from ``over`` if provided, otherwise from all of ``rows``.
    """
    where = col(column).isNull() if where is None else where
    over = rows if over is None else over
    mean = over.agg(exact_mean(column).cast(rows.schema[column].dataType)).scalar()
    return rows.withColumn(column, when(where, mean).otherwise(col(column)))


def standardize_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.withColumns({name: title_case(name) for name in columns})


def conform_to_schema(
    rows: DataFrame, schema: StructType, text_limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Select and cast columns to match the schema exactly.

    Excess decimal places are rounded. A value that does not fit its type or length limit
    raises an error when evaluated, regardless of ANSI mode.
    """

    def cast_field(field: StructField) -> Column:
        raw_value = col(field.name)
        cast_value = assignment_cast(raw_value, field.dataType)
        is_invalid = raw_value.isNotNull() & cast_value.isNull()
        if field.name in (text_limits or {}):
            is_invalid |= length(cast_value) > text_limits[field.name]
        error = raise_error(
            concat(lit(f"{field.name} cannot hold "), raw_value.cast("string"))
        )
        return when(is_invalid, error).otherwise(cast_value).alias(field.name)

    return rows.select(*map(cast_field, schema))
