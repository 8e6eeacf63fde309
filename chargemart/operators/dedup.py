"""Deduplicate rows by keeping the latest version per key. Null keys never match each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from chargemart.functions.logic import any_null
from chargemart.sources.scratch import materialize

_VERSIONS_PER_SALT = 10_000


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_col``, which must be unique.

    Spark also applies the rank filter before the shuffle (a partial ``WindowGroupLimit``), so each
    map task emits one row per key regardless of the number of duplicates.
    """
    window = Window.partitionBy(
        *keys, _null_key_discriminator(keys, order_col)
    ).orderBy(desc(order_col))
    ranked = df.withColumn("recency", row_number().over(window))
    return ranked.filter(col("recency") == 1).drop("recency")


def last_values(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return ``value_col`` for the rows that ``keep_last`` keeps. Avoids a sort if it is numeric."""
    grouped = df.groupBy(*keys, _null_key_discriminator(keys, order_col))
    return grouped.agg(max_by(value_col, order_col).alias(value_col)).select(value_col)


def keep_last_with_count(
    df: DataFrame, keys: Sequence[str], order_col: str, count_col: str
) -> DataFrame:
    """Deduplicate like ``keep_last``, summing ``count_col`` across all versions of each key."""
    value_cols = [name for name in df.columns if name not in (*keys, count_col)]
    return (
        df.groupBy(*keys, _null_key_discriminator(keys, order_col))
        .agg(
            max_by(struct(*value_cols), order_col).alias("last"),
            F.sum(count_col).alias(count_col),
        )
        .select(
            *(f"last.{name}" if name in value_cols else name for name in df.columns)
        )
    )


def superseded_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the rows that ``keep_last`` drops, each with its surviving row in the ``kept`` struct.

    Only keys are shuffled to find duplicates. Each row is then joined to the latest row in its
    group rather than to every later row. Large groups are salted in proportion to their size.
    """
    duplicate_keys = materialize(
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.max(order_col).alias("last"), count("*").alias("versions"))
        .filter(col("versions") > 1)
    )
    versions = materialize(df.join(duplicate_keys, list(keys)))
    is_latest = col(order_col) == col("last")
    num_salts = ceil(col("versions") / _VERSIONS_PER_SALT)
    exploded_salt = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    row_struct = struct(*df.columns).alias("kept")
    latest = versions.filter(is_latest).select("last", exploded_salt, row_struct)
    superseded = versions.filter(~is_latest).withColumn(
        "salt", pmod(xxhash64(order_col), num_salts)
    )
    return superseded.join(latest, ["last", "salt"]).select(*df.columns, "kept")


def _null_key_discriminator(keys: Sequence[str], order_col: str) -> Column:
    """Return an extra grouping key that puts each row with a null key in its own group."""
    return when(any_null(keys), col(order_col))
