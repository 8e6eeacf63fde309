"""Key constraint checks. Parquet enforces no constraints, so jobs validate them before committing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargemart.operators.relational import union_with_label


class IntegrityError(Exception):
    """Raised when data violates a warehouse integrity constraint."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``count``, ignoring keys that contain a null."""
    return df.dropna(subset=list(keys)).groupBy(*keys).count().filter(col("count") > 1)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with an example row if there are any violations."""
    # Sorting forces a single pass over all partitions instead of several progressively larger scans.
    if example := violations.orderBy(*violations.columns).first():
        raise IntegrityError(f"{message}: {example.asDict()}")


def require_primary_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> None:
    """Raise ``IntegrityError`` if any table has a null or duplicate primary key."""
    key_dfs = {
        name: df.select(col(keys[name]).alias("key")) for name, df in tables.items()
    }
    counts = union_with_label("table", key_dfs).groupBy("table", "key").count()
    violations = counts.filter(col("key").isNull() | (col("count") > 1))
    require_no_violations(violations, "null or repeated primary key")
