"""Storage layout for mergeable tables, which are partitioned by session start month."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from chargemart.functions.times import calendar_parts
from chargemart.sources.layout import BY_MONTH, Layout

# Limits write amplification: updating one row rewrites at most this many.
ROWS_PER_FILE = 500_000


def start_time_layout(*order: str) -> Layout:
    """Return a mergeable layout: monthly partitions of small files sorted by ``order``."""
    return replace(BY_MONTH, sort_by=order, rows_per_file=ROWS_PER_FILE)


def to_mergeable_layout(layout: Layout) -> Layout:
    """Return a mergeable fact layout with the clustering and Bloom filters of ``layout``."""
    access_paths = {
        "cluster_by": layout.cluster_by,
        "bloom_filters": layout.bloom_filters,
    }
    return replace(start_time_layout("start_time", "session_key"), **access_paths)


def with_start_month(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` partition columns, derived from ``start_time``."""
    date_parts = calendar_parts(col("start_time"))
    return df.withColumns({name: date_parts[name] for name in BY_MONTH.partition_by})


def start_months(df: DataFrame) -> list[Row]:
    return BY_MONTH.partitions_of(with_start_month(df))
