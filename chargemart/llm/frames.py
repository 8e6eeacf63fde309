"""DataFrame helpers for input cleaning, materialization and skew-resistant joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from chargemart.sources.scratch import materialize

# Broadcast tables have only a few fixed-width columns, so this caps a broadcast at about 50 MB.
BROADCAST_ROWS = 250_000
# A group is salted only if it holds over 1 / MAX_SALTED_GROUPS of the rows in large groups,
# which keeps the number of salted groups below this limit.
MAX_SALTED_GROUPS = 10_000
ROWS_PER_SALT = 64
MAX_SALTS = 10_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def wrap_in_struct(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct beside ``extra_cols`` to avoid name collisions."""
    return df.select(struct("*").alias("row"), *extra_cols)


def stored(df: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, outlive_scope)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it has few rows, to avoid shuffling texts."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_salted(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to ``groups``, which has one row per key with its ``group_size``.

    Skewed keys are salted with a hash of ``spread_by``, and their row in ``groups`` is replicated
    once per salt value.
    """
    group_size = col("group_size")
    large_groups = groups.filter(group_size > ROWS_PER_SALT)
    skewed_groups = large_groups.filter(
        group_size > large_groups.agg(F.sum(group_size) / MAX_SALTED_GROUPS).scalar()
    )
    n_salts = least(ceil(group_size / ROWS_PER_SALT), lit(MAX_SALTS))
    salt_counts = broadcast(skewed_groups.select(key, n_salts.alias("n_salts")))
    salts_per_key = coalesce("n_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(salt_counts, key, "left").withColumn("salt", salt).drop("n_salts")
        )

    salted = add_salt(df, pmod(xxhash64(spread_by), salts_per_key))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), salts_per_key - 1)))
    return salted.join(replicated_groups, [key, "salt"], how).drop("salt")


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join materialized ``groups`` if small, to avoid a shuffle; else ``join_salted``."""
    if groups.count() <= BROADCAST_ROWS:
        return df.join(broadcast(groups), key, how)
    return join_salted(df, groups, key, spread_by, how)


def assign_tiles(
    df: DataFrame,
    group_key: str,
    spread_by: str,
    side: int,
    members_by: str | None = None,
) -> DataFrame:
    """Partition each group's probe-by-member comparison matrix into bounded tiles.

    Input rows need ``is_probe`` and their group's ``n_probes`` (at least 1) and ``group_size``.
    Each row is replicated to every ``tile`` that needs it, with ``is_probe`` and ``is_member``
    giving its roles in that tile. A tile has at most about ``side`` rows per role, and each
    probe-member pair in a group appears in exactly one tile. Members with the same ``members_by``
    value are co-located even if they exceed ``side``, so the caller must bound their number.
    """
    height = ceil(col("n_probes") / side)
    width = ceil(col("group_size") / side)
    row_index = pmod(xxhash64(spread_by), height)
    column_index = pmod(xxhash64(members_by or spread_by), width)
    member_tiles = sequence(column_index, height * width - 1, width)
    probe_tiles = sequence(row_index * width, (row_index + 1) * width - 1)
    tile_indices = when(
        col("is_probe"), array_union(member_tiles, probe_tiles)
    ).otherwise(member_tiles)
    tile_index = col("tile")
    tiled = df.withColumn("tile", explode(tile_indices)).withColumns(
        {
            "is_probe": col("is_probe") & (floor(tile_index / width) == row_index),
            "is_member": tile_index % width == column_index,
            "tile": xxhash64(group_key, tile_index),
        }
    )
    return tiled.drop("n_probes", "group_size")
