"""Key integrity and grain checks for a loaded star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    when,
)

from chargemart.functions.logic import any_null
from chargemart.functions.numbers import AMOUNT_TYPE
from chargemart.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    PRIMARY_KEYS,
    STATION,
    TIME,
    USER,
    Dimension,
)
from chargemart.operators.constraints import (
    find_duplicate_keys,
    require_no_violations,
    require_primary_keys,
)
from chargemart.operators.relational import union_with_label, union_all
from chargemart.star import Star


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, with 0 for empty tables."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def audit_foreign_keys(star: Star) -> DataFrame:
    """Count matched, null and orphaned foreign keys, and unreferenced members, per dimension.

    Instead of joining, this scans each table once and aggregates the union by dimension and key.
    Partial aggregation reduces hot and null keys before the shuffle, which avoids skew.
    """
    foreign_keys = posexplode(array(*(d.key for d in DIMENSIONS))).alias(
        "dimension", "key"
    )
    key_dfs = [star.facts.select(foreign_keys, lit(1).alias("facts"))]
    for index, dimension in enumerate(DIMENSIONS):
        key = col(dimension.key).alias("key")
        member_columns = (
            lit(index).alias("dimension"),
            key,
            lit(True).alias("is_member"),
        )
        key_dfs.append(star.members(dimension).select(*member_columns))
    # Add a placeholder row per dimension so empty tables yield zero counts instead of no rows.
    spark = star.facts.sparkSession
    key_dfs.append(spark.range(0, len(DIMENSIONS), 1, 1).toDF("dimension"))
    key_counts = (
        union_all(key_dfs)
        .groupBy("dimension", "key")
        .agg(count("facts").alias("facts"), (count("is_member") > 0).alias("is_member"))
    )
    fact_count = col("facts")
    is_member = col("is_member")
    is_null = col("key").isNull()
    is_orphan = ~is_member & ~is_null

    def count_facts_where(condition: Column) -> Column:
        return F.sum(when(condition, fact_count).otherwise(0))

    table_names = lit([dimension.table for dimension in DIMENSIONS])
    return key_counts.groupBy(
        get(table_names, col("dimension").cast("int")).alias("table_name")
    ).agg(
        count_facts_where(is_member).alias("matched_facts"),
        count_facts_where(is_null).alias("null_facts"),
        count_facts_where(is_orphan).alias("orphan_facts"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(is_member & (fact_count == 0)).alias("unused_members"),
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Return facts with orphaned foreign keys, listing the affected key columns in ``reason``."""
    facts = star.facts.select(*FACT_COLUMNS)
    reasons = []
    for dimension in DIMENSIONS:
        dim_keys = star.members(dimension).select(
            dimension.key, lit(True).alias(dimension.table)
        )
        facts = facts.join(dim_keys, dimension.key, "left")
        is_orphan = col(dimension.key).isNotNull() & col(dimension.table).isNull()
        reasons.append(when(is_orphan, f"unknown {dimension.key}"))
    facts_with_reason = facts.select(
        *FACT_COLUMNS, concat_ws(", ", *reasons).alias("reason")
    )
    return facts_with_reason.filter(col("reason") != "")


def audit_lookup_ambiguity(star: Star) -> DataFrame:
    """Count members with null (unreachable) or duplicate (ambiguous) lookup keys per dimension."""

    def summarize(dimension: Dimension) -> DataFrame:
        key_counts = star.members(dimension).groupBy(*dimension.lookup).count()
        is_reachable = ~any_null(dimension.lookup)
        member_count = col("count")
        is_ambiguous = is_reachable & (member_count > 1)
        return key_counts.agg(
            F.sum(member_count).alias("row_count"),
            F.sum(when(~is_reachable, member_count)).alias("unreachable_members"),
            count_if(is_ambiguous).alias("ambiguous_values"),
            F.sum(when(is_ambiguous, member_count)).alias("ambiguous_members"),
            F.max(when(is_reachable, member_count)).alias("max_members"),
        )

    return union_with_label(
        "table_name", {d.table: summarize(d) for d in DIMENSIONS}
    ).fillna(0)


def find_duplicate_sessions(star: Star) -> DataFrame:
    """Sessions stored as several facts, and what the facts after the first add to the totals."""

    def sum_excess(measure: str) -> Column:
        value = coalesce(measure, lit(0).cast("decimal(8,2)"))
        return (F.sum(value) - min_by(value, "session_key")).cast(AMOUNT_TYPE)

    natural_key = ["user_id", "station_id", "start_time"]
    return (
        star.join(TIME, USER, STATION)
        .dropna(subset=natural_key)
        .groupBy(*natural_key)
        .agg(
            count("*").alias("fact_rows"),
            F.min("session_key").alias("first_session_key"),
            sum_excess("energy_consumed_kwh").alias("excess_energy_kwh"),
            sum_excess("charging_cost_usd").alias("excess_cost_usd"),
        )
        .filter(col("fact_rows") > 1)
    )


def require_valid_keys(star: Star) -> None:
    """Raise if a primary key is null or duplicated, or a foreign key is orphaned."""
    require_primary_keys(star.tables(), PRIMARY_KEYS)
    require_no_violations(
        audit_foreign_keys(star).filter(col("orphan_facts") > 0), "unknown foreign keys"
    )


def require_single_grain(star: Star) -> None:
    """Raise if a staging row produced more than one fact row."""
    require_no_violations(
        find_duplicate_keys(star.facts, ["session_id"]), "a session has several facts"
    )
