"""Remove duplicates that lookup-based loads and data repairs leave in the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, count

from chargemart.model import DIMENSIONS, FACTS, SESSION_NATURAL_KEY, Dimension
from chargemart.operators.dedup import keep_last
from chargemart.operators.relational import join_null_safe
from chargemart.plans.merge import facts_with_natural_key
from chargemart.session import run_concurrently
from chargemart.sources.scratch import materialize
from chargemart.star import Star


def deduplicate_facts(star: Star) -> DataFrame:
    """Keep the lowest-keyed fact per session. Facts with an incomplete natural key are all kept."""
    facts = facts_with_natural_key(star).withColumn(
        "earliness", bitwise_not("session_key")
    )
    return keep_last(facts, SESSION_NATURAL_KEY, "earliness").select(
        *star.facts.columns
    )


def deduplicate_dimensions(star: Star) -> Star:
    """Deduplicate identical dimension members, keeping the lowest key and remapping facts to it.

    Report results are unchanged, but dimension lookups no longer fan out on these duplicates.
    """

    def build_key_mapping(dimension: Dimension) -> DataFrame:
        members = star.members(dimension)
        duplicate_groups = (
            members.groupBy(*dimension.columns)
            .agg(F.min(dimension.key).alias("kept_key"), count("*").alias("count"))
            .filter(col("count") > 1)
        )
        joined = join_null_safe(members, duplicate_groups, dimension.columns)
        duplicates = joined.filter(col(dimension.key) != col("kept_key"))
        return materialize(duplicates.select(dimension.key, "kept_key"))

    facts, tables = star.facts, {}
    key_mappings = run_concurrently(facts.sparkSession, build_key_mapping, DIMENSIONS)
    for dimension, key_mapping in zip(DIMENSIONS, key_mappings):
        key = dimension.key
        tables[dimension.table] = star.members(dimension).join(key_mapping, key, "anti")
        facts = facts.join(key_mapping, key, "left").withColumn(
            key, coalesce("kept_key", key)
        )
        facts = facts.select(*star.facts.columns)
    return Star.of(**tables, **{FACTS: facts})
