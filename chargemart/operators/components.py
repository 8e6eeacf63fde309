"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and
no step collects a node's neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from chargemart.operators.relational import join_null_safe
from chargemart.sources.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = edges.columns
    directed_edges = materialize(
        edges.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = replace_materialized(
            directed_edges, _small_star(_large_star(directed_edges))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its lower endpoint, if there is one."""
    min_parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    joined = join_null_safe(edges, min_parents, ["root"], "left")
    return joined.select("node", coalesce("lower", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to the smallest of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_null_safe(edges, min_parents, ["node"])
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, so each non-root node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_upper_end", "end")
    )
    degrees = endpoints.groupBy("end").agg(F.max("is_upper_end"), count("*"))
    return (
        degrees.toDF("end", "has_root", "links")
        .filter("has_root = 1 AND links > 1")
        .isEmpty()
    )
