"""Fuzzy grouping of names linked by an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substr,
)

from chargemart.functions.text import fold_case
from chargemart.operators.components import connected_components
from chargemart.operators.relational import join_null_safe
from chargemart.sources.scratch import materialize


def group_similar_spellings(df: DataFrame, column: str) -> DataFrame:
    """Map each spelling to the most frequent one in its connected component of single edits."""
    spellings = materialize(
        df.groupBy(column)
        .count()
        .groupBy(fold_case(column).alias("spelling"))
        .agg(F.sum("count").alias("row_count"))
        .filter(col("spelling") != "")
    )
    components = connected_components(_build_single_edit_edges(spellings)).toDF(
        "spelling", "root"
    )
    labelled_spellings = spellings.join(components, "spelling", "left").withColumn(
        "root", coalesce("root", "spelling")
    )
    canonical_spellings = labelled_spellings.groupBy("root").agg(
        min_by("spelling", struct(-col("row_count"), "spelling")).alias(
            "main_spelling"
        ),
        count("*").alias("group_size"),
    )
    return join_null_safe(labelled_spellings, canonical_spellings, ["root"]).drop(
        "root"
    )


def _build_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build edges that preserve single-edit connectivity without pairwise comparisons.

    Two distinct spellings are one edit apart if and only if they share a prefix and suffix around
    a gap of at most one character. That pair serves as a blocking key. All spellings in a block
    match each other, so linking each to the block's minimum is enough. Block size is bounded by
    the size of the alphabet.
    """
    spelling = col("spelling")
    pos = col("at")
    gap_width = col("width")
    blocking_keys = (
        spellings.select(
            spelling, explode(sequence(lit(0), length(spelling))).alias("at")
        )
        .withColumn("width", explode(lit([0, 1])))
        .filter(pos + gap_width <= length(spelling))
        .select(
            spelling,
            left(spelling, pos).alias("before"),
            substr(spelling, pos + gap_width + 1).alias("after"),
        )
    )
    min_spelling = F.min(spelling).over(Window.partitionBy("before", "after"))
    return blocking_keys.select(spelling, min_spelling.alias("least"))
