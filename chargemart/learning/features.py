"""Feature preparation and partitioning for reproducible MLlib training."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

SEED = 20240101

_ROWS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 8
# Lower than any real reading, so a tree can isolate missing values with a split.
_MISSING_SENTINEL = -1e12


def assemble_tree_features(columns: Iterable[Column]) -> Column:
    """Assemble a ``features`` vector for tree models, replacing nulls with a sentinel value."""
    filled = [
        coalesce(column.cast("double"), lit(_MISSING_SENTINEL)) for column in columns
    ]
    return array_to_vector(array(*filled)).alias("features")


def hash_encode(category: Column) -> Column:
    """Hash a category to an integer. No vocabulary is needed, so this suits any cardinality."""
    return F.hash(category)


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by a unique key, independently of the input file or cluster layout.

    MLlib draws random numbers per partition and row, so a seed alone does not reproduce a model.
    """
    num_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
