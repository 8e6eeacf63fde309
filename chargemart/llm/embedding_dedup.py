"""Near-duplicate embedding detection using an exact subspace pigeonhole join.

Vectors are randomly rotated and split into low-dimensional blocks. Each block is range-joined on
a grid using its share of the distance threshold (see ``subspaces``), so no matching pair is
missed. Candidate pairs are then verified on the full vectors. Identical vectors are deduplicated
and weighted by their count. Dense cells are split into bounded tiles, which count matching pairs
instead of materializing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sha2,
    size,
    unhex,
    when,
)

from chargemart.llm.frames import assign_tiles, join_salted, stored
from chargemart.llm.subspaces import (
    MAX_LENGTH,
    ASSIGNMENT_SCHEMA,
    LINK_COUNT_SCHEMA,
    Subspaces,
)
from chargemart.operators.components import connected_components
from chargemart.sources.scratch import scratch_scope


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float,
    block_dims: int = 8,
    cell_size: int = 8192,
    seed: int = 1,
) -> DataFrame:
    """Find near-duplicates, returning ``vec_id, n_links, component_id, kept`` per input row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is
    at least ``min_cosine``. ``n_links`` counts the other rows directly linked to a row.
    ``component_id`` is the smallest id in its connected component, and rows with that id are kept.
    ``cell_size`` is the target number of vectors per grid cell; like ``block_dims`` and ``seed``,
    it only affects performance.

    A row has no links if its vector is null, empty or zero, or has a null or non-finite element.
    A row with a null id also has no links; it is kept and has no component. Vectors of different
    dimensions never link. Duplicate rows link to each other, and rows with the same id belong to
    the same component. Empty input gives empty output. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1 or min(block_dims, cell_size) < 1:
        raise ValueError("the cosine must be from -1 to 1, and sizes positive")
    with scratch_scope(embeddings.sparkSession):
        hashed = _with_digests(embeddings)
        distinct_vectors = (
            hashed.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("vec_id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            )
        )
        nodes = stored(
            distinct_vectors.withColumn("node", monotonically_increasing_id())
        )
        subspaces = Subspaces(
            min_cosine, block_dims, -(-nodes.count() // cell_size), seed
        )
        link_counts = stored(
            _pigeonhole_join(nodes.drop("digest"), subspaces, 2 * cell_size)
        )

        degrees = link_counts.groupBy("node").agg(F.sum("n_links").alias("to_others"))
        linked_nodes = nodes.join(degrees, "node", "left").select(
            "digest",
            col("vec_id").alias("first_id"),
            col("copies").alias("group_size"),
            (coalesce("to_others", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        linked_nodes = linked_nodes.filter("n_links > 0")
        with_counts = stored(
            join_salted(hashed.drop("vector"), linked_nodes, "digest", "vec_id", "left")
        )
        edges = link_counts.select("vec_id", "other_id").union(
            with_counts.select("vec_id", "first_id")
        )
        components = connected_components(edges).toDF("vec_id", "root")
        report = with_counts.join(components, "vec_id", "left").select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
            isnull("root").alias("kept"),
        )
        return stored(report, outlive_scope=True)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id, vector, digest``, with a null digest for null ids and invalid vectors."""
    vector = col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")

    def is_finite(element: Column) -> Column:
        return F.abs(element) < float("inf")

    is_finite_nonzero = forall(vector, is_finite) & exists(vector, lambda x: x != 0)
    is_valid = isnotnull("vec_id") & is_finite_nonzero
    length_error = raise_error(f"vectors may have {MAX_LENGTH} components at most")
    digest = unhex(sha2(vector.cast("string"), 256))
    digest = when(
        is_valid, when(size(vector) > MAX_LENGTH, length_error).otherwise(digest)
    )
    return embeddings.select(
        col("vec_id").cast("long"), vector.alias("vector"), digest.alias("digest")
    )


def _pigeonhole_join(
    nodes: DataFrame, subspaces: Subspaces, tile_size: int
) -> DataFrame:
    assignments = stored(
        nodes.select("node", "vector").mapInArrow(subspaces.place, ASSIGNMENT_SCHEMA)
    )

    def explode_cells(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "*", posexplode(concat("homes", "visits")).alias("place", "cell")
        )
        is_home = col("place") < size("homes")
        return exploded.withColumn("is_home", is_home).drop("place", "homes", "visits")

    cell_counts = (
        explode_cells(assignments)
        .groupBy("cell")
        .agg(count("*").alias("group_size"), count_if("is_home").alias("n_probes"))
    )
    cell_counts = stored(cell_counts.filter("n_probes > 0 AND group_size > 1"))
    members = join_salted(explode_cells(assignments), cell_counts, "cell", "node").drop(
        "coordinates"
    )
    tiled = assign_tiles(
        members.withColumn("is_probe", col("is_home")), "cell", "node", tile_size
    )
    # Join the vectors last so that their replicas are shuffled only once.
    tiled_vectors = tiled.join(
        nodes.join(assignments.select("node", "coordinates"), "node"), "node"
    )
    return tiled_vectors.groupBy("cell", "tile").applyInArrow(
        lambda tile: subspaces.join_tile(tile), LINK_COUNT_SCHEMA
    )
