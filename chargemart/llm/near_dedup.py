"""MinHash deduplication: LSH banding, signature checks, exact verification, connected components.

Documents whose signatures match on a whole band share a bucket. A bucket may hold a third of the
corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are connected directly, and only the first is processed
   further.
2. Each document is compared with its most similar *pivots*, the lowest-id documents in its buckets.
   This connects most of a duplicate cluster in linear time.
3. If a bucket still spans several components, every document outside the largest one is compared
   with the whole bucket, in bounded tiles of signatures. This misses no edge that could merge two
   components and skips comparisons within a component.

An edge is accepted only after verification against the full shingle sets. Components are computed
with alternating large-star and small-star steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    substring,
    xxhash64,
)

from chargemart.llm.frames import (
    wrap_in_struct,
    broadcast_if_small,
    select_id_and_text,
    assign_tiles,
    join_salted,
    stored,
)
from chargemart.llm.minhash import (
    EDGE_SCHEMA,
    SKETCH_SCHEMA,
    CANDIDATE_SCHEMA,
    MinHash,
    count_equal_minima,
)
from chargemart.operators.components import connected_components
from chargemart.sources.scratch import scratch_scope

# These settings only control how the work is partitioned; they do not affect the result.
PIVOTS_TRIED = 2
TILE_SIDE = 256
BLOCK_SHINGLES = 50_000
VISITORS_PER_MEETING = 128


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` per input row.

    Words are split on ASCII whitespace, with A-Z lower-cased. Each document is represented by the
    distinct shingles of its full, untruncated text; a text shorter than a shingle counts as one.
    Documents at or above the Jaccard threshold share an edge. ``component_id`` is the smallest id
    in the connected component, and the document with that id is kept.

    A null or blank text has no shingles and no edges. Rows that share an id are one document with
    the edges of all its texts. A row with a null id has no edges and no component, and is kept.
    Empty input returns an empty result. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession):
        texts = select_id_and_text(docs)
        sketches = stored(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
        components = _find_components(texts, sketches, minhash)
        report = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
            isnull("component").alias("kept"),
        )
        return stored(report, outlive_scope=True)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    duplicate_ids = broadcast_if_small(
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return (
        wrap_in_struct(docs, "doc_id")
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``doc_id, component`` for every document except the lowest id in each component."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sketches = stored(
        valid_sketches.groupBy("set_digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("group_size")
        )
    )
    representatives = unique_sketches.filter("group_size > 1").selectExpr(
        "set_digest", "group_size", "doc_id AS first"
    )
    exact_matches = join_salted(
        valid_sketches.select("set_digest", "doc_id"),
        representatives,
        "set_digest",
        "doc_id",
    )

    buckets, members = _find_shared_buckets(unique_sketches, minhash)
    candidate_ids = broadcast_if_small(stored(members.select("doc_id").distinct()))
    non_blank_texts = texts.filter(col("text").rlike(r"[^ \t-\r]"))
    texts = stored(
        non_blank_texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    )
    candidate_sketches = unique_sketches.join(
        candidate_ids, "doc_id", "left_semi"
    ).drop("set_digest", "group_size")

    candidates = stored(
        _find_pivot_candidates(buckets, members, candidate_sketches, minhash)
    )
    pivots = candidates.select(col("block").alias("doc_id"), "block").distinct()
    initial_components = connected_components(
        _verify_candidates(candidates, pivots, texts, minhash)
    )

    doc_blocks = stored(_assign_blocks(candidate_sketches, initial_components))
    candidates = stored(_find_cross_component_candidates(members, doc_blocks, minhash))
    cross_edges = _verify_candidates(
        candidates, doc_blocks.select("doc_id", "block"), texts, minhash
    )

    edges = initial_components.union(cross_edges).union(
        exact_matches.select("doc_id", "first")
    )
    return connected_components(edges).toDF("doc_id", "component")


def _find_shared_buckets(
    sketches: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets with multiple documents, and their members as ``bucket, doc_id, pivot``.

    A bucket id modulo the number of bands gives its band index.
    """
    band_rows = minhash.band_rows
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_rows + 1, band_rows))
        for band in range(minhash.bands)
    ]
    hashed = sketches.select(
        posexplode(array(*band_hashes)).alias("band", "hash"), "doc_id"
    )
    bucket_expr = f"(hash div {2 * minhash.bands}) * {minhash.bands} + band AS bucket"
    bucketed = hashed.selectExpr(bucket_expr, "doc_id")
    bucket_stats = bucketed.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("group_size")
    )
    buckets = stored(bucket_stats.filter("group_size > 1"))
    return buckets, stored(
        join_salted(bucketed, buckets, "bucket", "doc_id").drop("group_size")
    )


def _find_pivot_candidates(
    buckets: DataFrame, members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each document's top pivots by signature agreement; each pivot is its own block."""
    signatures = sketches.select("doc_id", "signature")
    pivots = buckets.groupBy("pivot").agg(F.max("group_size").alias("group_size"))
    pivots = pivots.join(signatures.toDF("pivot", "pivot_signature"), "pivot")
    pairs = (
        members.filter(col("doc_id") != col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    pairs = join_salted(pairs.join(signatures, "doc_id"), pivots, "pivot", "doc_id")
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for the filter.
    agreement = arrow_udf(count_equal_minima, "long").asNondeterministic()
    scored = pairs.select(
        "doc_id", "pivot", agreement("signature", "pivot_signature").alias("n")
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(desc("n"), "pivot"))
    ranked = scored.filter(col("n") >= minhash.min_agreement).withColumn("rank", rank)
    return ranked.filter(col("rank") <= PIVOTS_TRIED).selectExpr(
        "doc_id", "pivot AS block"
    )


def _assign_blocks(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each document its current ``component`` and a bounded-size ``block`` within it."""
    with_component = sketches.join(components.toDF("doc_id", "root"), "doc_id", "left")
    with_component = with_component.withColumn("component", coalesce("root", "doc_id"))
    component_stats = with_component.groupBy("component").agg(
        count("*").alias("group_size"),
        ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"),
    )
    return join_salted(with_component, component_stats, "component", "doc_id").select(
        "doc_id",
        "signature",
        "component",
        col("group_size").alias("component_size"),
        xxhash64("component", pmod(xxhash64("doc_id"), "n_blocks")).alias("block"),
    )


def _find_cross_component_candidates(
    members: DataFrame, doc_blocks: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair documents with other components' blocks that have a similar signature in their bucket.

    A block's members share tiles, to avoid finding the same candidate in many different tiles.
    """
    members = members.drop("pivot").join(
        doc_blocks.select("doc_id", "component", "block"), "doc_id"
    )
    component_counts = members.groupBy("bucket", "component").agg(count("*").alias("n"))
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.sum("n").alias("group_size"),
        (F.sum("n") - F.max("n")).alias("n_probes"),
        max_by("component", "n").alias("largest"),
    )
    unresolved = join_salted(
        members, stored(bucket_stats.filter("n_probes > 0")), "bucket", "doc_id"
    )
    unresolved = unresolved.withColumn("is_probe", col("component") != col("largest"))
    tiles = assign_tiles(unresolved, "bucket", "doc_id", TILE_SIDE, members_by="block")
    band = pmod("bucket", lit(minhash.bands)).alias("band")
    tiles = tiles.select("tile", band, "doc_id", "is_probe", "is_member").join(
        doc_blocks, "doc_id"
    )
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(minhash.screen, CANDIDATE_SCHEMA).distinct()


def _verify_candidates(
    visits: DataFrame, targets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Connect each candidate in ``visits`` to a target in its block meeting the Jaccard threshold.

    A block with many probes is salted into several ``meeting`` groups, with its targets replicated
    to each.
    """
    blocks = visits.groupBy("block").agg(count("*").alias("group_size"))
    n_groups = ceil(col("group_size") / VISITORS_PER_MEETING)
    probes = join_salted(visits, blocks, "block", "doc_id").withColumns(
        {"number": pmod(xxhash64("doc_id"), n_groups), "is_host": lit(False)}
    )
    targets = targets.join(blocks, "block").withColumns(
        {"number": explode(sequence(lit(0), n_groups - 1)), "is_host": lit(True)}
    )
    group_members = probes.unionByName(targets).select(
        xxhash64("block", "number").alias("meeting"), "is_host", "doc_id"
    )
    partitioned = group_members.join(texts, "doc_id").repartition("meeting")
    targets_first = partitioned.sortWithinPartitions("meeting", desc("is_host"))
    return targets_first.mapInArrow(minhash.confirm, EDGE_SCHEMA)
