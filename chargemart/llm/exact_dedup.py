"""Exact deduplication by merging sorted runs of digests in a binomial tree.

Each input partition reduces its texts to a sorted run with one entry per digest. Runs are then
shuffled and merged level by level, starting with partitions whose ids differ in the lowest bits.
A merged run is split into digest ranges in proportion to the partitions it covers, so the root
has the same parallelism as the leaves. Even a text with a billion duplicates contributes at most
one entry per run to any merge. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    floor,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from chargemart.llm.frames import (
    wrap_in_struct,
    broadcast_if_small,
    join_groups,
    stored,
    sanitize_text,
)
from chargemart.operators.relational import join_null_safe
from chargemart.sources.scratch import scratch_scope

DigestFunction = Callable[[Column], Column]

RANGES_PER_PARTITION = 64


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, bits_per_level: int = 3, digest: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_digest`` (binary) for each input row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    Each tree level merges ``2 ** bits_per_level`` runs at once. Entries merge only if their digest,
    length and independent checksum all match. As a final collision check, the texts in each
    duplicate group are compared, and ``ValueError`` is raised if any differ.

    Null text is treated as empty, and texts are never truncated. Exactly one row per group is
    kept, the one with the smallest id (nulls last), even if entire rows are duplicated. Empty
    input gives empty output. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession):
        flagged, _ = _decide(docs, bits_per_level, digest)
        text_digest = col("identity.digest").alias("text_digest")
        report = flagged.select("doc_id", "keep_id", "group_size", "kept", text_digest)
        return stored(report, outlive_scope=True)


def drop_exact_duplicates(docs: DataFrame, bits_per_level: int = 3) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Ties between rows with the same id and text are broken by a hash of the full row.
    """
    with scratch_scope(docs.sparkSession):
        flagged, duplicate_ids = _decide(docs, bits_per_level, sha256)
        duplicate_ids = stored(duplicate_ids, outlive_scope=True)
        canonical_keys = join_null_safe(
            flagged.filter("kept"), duplicate_ids, ["doc_id"], "left_semi"
        )
        canonical_keys = stored(
            canonical_keys.select("doc_id", "identity"), outlive_scope=True
        )
    wrapped = wrap_in_struct(docs, "doc_id")
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates = join_null_safe(wrapped, duplicate_ids, ["doc_id"], "left_semi")
    duplicates = _with_identity(duplicates, col("row.text"), sha256)
    candidates = join_null_safe(
        duplicates,
        broadcast_if_small(canonical_keys),
        ["doc_id", "identity"],
        "left_semi",
    )
    rank = row_number().over(
        Window.partitionBy("identity").orderBy(md5(to_json("row")))
    )
    deduplicated = (
        candidates.withColumn("rank", rank).filter("rank = 1").select("row.*")
    )
    unique_docs = join_null_safe(wrapped, duplicate_ids, ["doc_id"], "left_anti")
    return unique_docs.select("row.*").union(deduplicated)


def tree_merge(leaves: DataFrame, bits_per_level: int) -> DataFrame:
    """Merge entries (``run, identity, keeper, group_size``) until a single run is left."""
    if bits_per_level < 1:
        raise ValueError("a level must merge at least two runs")
    run_id_bits = max(leaves.agg(F.max("run")).first()[0] or 0, 1).bit_length()
    runs = _merge_entries(leaves.withColumn("range", _digest_range(covered=1)))
    for merged_bits in range(0, run_id_bits, bits_per_level):
        rekeyed = runs.withColumns(
            {
                "run": shiftright("run", bits_per_level),
                "range": _digest_range(covered=2 ** (merged_bits + bits_per_level)),
            }
        )
        runs = _merge_entries(rekeyed.repartition("run", "range"))
    return runs.drop("run", "range")


def _digest_range(covered: int) -> Column:
    """Return an entry's digest range index in a run spanning ``covered`` input partitions."""
    digest_prefix = conv(F.hex(substring("identity.digest", 1, 4)), 16, 10).cast("long")
    return floor(digest_prefix / 2**32 * covered * RANGES_PER_PARTITION)


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries with the same identity within each run and range.

    Taking the minimum of a struct makes Spark use sort-based aggregation.
    """
    return entries.groupBy("run", "range", "identity").agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def _decide(
    docs: DataFrame, bits_per_level: int, digest: DigestFunction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's deduplication result, and the ids of all rows in duplicate groups."""
    texts = docs.select("doc_id", "text")
    sort_key = struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        monotonically_increasing_id().alias("serial"),
    )
    digests = stored(
        _with_identity(texts, col("text"), digest).select(
            spark_partition_id().alias("run"), "identity", sort_key.alias("rank")
        )
    )
    leaves = digests.withColumnRenamed("rank", "keeper").withColumn(
        "group_size", lit(1)
    )
    duplicate_groups = stored(
        tree_merge(leaves, bits_per_level).filter("group_size > 1")
    )
    canonical = coalesce("keeper", "rank")
    flagged = join_groups(digests, duplicate_groups, "identity", "rank", "left").select(
        "rank.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical["serial"] == col("rank.serial")).alias("kept"),
        "identity",
    )
    duplicate_ids = stored(flagged.filter("group_size > 1").select("doc_id").distinct())
    duplicates = join_null_safe(
        texts, broadcast_if_small(duplicate_ids), ["doc_id"], "left_semi"
    )
    _check_digest_collisions(_with_identity(duplicates, col("text"), digest))
    return flagged, duplicate_ids


def _with_identity(df: DataFrame, text: Column, digest: DigestFunction) -> DataFrame:
    """Add the ``normalised`` text and its ``identity`` key: digest, length and checksum."""
    # Skip single spaces: they need no replacement and would account for nearly all matches.
    normalised = regexp_replace(sanitize_text(text), r"[ \t-\r]{2,}|[\t-\r]", " ")
    dedup_key = struct(
        digest(col("normalised")).alias("digest"),
        octet_length("normalised").alias("length"),
        xxhash64("normalised").alias("checksum"),
    )
    return df.withColumn("normalised", normalised).withColumn("identity", dedup_key)


def _check_digest_collisions(duplicates: DataFrame) -> None:
    has_collision = F.min("normalised") != F.max("normalised")
    if (
        duplicates.groupBy("identity")
        .agg(has_collision.alias("differ"))
        .filter("differ")
        .count()
    ):
        raise ValueError("different texts have the same digest; use a stronger one")
