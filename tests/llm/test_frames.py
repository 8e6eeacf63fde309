"""Test salted joins and tiling for skewed keys, and the executor-side helpers."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import collect_list, count, expr, spark_partition_id

from chargemart.llm import arrays
from chargemart.llm.frames import assign_tiles, join_salted, sanitize_text
from tests.llm.samples import to_multiset, split_words


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9000).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )
    group_sizes_df = (
        skewed_df.groupBy("key").agg(count("*").alias("group_size")).filter("key < 900")
    )
    joined_df = join_salted(skewed_df, group_sizes_df, "key", "id", how)
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(group_sizes_df, "key", how)
    )
    hot_key_partitions = [
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if not row.key
    ]
    assert max(Counter(hot_key_partitions).values()) < len(hot_key_partitions) / 3


def test_assigns_each_probe_member_pair_to_exactly_one_bounded_tile(spark):
    df = spark.range(100).selectExpr(
        "id", "1 AS group", "id < 30 AS is_probe", "30 AS n_probes", "100 AS group_size"
    )
    tiles = (
        assign_tiles(df, "group", "id", side=16)
        .groupBy("tile")
        .agg(
            collect_list(expr("if(is_probe, id, NULL)")),
            collect_list(expr("if(is_member, id, NULL)")),
        )
        .collect()
    )
    pair_counts = Counter(
        pair for _, probes, members in tiles for pair in product(probes, members)
    )
    assert pair_counts == Counter(product(range(30), range(100)))
    assert max(len(members) for _, _, members in tiles) <= 32


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert malformed_df.select(sanitize_text()).first()[0] == "a�b"


@given(
    strategies.lists(strategies.text("aAbÄä\0 \t\n\x0e\x08", max_size=40), min_size=1)
)
def test_word_hashes_match_iff_words_match(texts):
    hashes, counts = arrays.hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(strategies.lists(strategies.integers(0, 2**32 - 1)))
def test_integer_compression_round_trips(values):
    assert (
        arrays.decompress_codes(
            arrays.compress_codes(np.array(values, np.int64))
        ).tolist()
        == values
    )


def test_block_boundaries_are_independent_of_batch_size():
    table = pa.table({"text": ["x" * (n * 37 % 400) for n in range(200)]})
    block_sizes = [
        [len(block) for block in arrays.iter_blocks(table.to_batches(n), 1000)]
        for n in (1, 7, 200)
    ]
    assert (
        block_sizes[0] == block_sizes[1] == block_sizes[2]
        and sum(block_sizes[0]) == 200
    )
