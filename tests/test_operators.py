"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from chargemart.model import TEXT_LIMITS, schema_of
from chargemart.operators.cleaning import conform_to_schema, delete_where
from chargemart.operators.components import connected_components
from chargemart.operators.constraints import (
    IntegrityError,
    find_duplicate_keys,
    require_primary_keys,
)
from chargemart.operators.dedup import (
    keep_last,
    keep_last_with_count,
    last_values,
    superseded_rows,
)
from chargemart.operators.numbering import (
    fill_missing_numbers,
    number_rows,
    running_total,
)
from chargemart.operators.reconcile import reconcile
from chargemart.operators.relational import sort_rows, top_rows
from tests.builders import collect_sorted

keys = st.sampled_from([None, 1, 2])


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(keys, keys), min_size=10, max_size=30))
def test_dedup_keeps_latest_row_per_non_null_key(spark, pairs):
    rows = [(*pair, row_id) for row_id, pair in enumerate(pairs)]
    groups = {
        row: [row] if None in row else [r for r in rows if r[:2] == row[:2]]
        for row in rows
    }
    latest = sorted(
        (row[2], len(group)) for row, group in groups.items() if row == group[-1]
    )
    superseded = sorted(
        (row[2], group[-1][2]) for row, group in groups.items() if row != group[-1]
    )

    df = spark.createDataFrame(rows, "a int, b int, id int").withColumn("n", lit(1))
    assert collect_sorted(keep_last(df, "ab", "id"), "id") == [
        row[:1] for row in latest
    ]
    assert collect_sorted(last_values(df, "ab", "id", "id"), "id") == [
        row[:1] for row in latest
    ]
    assert (
        collect_sorted(keep_last_with_count(df, "ab", "id", "n"), "id", "n") == latest
    )
    assert (
        collect_sorted(superseded_rows(df, "ab", "id"), "id", "kept.id") == superseded
    )


def test_null_in_latest_version_overrides_earlier_values(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 2, None)], "key int, id int, value int")
    assert last_values(df, ["key"], "id", "value").collect() == [(None,)]


def test_salting_hot_key_loses_no_rows(spark):
    df = spark.range(35_000).withColumn("key", lit("hot"))
    superseded_df = superseded_rows(df, ["key"], "id")
    assert collect_sorted(superseded_df, "id", "kept.id") == [
        (n, 34_999) for n in range(34_999)
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_gapless_and_independent_of_partitioning(
    spark, many_slices, partitions
):
    numbered_df, last_number = number_rows(
        spark.range(500).repartition(partitions), "n", ["-id"], after=10
    )
    assert collect_sorted(numbered_df) == [
        (11 + index, 499 - index) for index in range(500)
    ]
    assert last_number == 510


@pytest.mark.parametrize("order", [["id"], []])
def test_fill_missing_numbers_preserves_existing_values(spark, many_slices, order):
    df = spark.range(300).withColumn("n", when(col("id") % 3 == 0, -col("id")))
    filled_df, last_number = fill_missing_numbers(df, "n", order, after=1000)
    numbers = dict(filled_df.collect())
    assert all(numbers[key] == -key for key in range(0, 300, 3))
    assert sorted(n for n in numbers.values() if n > 0) == list(range(1001, 1201))
    assert last_number == 1200


def test_running_total_accumulates_across_partitions(spark, many_slices):
    amounts = [
        None if n % 7 == 0 else Decimal(n * 37 % 101 - 50) / 100 for n in range(300)
    ]
    df = spark.createDataFrame(list(enumerate(amounts)), "id int, amount decimal(8,2)")
    prefix_sums = list(accumulate(amount or 0 for amount in amounts))
    totals_df = running_total(df, "amount", ["id"], "so_far")
    expected = [
        (index + 1, total, prefix_sums[-1]) for index, total in enumerate(prefix_sums)
    ]
    assert collect_sorted(totals_df, "rank", "so_far", "grand_total") == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    chain = nodes[:300]
    hub = nodes[300:399]
    isolated = nodes[399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(hub), node) for node in hub),
        (isolated, isolated),
    ]
    expected = {
        node: min(group)
        for group in (chain, hub)
        for node in group
        if node != min(group)
    }
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted(components_df) == sorted(expected.items())


def test_null_sorts_as_largest_value(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "x int")
    assert [row.x for row in sort_rows(df, "x").collect()] == [1, 2, None]
    assert [row.x for row in top_rows(df, 2, "-x").collect()] == [None, 2]


def test_delete_where_keeps_rows_when_condition_is_null(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    assert collect_sorted(delete_where(df, col("x") < 0)) == [(1,), (None,)]


def test_reconcile_reports_all_four_statuses(spark):
    live_df = spark.createDataFrame(
        [(1, None), (2, 5), (3, 5), (None, 5)], "k int, v int"
    )
    stored_df = spark.createDataFrame(
        [(1, None), (2, None), (4, 5), (None, 5)], "k int, v int"
    )
    non_null_statuses = [
        *enumerate(
            ["match", "value_mismatch", "in_live_not_in_mv", "in_mv_not_in_live"], 1
        )
    ]

    def get_statuses(null_safe: bool) -> list[tuple]:
        return collect_sorted(
            reconcile(live_df, stored_df, ["k"], ["v"], null_safe),
            "k",
            "comparison_status",
        )

    assert get_statuses(True) == [*non_null_statuses, (None, "match")]
    assert get_statuses(False) == [
        *non_null_statuses,
        *[(None, "in_mv_not_in_live")] * 2,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_conform_to_schema_rounds_decimals_and_rejects_invalid_values(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)

    def conform_row(*row: str | None) -> list[tuple]:
        input_df = spark.createDataFrame([row], "temperature_c string, user_id string")
        return collect_sorted(
            conform_to_schema(
                input_df, schema_of("user_id", "temperature_c"), TEXT_LIMITS
            )
        )

    assert conform_row("-1.005", "é" * 50) == [("é" * 50, Decimal("-1.01"))]
    assert conform_row(None, None) == [(None, None)]
    for invalid_row in [("1000", "U"), ("warm", "U"), ("1", "U" * 51)]:
        with pytest.raises(PySparkException):
            conform_row(*invalid_row)


@pytest.mark.parametrize("broken", [[1, 1], [1, None]])
def test_null_or_duplicate_primary_key_raises(spark, broken):
    tables = {
        "sound": spark.range(3),
        "broken": spark.createDataFrame(zip(broken), "id long"),
    }
    require_primary_keys({"sound": tables["sound"]}, {"sound": "id"})
    with pytest.raises(IntegrityError, match="broken"):
        require_primary_keys(tables, dict.fromkeys(tables, "id"))


def test_keys_containing_null_are_not_duplicates(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (1, None), (1, None)], "a int, b int"
    )
    assert collect_sorted(find_duplicate_keys(df, ["a", "b"])) == [(1, 1, 2)]
