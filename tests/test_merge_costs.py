"""Tests that merges avoid shuffling or comparing unchanged rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from chargemart.model import CSV_LINES, FACTS, STAGING, TIME, USER
from chargemart.operations.routine import run_routine_load
from chargemart.operators import key_filter
from chargemart.operators.key_filter import KeyFilter, prefiltered_left_join
from chargemart.plans.merge import upsert_staging
from chargemart.sources.layout import Layout
from chargemart.summaries import changes, maintenance
from chargemart.summaries.definitions import SUMMARIES
from tests.builders import make_correction, make_df, report, collect_sorted


@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    left_df = spark.range(300).selectExpr("nullif(id % 250, 7) AS key", "id")
    right_df = spark.range(60).selectExpr(
        "nullif(id % 50 * 3, 9) AS key", "id AS partner"
    )
    assert collect_sorted(
        prefiltered_left_join(left_df, right_df, ["key"])
    ) == collect_sorted(left_df.join(right_df, "key", "left"))
    possible_duplicates_df, unique_df = KeyFilter.of_repeats([left_df], ["key"]).split(
        left_df
    )
    assert collect_sorted(possible_duplicates_df.union(unique_df)) == collect_sorted(
        left_df
    )
    assert min(key for key, _ in collect_sorted(unique_df)) >= 50


def test_routine_load_does_not_shuffle_or_compare_unchanged_facts(
    spark, warehouse, monkeypatch
):
    upsert_staging(warehouse, make_df(spark, STAGING, map(report, range(1, 21))))
    original_arrange = Layout._arrange
    shuffled_ids = []

    def spy_arrange(layout, df):
        if "session_key" in df.columns:
            shuffled_ids.extend(collect_sorted(df, "session_id"))
        return original_arrange(layout, df)

    monkeypatch.setattr(Layout, "_arrange", spy_arrange)
    monkeypatch.setattr(
        changes, "materialize", lambda _: pytest.fail("files were compared")
    )
    batch = [
        make_correction(50, of=9, charger_type="level 1", energy_consumed_kwh=5),
        report(51),
    ]
    run_routine_load(
        warehouse,
        make_df(spark, STAGING, batch),
        make_df(spark, CSV_LINES, []),
        "first",
    )

    assert shuffled_ids == [(50,), (51,)] and warehouse.read(FACTS).count() == 21
    for name, summary in SUMMARIES.items():
        stored_df = maintenance.read_summary(warehouse, name)
        assert collect_sorted(stored_df) == collect_sorted(
            summary.report.run(warehouse.star())
        )

    def open_parquet_files(table: str) -> list[pq.ParquetFile]:
        return [pq.ParquetFile(path) for path in warehouse.read(table).inputFiles()]

    for file in open_parquet_files(FACTS):
        start_times = file.read(["start_time"])["start_time"].to_pylist()
        assert start_times == sorted(start_times)
    for table, codec in {
        FACTS: "ZSTD",
        TIME.table: "ZSTD",
        USER.table: "SNAPPY",
    }.items():
        non_empty_metadata = [
            file.metadata
            for file in open_parquet_files(table)
            if file.metadata.num_rows
        ]
        assert {
            metadata.row_group(0).column(0).compression
            for metadata in non_empty_metadata
        } == {codec}
