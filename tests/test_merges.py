"""Tests for incremental updates to a populated star schema and its materialized summaries."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql.functions import col

from chargemart import Warehouse, read_star
from chargemart.audits.integrity import audit_foreign_keys, find_duplicate_sessions
from chargemart.model import ATTRIBUTES, DIMENSIONS, FACT_MEASURES, FACTS, STAGING
from chargemart.plans import jobs as loads
from chargemart.plans.merge import upsert_staging
from chargemart.plans.reload import loaded_sessions, reload_star
from chargemart.plans.rules import ELT, reported_measures
from chargemart.plans.staging import standardized_reports
from chargemart.reports.dashboard import flat_sessions
from chargemart.summaries import jobs as summaries
from chargemart.summaries import maintenance, sql
from chargemart.summaries.definitions import MONTHLY_CITY, STATION_MONTHLY, SUMMARIES
from tests.builders import make_correction, make_df, report, collect_sorted
from tests.comparison import assert_matches_sql


def test_upsert_preserves_dimension_rows_links_new_facts_and_is_idempotent(
    spark, odd, tmp_path
):
    before = read_star(spark, odd)
    target = str(tmp_path)
    loads.fact_session_upsert(spark, odd, target)
    after = Warehouse(spark, target).star()

    for dimension in DIMENSIONS:
        assert set(collect_sorted(before.members(dimension))) <= set(
            collect_sorted(after.members(dimension))
        )
    merged_ids_df = after.facts.select("session_id").dropna()
    expected_df = reported_measures(standardized_reports(before.table(STAGING)))
    columns = ["session_id", *ATTRIBUTES, *FACT_MEASURES]
    assert collect_sorted(
        loaded_sessions(after).join(merged_ids_df, "session_id"), *columns
    ) == collect_sorted(expected_df.join(merged_ids_df, "session_id"), *columns)

    def count_orphans(star) -> list[tuple]:
        return collect_sorted(audit_foreign_keys(star), "table_name", "orphan_facts")

    assert count_orphans(after.with_table(FACTS, before.facts)) == count_orphans(before)

    loads.fact_session_upsert(spark, odd, target)
    for name, df in Warehouse(spark, target).star().tables().items():
        assert collect_sorted(df) == collect_sorted(after.table(name))


def test_correction_deduplicates_facts_and_rewrites_one_month_partition(
    spark, warehouse
):
    def upsert(*reports: dict) -> list[tuple]:
        return collect_sorted(
            upsert_staging(warehouse, make_df(spark, STAGING, reports))
        )

    initial_reports = [
        report(1),
        report(2, charger_type="level 1"),
        report(40, station_id="S2"),
    ]
    reload_star(warehouse, make_df(spark, STAGING, initial_reports), ELT)
    assert upsert(report(41, station_id="S2")) == [(6, None, 41)]
    files_before = set(warehouse.read(FACTS).inputFiles())

    assert upsert(make_correction(50, of=2, energy_consumed_kwh=15)) == [(3, 3, 50)]
    facts_df = warehouse.read(FACTS)
    assert dict(collect_sorted(facts_df, "session_key", "session_id")) == {
        1: 1,
        2: 1,
        3: 50,
        5: 40,
        6: 41,
    }
    assert facts_df.count() == 5
    assert facts_df.filter("session_key = 3 AND charging_efficiency = 0.1").count() == 1
    assert files_before & set(facts_df.inputFiles()) == {
        path for path in files_before if "month=2" in path
    }


def test_dim_user_merge_is_idempotent(spark, odd, tmp_path):
    first_df, second_df = (
        loads.dim_user_merge(spark, odd, str(tmp_path)) for _ in range(2)
    )
    assert collect_sorted(first_df.drop("previous_key")) == collect_sorted(
        second_df.drop("previous_key")
    )
    assert second_df.filter("previous_key IS NULL").count() == 0


def test_dimension_deduplication_preserves_sessions(spark, odd, tmp_path):
    loads.dimension_duplicate_merge(spark, odd, str(tmp_path))
    before = read_star(spark, odd)
    after = read_star(spark, str(tmp_path))
    assert collect_sorted(flat_sessions(after)) == collect_sorted(flat_sessions(before))
    for dimension in DIMENSIONS:
        distinct_df = before.members(dimension).drop(dimension.key).distinct()
        assert collect_sorted(
            after.members(dimension), *dimension.columns
        ) == collect_sorted(distinct_df)


def test_upsert_after_repairs_leaves_no_duplicate_sessions(spark, odd, tmp_path):
    repair_jobs = [
        loads.vehicle_battery_repair,
        loads.time_of_day_recompute,
        loads.fact_repeat_repair,
    ]
    for job in [
        *repair_jobs,
        loads.fact_efficiency_and_outlier_repair,
        loads.fact_session_upsert,
    ]:
        job(spark, odd, str(tmp_path))
    assert find_duplicate_sessions(read_star(spark, str(tmp_path))).count() == 0


def test_incremental_refresh_resumes_after_failure_without_double_counting(
    spark, warehouse, odd, monkeypatch
):
    star = read_star(spark, odd)
    name = STATION_MONTHLY.name
    original_merge = maintenance.merge_facts

    def fail_after_second_write(*args) -> None:
        is_second_write = warehouse.note(name, "last_session_key") is not None
        original_merge(*args)
        if is_second_write:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(maintenance, "merge_facts", fail_after_second_write)
        maintenance.refresh_incrementally(warehouse, star, name, batches=4)
    reopened_warehouse = Warehouse(spark, warehouse.location)
    assert reopened_warehouse.read(name).count() > 0
    assert (
        maintenance.refresh_incrementally(reopened_warehouse, star, name, batches=2)
        == 2
    )
    assert maintenance.refresh_incrementally(reopened_warehouse, star, name) == 0
    assert_matches_sql(
        maintenance.read_summary(reopened_warehouse, name), odd, sql.STATION_MONTHLY
    )


def test_duplicate_summary_keys_only_log_a_warning(spark, warehouse, odd, caplog):
    with caplog.at_level(logging.WARNING, "chargemart"):
        duplicate_counts = maintenance.rebuild_summaries(
            warehouse, read_star(spark, odd), verify=SUMMARIES
        )
    assert [name for name, count in duplicate_counts.items() if count] == [
        STATION_MONTHLY.name
    ]
    assert STATION_MONTHLY.name in caplog.text


def test_summary_is_stale_until_refreshed(spark, warehouse, small):
    star = read_star(spark, small)
    name = MONTHLY_CITY.name
    for table in ("dim_time", "dim_station"):
        warehouse.replace(table, star.table(table).dropna())
    warehouse.replace(FACTS, star.facts.filter(col("session_key") < 600))
    maintenance.refresh_summaries(warehouse, warehouse.star(), [name])
    warehouse.replace(FACTS, star.facts.filter(col("session_key") > 300))

    def collect_statuses() -> set[str]:
        rows = summaries.summary_staleness(spark, warehouse.location).collect()
        assert [row[:2] for row in rows] == sorted(row[:2] for row in rows)
        return {row.comparison_status for row in rows}

    assert collect_statuses() == {
        "match",
        "value_mismatch",
        "in_mv_not_in_live",
        "in_live_not_in_mv",
    }
    maintenance.refresh_summaries(warehouse, warehouse.star(), [name])
    assert collect_statuses() == {"match"}
