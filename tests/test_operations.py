"""Warehouse lifecycle tests: reruns, source changes, failure recovery and consistency."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from chargemart import Warehouse, read_staging, read_star
from chargemart.lookups import jobs as lookups
from chargemart.model import FACT_COLUMNS, FACTS, STAGING, STAR_TABLES, STATION, TIME
from chargemart.operations import sql
from chargemart.plans import filing
from chargemart.plans import jobs as loads
from chargemart.plans import sql as loads_sql
from chargemart.plans.ingest import REJECTED_LINES, SKIPPED_FILES
from chargemart.plans.merge import prepare_for_merges, upsert_staging
from chargemart.plans.reload import reload_star
from chargemart.plans.rules import ELT
from chargemart.sources.access_paths import optimize_for_lookups
from chargemart.sources.catalog import register_database
from chargemart.sources.tables import append_tables, prepare_working_copy
from chargemart.streaming import feeds
from chargemart.streaming import jobs as streams
from chargemart.summaries import maintenance
from chargemart.summaries.definitions import STATION_MONTHLY
from tests.builders import (
    make_correction,
    csv_line,
    make_df,
    report,
    collect_sorted,
    write_csv,
    write_table,
)
from tests.comparison import assert_matches_sql

SUMMARY_NAME = STATION_MONTHLY.name


@contextmanager
def stopping(monkeypatch, owner: object, name: str, at_call: int = 1):
    """Inject a failure after `at_call` calls to a function and expect the block to raise."""
    original, results = getattr(owner, name), []

    def call_then_fail(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) >= at_call:
            raise ConnectionError
        return results[-1]

    with monkeypatch.context() as patched, pytest.raises(
        (ConnectionError, StreamingQueryException)
    ):
        patched.setattr(owner, name, call_then_fail)
        yield


def upsert(warehouse: Warehouse, *reports: dict) -> None:
    upsert_staging(warehouse, make_df(warehouse.spark, STAGING, reports))


def refresh_and_verify(warehouse: Warehouse, star=None) -> int:
    """Refresh the summary, assert it matches a full rebuild, and return the merged batch count."""
    star = star or warehouse.star()
    batch_count = maintenance.refresh_incrementally(warehouse, star, SUMMARY_NAME)
    summary_df = maintenance.read_summary(warehouse, SUMMARY_NAME)
    assert collect_sorted(summary_df) == collect_sorted(
        STATION_MONTHLY.report.run(star)
    )
    return batch_count


def test_summary_refreshes_incrementally_after_upserts(warehouse, monkeypatch):
    monkeypatch.setattr(filing, "ROWS_PER_FILE", 2)
    null_energy = {"energy_consumed_kwh": None}
    upsert(
        warehouse,
        report(1),
        report(2, **null_energy),
        report(3, station_id="S3"),
        report(4, station_id="S4"),
        report(40),
    )
    assert refresh_and_verify(warehouse) == 1
    upsert(warehouse, make_correction(50, of=1, **null_energy))
    upsert(
        warehouse,
        make_correction(51, of=40, charger_type="level 1"),
        report(70, station_id="S9"),
    )
    assert refresh_and_verify(warehouse) == 1
    summary_df = maintenance.read_summary(warehouse, SUMMARY_NAME).filter(
        "station_id = 'S1'"
    )
    assert collect_sorted(
        summary_df, "month", "charger_type", "sessions_count", "total_energy_kwh"
    ) == [
        (1, "Level 2", 2, None),
        (2, "Level 1", 1, 30),
    ]
    upsert(warehouse, make_correction(52, of=40))
    for unused_dir in warehouse.unused_folders():
        for file in [Path(unused_dir), *Path(unused_dir).rglob("*")]:
            if file.suffix == ".parquet":
                file.unlink()
    assert refresh_and_verify(warehouse) == 0


def test_summary_is_correct_after_refresh_append_purge_and_reload(
    spark, small, tmp_path
):
    def open_working_copy() -> Warehouse:
        return prepare_working_copy(spark, small, str(tmp_path), *STAR_TABLES)

    warehouse = open_working_copy()
    maintenance.refresh_summaries(warehouse, warehouse.star(), [SUMMARY_NAME])
    late_facts_df = (
        warehouse.read(FACTS).limit(50).withColumn("session_key", -col("session_key"))
    )
    warehouse.append(
        FACTS,
        late_facts_df.withColumn(
            STATION.key, expr("if(session_key % 2 = 0, -7, station_key)")
        ),
    )
    assert refresh_and_verify(warehouse) == 1
    warehouse.append(
        STATION.table,
        make_df(spark, STATION.table, [{STATION.key: -7, "station_id": "S"}]),
    )
    assert refresh_and_verify(warehouse) == 0
    for job in (loads.fact_efficiency_and_outlier_repair, loads.etl_warehouse_load):
        job(spark, small, str(tmp_path))
        assert refresh_and_verify(open_working_copy()) == 0


def test_summary_refresh_picks_up_new_export_files(spark, small, warehouse, tmp_path):
    source_star = read_star(spark, small)
    export = str(tmp_path / "export")
    for name in (TIME.table, STATION.table):
        source_star.table(name).write.parquet(f"{export}/{name}.parquet")
    for parity, mode, expected_batches in [
        (0, "append", 1),
        (1, "append", 1),
        (1, "overwrite", 0),
    ]:
        facts_df = source_star.facts.filter(col("session_key") % 2 == parity)
        facts_df.write.parquet(f"{export}/{FACTS}.parquet", mode)
        assert (
            refresh_and_verify(warehouse, read_star(spark, export)) == expected_batches
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.follow_warehouse_load, FACTS),
        (streams.follow_latest_sessions, feeds.LATEST_SESSIONS),
        (streams.follow_hourly_usage, feeds.HOURLY_USAGE),
    ],
)
def test_inserts_rewrite_no_files_and_correction_rewrites_one(
    spark, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(filing, "ROWS_PER_FILE", 3)
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")

    def ingest_and_list_files(*reports: dict) -> set[str]:
        write_table(input_dir / f"{reports[0]['session_id']}.parquet", STAGING, reports)
        job(spark, str(input_dir), target)
        return set(Warehouse(spark, target).read(table).inputFiles())

    initial_files = ingest_and_list_files(*map(report, range(1, 24, 2)))
    after_insert = ingest_and_list_files(report(2), report(12))
    after_update = ingest_and_list_files(make_correction(50, of=9))
    assert (
        len(initial_files) == 4
        and initial_files < after_insert
        and len(after_insert - after_update) == 1
    )
    assert Warehouse(spark, target).read(table).count() == 14


def test_interrupted_upsert_does_not_lose_or_duplicate_rows(
    spark, odd, tmp_path, monkeypatch
):
    with stopping(monkeypatch, Warehouse, "replace_files"):
        loads.fact_session_upsert(spark, odd, str(tmp_path))
    stored_star = read_star(spark, str(tmp_path))
    for name, source_df in read_star(spark, odd).tables().items():
        assert collect_sorted(
            stored_star.table(name), *source_df.columns
        ) == collect_sorted(source_df)
    facts_df = loads.fact_session_upsert(spark, odd, str(tmp_path))
    assert_matches_sql(facts_df.drop("session_key"), odd, loads_sql.UPSERTED_FACTS)


def test_interrupted_ingest_processes_each_line_exactly_once(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")
    for name in ("a.csv", "b.csv", "_c.csv"):
        # The second line is deliberately malformed.
        write_csv(input_dir / name, [csv_line(report(1)), "broken"])
    with stopping(monkeypatch, feeds, "append_tables", at_call=2):
        streams.ingest_csv_stream(spark, str(input_dir), target, files_per_batch=1)
    assert Warehouse(spark, target).read(feeds.INGESTED_LINES).count() == 1
    lines_df = streams.ingest_csv_stream(
        spark, str(input_dir), target, files_per_batch=1
    )
    assert collect_sorted(lines_df, "file_name", "line_no") == [
        ("a.csv", 2),
        ("b.csv", 2),
    ]
    assert Warehouse(spark, target).read(feeds.INGESTED_BAD_LINES).count() == 2
    assert collect_sorted(Warehouse(spark, target).read(SKIPPED_FILES)) == [("_c.csv",)]


def test_layout_and_catalog_tables_persist_across_reloads_and_upserts(
    spark, small, tmp_path
):
    location = str(tmp_path)
    prepare_working_copy(spark, small, location, *STAR_TABLES)
    lookups.fact_layout_and_lookups(spark, location, location)
    warehouse = Warehouse(spark, location)
    database = register_database(warehouse, "lasting_paths")
    prepare_for_merges(warehouse)
    optimize_for_lookups(warehouse, STATION.key)
    layout = warehouse.layout(FACTS)
    version = warehouse.version
    assert (
        layout.cluster_by == ("user_key", "vehicle_key", "station_key")
        and layout.partition_by
    )

    optimize_for_lookups(warehouse, "user_key")
    lookups.fact_layout_and_lookups(spark, location, location)
    assert Warehouse(spark, location).version == version

    reload_star(warehouse, make_df(spark, STAGING, [report(1), report(2)]), ELT)
    upsert(warehouse, make_correction(3, of=1), report(4))
    assert warehouse.layout(FACTS) == layout
    assert collect_sorted(warehouse.read(FACTS), "session_key", "session_id") == [
        (1, 3),
        (2, 2),
        (3, 4),
    ]
    assert collect_sorted(spark.table(f"{database}.{FACTS}")) == collect_sorted(
        warehouse.read(FACTS), *FACT_COLUMNS
    )


def test_reload_leaves_no_staging_copy_and_writes_time_dimension_once(
    spark, small, warehouse
):
    reload_star(warehouse, read_staging(spark, small), ELT)
    assert [Path(folder).parent.name for folder in warehouse.unused_folders()] == [
        "dim_vehicle"
    ]
    assert len(os.listdir(warehouse.path(TIME.table))) == 1


def test_unknown_member_repair_is_idempotent(spark, odd, tmp_path):
    loads.unknown_member_repair(spark, odd, str(tmp_path))
    repaired_warehouse = Warehouse(spark, str(tmp_path))
    rerun_df = loads.unknown_member_repair(spark, odd, str(tmp_path))
    assert collect_sorted(rerun_df.select("repaired_keys").distinct()) == [(0,)]
    assert Warehouse(spark, str(tmp_path)).version == repaired_warehouse.version
