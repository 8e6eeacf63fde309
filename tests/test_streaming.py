"""Test that streaming jobs match batch results despite out-of-order files and crashes."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from chargemart import Warehouse
from chargemart.audits.integrity import require_single_grain, require_valid_keys
from chargemart.model import DIMENSIONS, FACTS, SESSION_NATURAL_KEY, STAGING
from chargemart.plans.sql import CHECKED_SESSIONS, LATEST_REPORTS, LOADED_COLUMNS
from chargemart.streaming import feeds, jobs
from chargemart.streaming.runner import read_table_stream
from chargemart.summaries.sql import MONTHLY_CITY
from tests.builders import (
    make_correction,
    csv_line,
    generate_edge_case_tables,
    report,
    collect_sorted,
    write_csv,
    write_export,
    write_table,
)
from tests.comparison import assert_matches_sql

TABLES = generate_edge_case_tables(seed=11, size=200)
REPORTS_PER_SESSION = Counter(
    tuple(row[c] for c in SESSION_NATURAL_KEY) for row in TABLES[STAGING]
)


@pytest.fixture
def export(tmp_path) -> str:
    return write_export(tmp_path / "export", **TABLES)


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Run a job on randomly ordered rows, injecting one crash between commit and checkpoint."""

    def run(job, table: str):
        rows = random.Random(5).sample(TABLES[table], len(TABLES[table]))
        input_dir = tmp_path / "inbox"
        apply_once = Warehouse.apply_once
        run_job = partial(
            job, spark, str(input_dir), target=str(tmp_path / "out"), files_per_batch=1
        )

        def apply_then_fail(*args) -> None:
            apply_once(*args)
            raise ConnectionError

        write_table(input_dir / "0.parquet", table, rows[0::3])
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Warehouse, "apply_once", apply_then_fail)
            run_job()
        for part in (1, 2):
            write_table(input_dir / f"{part}.parquet", table, rows[part::3])
        return run_job()

    return run


def test_latest_sessions(follow, export):
    latest_df = follow(jobs.follow_latest_sessions, STAGING)
    assert_matches_sql(latest_df.drop("reports_count"), export, LATEST_REPORTS)
    for *natural_key, count in collect_sorted(
        latest_df, *SESSION_NATURAL_KEY, "reports_count"
    ):
        assert count == (
            1 if None in natural_key else REPORTS_PER_SESSION[tuple(natural_key)]
        )


def test_hourly_usage(follow):
    report_counts = Counter()
    session_counts = Counter()
    for (start, user, station), count in REPORTS_PER_SESSION.items():
        if None not in (start, user, station):
            key = station, start.replace(minute=0, second=0, microsecond=0)
            report_counts[key] += count
            session_counts[key] += 1
    expected = sorted(
        (*key, report_counts[key], session_counts[key]) for key in report_counts
    )
    assert collect_sorted(follow(jobs.follow_hourly_usage, STAGING)) == expected


def test_summary(follow, export):
    summary_df = follow(partial(jobs.follow_summary, dimensions=export), FACTS)
    assert_matches_sql(summary_df, export, MONTHLY_CITY)


def test_warehouse_load(spark, follow, export, tmp_path):
    facts_df = follow(jobs.follow_warehouse_load, STAGING)
    assert_matches_sql(
        facts_df, export, f"SELECT {LOADED_COLUMNS} FROM ({CHECKED_SESSIONS})"
    )
    star = Warehouse(spark, str(tmp_path / "out")).star()
    require_valid_keys(star)
    require_single_grain(star)


def test_corrections_update_delete_and_insert_facts_with_stable_keys(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "out")

    def load_batch(file_name: str, *reports: dict) -> tuple[dict, list[set]]:
        write_table(input_dir / file_name, STAGING, reports)
        jobs.follow_warehouse_load(spark, str(input_dir), target)
        star = Warehouse(spark, target).star()
        members = [
            set(collect_sorted(star.members(dimension))) for dimension in DIMENSIONS
        ]
        return dict(collect_sorted(star.facts, "session_id", "session_key")), members

    invalid = {"energy_consumed_kwh": -1}
    keys, members = load_batch(
        "first",
        report(1),
        report(2),
        make_correction(13, of=3, **invalid),
        report(4, **invalid),
    )
    assert set(keys) == {1, 2}
    updated_keys, updated_members = load_batch(
        "second",
        make_correction(11, of=1, user_type="fleet"),
        make_correction(12, of=2, **invalid),
        report(3),
        make_correction(14, of=4),
    )
    assert updated_keys == {11: keys[1], 14: 3}
    assert all(old <= new for old, new in zip(members, updated_members))


def test_running_stream_commits_each_new_file(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = feeds.upsert_latest_sessions(
        read_table_stream(spark, str(input_dir), STAGING), warehouse, every="1 second"
    )
    try:
        for count, session_id in enumerate([5, 3], start=1):
            write_table(
                tmp_path / "upload", STAGING, [make_correction(session_id, of=1)]
            )
            (tmp_path / "upload").rename(input_dir / f"{count}.parquet")
            query.processAllAvailable()
            committed_df = Warehouse(spark, warehouse.location).read(
                feeds.LATEST_SESSIONS
            )
            assert collect_sorted(committed_df, "session_id", "reports_count") == [
                (5, count)
            ]
    finally:
        query.stop()


def test_csv_files_are_ingested_once_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "out")
    write_csv(
        input_dir / "b.csv",
        [csv_line(report(1)), "made up, and bad", csv_line(report(2))],
    )
    jobs.ingest_csv_stream(spark, str(input_dir), target)
    write_csv(input_dir / "a.csv", [csv_line(report(1))])
    write_csv(input_dir / "c.csv", [])
    lines_df = jobs.ingest_csv_stream(spark, str(input_dir), target, files_per_batch=1)
    expected = [("a.csv", 2, "U1"), ("b.csv", 2, "U1"), ("b.csv", 4, "U2")]
    assert collect_sorted(lines_df, "file_name", "line_no", "user_id") == expected
    rejected_df = Warehouse(spark, target).read(feeds.INGESTED_BAD_LINES)
    assert collect_sorted(rejected_df) == [
        ("b.csv", 3, "wrong number of fields", "made up, and bad")
    ]
