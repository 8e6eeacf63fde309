"""Test the outputs that report jobs write for downstream consumers."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from chargemart import Warehouse, read_star
from chargemart.reports import jobs
from chargemart.reports.report import Report, compute_report_partials
from chargemart.reports.standard import REPORT_PACK
from tests.builders import collect_sorted


def list_table_files(spark, target: Path, table: str) -> list[Path]:
    files = Warehouse(spark, str(target)).read(table).inputFiles()
    return sorted(Path(file.removeprefix("file:")) for file in files)


def test_rerun_overwrites_reports_preserving_columns_and_row_order(
    spark, small, odd, tmp_path
):
    for source in (small, odd):
        jobs.live_report_pack(spark, source, str(tmp_path))
    for name, report in REPORT_PACK.items():
        files = list_table_files(spark, tmp_path, f"report_{name}")
        stored_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert stored_rows == [
            row.asDict() for row in report.run(read_star(spark, odd)).collect()
        ]


def test_rerun_overwrites_extract_partitioned_by_month(spark, small, odd, tmp_path):
    jobs.dashboard_extract(spark, small, str(tmp_path))
    extract_df = jobs.dashboard_extract(spark, odd, str(tmp_path))
    assert extract_df.count() == read_star(spark, odd).facts.count()
    partition_dirs = {
        file.parts[-3:-1]
        for file in list_table_files(spark, tmp_path, "dashboard_extract")
    }
    assert len(partition_dirs) == len(set(collect_sorted(extract_df, "year", "month")))
    assert ("year=2024", "month=3") in partition_dirs


def test_shared_scan_reports_match_standalone_runs(spark, odd):
    reports = {
        "derived": Report(["month_start", "battery_bucket"], ["avg_energy_kwh"]),
        "same keys": Report(["vehicle_model", "month_start"], ["sessions_count"]),
        "three dimensions": Report(
            ["year", "user_id", "temp_band"], ["avg_duration_min"]
        ),
        "filtered": Report(["year"], ["total_cost_usd"], where={"month": [3, 4]}),
        "ungrouped": Report([], ["sessions_count"], where={"user_type": "nobody's"}),
    }
    star = read_star(spark, odd)
    for name, partials_df in compute_report_partials(star, reports).items():
        assert collect_sorted(reports[name].present(partials_df)) == collect_sorted(
            reports[name].run(star)
        )
    assert collect_sorted(reports["ungrouped"].run(star)) == [(0,)]
