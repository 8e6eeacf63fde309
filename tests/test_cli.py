"""Test the CLI, including jobs that read the output of upstream jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from chargemart.cli import JOBS, main
from chargemart.reports.report import Report
from chargemart.sources.tables import read_star
from tests.builders import csv_line, report, collect_sorted, write_csv


def test_every_job_has_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "source" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_loads_csv_into_star_schema_and_runs_dashboard_query(spark, tmp_path):
    input_dir, warehouse, output_dir = (
        str(tmp_path / name) for name in ("inbox", "warehouse", "answer")
    )
    reports = [report(1, temperature_c=-3), report(2, temperature_c=4), report(3)]
    write_csv(tmp_path / "inbox" / "a.csv", map(csv_line, reports))
    main(
        [
            "csv_folder_load",
            input_dir,
            "--target",
            warehouse,
            "--strict",
            "true",
            "--show",
            "0",
        ]
    )
    main(["single_grain_fact_load", warehouse, "--target", warehouse])
    options = {
        "--by": '["location_city", "temp_band"]',
        "--measures": '["total_energy_kwh"]',
        "--where": '{"temperature_c": {"at_least": -5, "below": 10}, "user_type": "Commuter"}',
        "--output": output_dir,
    }
    main(
        [
            "dashboard_slice",
            warehouse,
            *(arg for option in options.items() for arg in option),
        ]
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [
        ("New Harbour", -5, 30),
        ("New Harbour", 0, 30),
    ]


@pytest.mark.parametrize(
    "question",
    [Report(["colour"], ["sessions_count"]), Report(["year"], ["total_smiles"])],
)
def test_error_message_names_unknown_attribute_or_measure(spark, small, question):
    with pytest.raises(ValueError, match="colour|total_smiles"):
        question.run(read_star(spark, small))
