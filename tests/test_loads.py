"""Tests for full loads, using 24 reports with hand-computed expected results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from chargemart import Warehouse, read_star
from chargemart.audits.dry_runs import trace_row_outcomes
from chargemart.audits.integrity import require_single_grain, require_valid_keys
from chargemart.model import FACTS, PRIMARY_KEYS, SCHEMAS, STAGING, STAR_TABLES, VEHICLE
from chargemart.operators.constraints import IntegrityError
from chargemart.plans import chain, jobs, reload
from chargemart.plans.importing import REJECTED_FACTS, import_star
from chargemart.plans.reload import draft_dimensions, loaded_sessions, reload_star
from chargemart.plans.rules import ELT, ETL, SINGLE_GRAIN, guarded_measures
from tests.builders import (
    make_correction,
    csv_line,
    make_df,
    report,
    collect_sorted,
    write_csv,
    write_export,
)

NULL_READINGS = dict.fromkeys(
    [
        "charging_cost_usd",
        "energy_consumed_kwh",
        "distance_driven_km",
        "charging_duration_hr",
        "soc_start_pct",
        "soc_end_pct",
    ]
)
REPORTS = [
    report(1),
    report(2, energy_consumed_kwh=10),
    make_correction(3, of=2, energy_consumed_kwh=11),
    report(4),
    make_correction(5, of=4, energy_consumed_kwh=-1),
    report(6, user_id=None),
    make_correction(7, of=6, user_id=None),
    report(8, charging_cost_usd=1000),
    report(9, charging_cost_usd=2550),
    report(10, charging_cost_usd=250000),
    report(11, **NULL_READINGS),
    report(12, battery_capacity_kwh=None),
    report(13, vehicle_age_years=None),
    report(14, temperature_c=None),
    report(15, soc_end_pct=150, temperature_c=41),
    report(16, station_id="S2", charger_type="level 1"),
    report(17, station_id="S2", charger_type="DC fast"),
    report(18, charging_duration_hr=16.67),
    report(19, charging_duration_hr=16.68),
    report(20, energy_consumed_kwh=500.01),
    report(
        21,
        vehicle_model=" arrow e-line ",
        battery_capacity_kwh=39.99,
        station_id="S3",
        location_city="o'darrow",
        distance_driven_km=0,
    ),
    report(22, end_time=None),
    report(23),
    make_correction(24, of=23, user_id="U24", time_of_day="night"),
]
DUPLICATE_IDS = [16, 17, 23, 24]
IDS_IN_BOTH_LOADS = [1, 3, 8, 9, 10, 11, 18, 21, *DUPLICATE_IDS]
CLEANED_ONLY_IDS = [13, 14, 19, 20]


@pytest.fixture
def staging(spark):
    return make_df(spark, STAGING, REPORTS)


def facts_by_session(warehouse: Warehouse) -> tuple[Counter, dict]:
    facts = loaded_sessions(warehouse.star()).collect()
    return Counter(fact.session_id for fact in facts), {
        fact.session_id: fact for fact in facts
    }


def collect_star_tables(warehouse: Warehouse) -> dict[str, list]:
    return {name: collect_sorted(df) for name, df in warehouse.star().tables().items()}


def stop(*_, **__):
    raise ConnectionError("stopped")


def test_etl_reload_builds_expected_star(warehouse, staging):
    row_counts = reload_star(warehouse, staging, ETL, checks=[require_valid_keys])
    assert row_counts == dict(zip([STAGING, *STAR_TABLES], [19, 17, 3, 4, 17, 2, 20]))
    fact_counts, facts = facts_by_session(warehouse)
    assert fact_counts == Counter(IDS_IN_BOTH_LOADS + CLEANED_ONLY_IDS + DUPLICATE_IDS)
    assert [facts[n].charging_cost_usd for n in (8, 9, 10, 11)] == [1000, 25.5, 25, 0]
    assert [facts[n].charging_duration_min for n in (1, 11, 19)] == [90, 0, 1001]
    assert (facts[13].vehicle_age_years, facts[14].temperature_c) == (0, 21)
    assert (facts[21].vehicle_model, facts[21].location_city) == (
        "Arrow E-Line",
        "O'Darrow",
    )
    assert facts[1].time_of_day == "Evening"
    for name, key in PRIMARY_KEYS.items():
        assert collect_sorted(warehouse.read(name), key) == [
            (n + 1,) for n in range(row_counts[name])
        ]


def test_elt_reload_builds_expected_star(warehouse, staging):
    row_counts = reload_star(warehouse, staging, ELT, checks=[require_valid_keys])
    assert row_counts == dict(zip([STAGING, *STAR_TABLES], [17, 17, 4, 4, 17, 2, 16]))
    fact_counts, facts = facts_by_session(warehouse)
    assert fact_counts == Counter(IDS_IN_BOTH_LOADS + DUPLICATE_IDS)
    assert [facts[n].charging_cost_usd for n in (9, 10, 11)] == [2550, 250000, None]
    assert [facts[n].charging_efficiency for n in (1, 21)] == [Decimal("0.2"), None]
    assert {fact.time_of_day for fact in facts.values()} == {"Morning"}
    assert (Decimal("53.33"),) in collect_sorted(
        warehouse.read(VEHICLE.table), "battery_capacity_kwh"
    )


def test_failed_grain_check_preserves_existing_single_grain_star(
    spark, warehouse, staging
):
    reload_star(warehouse, staging, SINGLE_GRAIN, checks=[require_single_grain])
    with pytest.raises(IntegrityError, match="several facts"):
        reload_star(warehouse, staging, ETL, checks=[require_single_grain])
    fact_counts, facts = facts_by_session(Warehouse(spark, warehouse.location))
    assert fact_counts == Counter(IDS_IN_BOTH_LOADS + CLEANED_ONLY_IDS)
    assert [facts[n].charger_type for n in (16, 17)] == ["Level 1", "Dc Fast"]


def test_trace_returns_outcome_for_every_row(staging):
    expected = dict.fromkeys(
        IDS_IN_BOTH_LOADS + CLEANED_ONLY_IDS, "loaded"
    ) | dict.fromkeys(DUPLICATE_IDS, "repeated")
    expected |= dict.fromkeys([2, 4], "superseded") | dict.fromkeys(
        [5, 12, 15], "invalid"
    )
    expected |= dict.fromkeys([6, 7, 22], "incomplete")
    assert (
        dict(collect_sorted(trace_row_outcomes(staging), "session_id", "outcome"))
        == expected
    )


def test_no_facts_are_loaded_when_all_temperatures_are_null(spark, warehouse):
    staging_df = make_df(spark, STAGING, [report(1, temperature_c=None)])
    row_counts = reload_star(warehouse, staging_df)
    assert (
        row_counts["dim_user"],
        row_counts["dim_environment"],
        row_counts[FACTS],
    ) == (1, 0, 0)
    assert collect_sorted(trace_row_outcomes(staging_df)) == [(1, "incomplete", 0)]


def test_guarded_measures_replace_invalid_values_with_zero(spark):
    invalid_values = {
        "energy_consumed_kwh": -1,
        "distance_driven_km": None,
        "soc_end_pct": 101,
    }
    guarded_df = guarded_measures(
        make_df(spark, STAGING, [report(1, **invalid_values)])
    )
    assert collect_sorted(guarded_df, *invalid_values) == [(0, 0, 0)]


def test_interrupted_reload_is_unpublished_and_resumable(
    spark, warehouse, staging, monkeypatch
):
    reload_star(warehouse, staging.repartition(5))
    expected_tables = collect_star_tables(warehouse)
    warehouse.replace(FACTS, warehouse.read(FACTS).limit(1))
    tables_before = collect_star_tables(warehouse)

    draft_dimensions(warehouse, staging, ETL, run="tonight")
    reopened_warehouse = Warehouse(spark, warehouse.location)
    assert collect_star_tables(reopened_warehouse) == tables_before

    monkeypatch.setattr(reload, "standardized_reports", stop)
    monkeypatch.setattr(reload, "assign_keys", stop)
    reload_star(reopened_warehouse, staging, run="tonight")
    assert collect_star_tables(reopened_warehouse) == expected_tables
    assert set(reopened_warehouse.tables) == set(STAR_TABLES)


def test_pipeline_resumes_after_any_stage_and_detects_new_files(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "warehouse")
    for name in ("first.csv", "same_again.csv"):
        write_csv(input_dir / name, map(csv_line, REPORTS))

    def run_pipeline(*failing_stages: str) -> list[tuple]:
        with monkeypatch.context() as patch:
            for stage in failing_stages:
                patch.setattr(chain, stage, stop)
            return collect_sorted(
                jobs.csv_folder_to_summaries(spark, str(input_dir), target)
            )

    with pytest.raises(ConnectionError):
        run_pipeline("reload_star")
    with pytest.raises(ConnectionError):
        run_pipeline("load_folder", "rebuild_summaries")
    january_rows = [
        (2024, 1, "New Harbour", Decimal("991.01"), 1230.5, 19),
        (2024, 1, "O'Darrow", 30, 12, 1),
    ]
    assert run_pipeline("load_folder", "reload_star") == january_rows
    write_csv(input_dir / "third.csv", [csv_line(report(40))])
    assert run_pipeline() == [*january_rows, (2024, 2, "New Harbour", 30, 12, 1)]


def test_import_quarantines_orphan_facts_and_rejects_duplicate_keys(
    spark, warehouse, tmp_path
):
    facts = [
        {"session_key": 1, "user_key": 1},
        {"session_key": 2},
        {"session_key": 3, "user_key": 9, "time_key": 9},
    ]
    exported_star = read_star(
        spark, write_export(tmp_path, dim_user=[{"user_key": 1}], **{FACTS: facts})
    )
    assert (FACTS, 3, 2, 1) in collect_sorted(import_star(warehouse, exported_star))
    rejected_rows = collect_sorted(
        warehouse.read(REJECTED_FACTS), "session_key", "reason"
    )
    assert rejected_rows == [(3, "unknown user_key, unknown time_key")]
    assert all(warehouse.read(name).schema == SCHEMAS[name] for name in STAR_TABLES)
    imported_tables = collect_star_tables(warehouse)
    with pytest.raises(IntegrityError, match="primary key"):
        import_star(warehouse, exported_star)
    assert collect_star_tables(warehouse) == imported_tables


def test_column_retype_is_atomic_and_preserves_rows(spark, warehouse):
    rows = [(2, "a"), (50, "c"), (None, "b")]
    warehouse.replace("t", spark.createDataFrame(rows, "age int, x string"))
    with pytest.raises(PySparkException):
        jobs.column_retype(spark, warehouse.location, "t", "age", "decimal(3,2)")
    retyped_df = jobs.column_retype(
        spark, warehouse.location, "t", "age", "decimal(5,2)"
    )
    assert retyped_df.dtypes == [("age", "decimal(5,2)"), ("x", "string")]
    assert collect_sorted(retyped_df) == rows


def test_repairs_are_idempotent(spark, odd, tmp_path):
    target = str(tmp_path)
    first_run_rows = collect_sorted(
        jobs.fact_efficiency_and_outlier_repair(spark, odd, target)
    )
    assert (
        collect_sorted(jobs.fact_efficiency_and_outlier_repair(spark, target, target))
        == first_run_rows
    )
    assert jobs.time_of_day_recompute(spark, odd, target).filter("changed").count() > 0
    assert (
        jobs.time_of_day_recompute(spark, target, target).filter("changed").count() == 0
    )


def test_dimension_reload_fails_if_it_would_orphan_facts(spark, warehouse, odd):
    warehouse.replace(FACTS, read_star(spark, odd).facts)
    with pytest.raises(ValueError, match="orphan"):
        jobs.etl_dim_user(spark, odd, warehouse.location)
