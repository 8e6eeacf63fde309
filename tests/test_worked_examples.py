"""Small test cases with hand-computed expected results, independent of the reference SQL."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from chargemart.analytics import jobs as analytics
from chargemart.audits.raw_data import find_redelivered_files
from chargemart.learning.user_types import predict_user_types
from chargemart.model import CSV_LINES, FACTS, STAGING
from chargemart.plans.history import user_type_versions
from tests.builders import make_df, report, collect_sorted, write_export


def make_timestamp(
    day: int, hour: int = 0, minute: int = 0, month: int = 3
) -> datetime:
    return datetime(2024, month, day, hour, minute)


def write_sessions_export(output_dir, *sessions: tuple) -> str:
    """Write a single-station star schema export from (user, start, end, energy) tuples."""
    numbered_sessions = list(enumerate(sessions, 1))
    facts = [
        {
            "session_key": n,
            "user_key": n,
            "time_key": n,
            "station_key": 1,
            "energy_consumed_kwh": kwh,
        }
        for n, (*_, kwh) in numbered_sessions
    ]
    return write_export(
        output_dir,
        dim_station=[{"station_key": 1, "station_id": "S", "location_city": "C"}],
        dim_user=[
            {"user_key": n, "user_id": user} for n, (user, *_) in numbered_sessions
        ],
        dim_time=[
            {"time_key": n, "start_time": start, "end_time": end, "date": start.date()}
            for n, (_, start, end, _) in numbered_sessions
        ],
        **{FACTS: facts},
    )


def test_occupancy_deduplicates_and_treats_adjacent_sessions_as_non_overlapping(
    spark, tmp_path
):
    overnight = ("A", make_timestamp(1, 23), make_timestamp(2, 1), 10)
    others = [
        ("B", make_timestamp(2, 0, 30), make_timestamp(2, 2), 10),
        ("C", make_timestamp(2, 1), make_timestamp(2, 1, 10), 10),
    ]
    others += [
        ("D", make_timestamp(2, 5), make_timestamp(2, 5, 1), 10),
        ("too long", make_timestamp(1), make_timestamp(3), 10),
    ]
    source = write_sessions_export(tmp_path, overnight, overnight, *others)
    assert collect_sorted(analytics.station_occupancy(spark, source)) == [
        ("S", 4, 2, make_timestamp(2, 0, 30), 10860)
    ]


def test_energy_is_prorated_by_wall_clock_hour_across_dst_change(spark, tmp_path):
    sessions = [
        ("A", make_timestamp(10, 1, 30), make_timestamp(10, 3, 30), 40),
        ("B", make_timestamp(10, 3), make_timestamp(10, 4), 5),
    ]
    source = write_sessions_export(
        tmp_path,
        *sessions,
        ("spike", make_timestamp(10, 3), make_timestamp(10, 4), 501),
    )
    assert collect_sorted(analytics.hourly_city_load(spark, source)) == [
        ("C", make_timestamp(10, 1), 1, pytest.approx(10)),
        ("C", make_timestamp(10, 2), 1, pytest.approx(20)),
        ("C", make_timestamp(10, 3), 2, pytest.approx(15)),
    ]


def test_cohort_retention_continues_after_inactive_month(spark, tmp_path):
    visits = [("A", 1), ("A", 1), ("A", 3), ("B", 1), ("C", 3)]
    source = write_sessions_export(
        tmp_path,
        *((user, make_timestamp(5, month=month), None, 1) for user, month in visits),
    )
    assert collect_sorted(analytics.user_cohort_retention(spark, source)) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 2, 1, 2, 0.5),
        (date(2024, 3, 1), 0, 1, 1, 1.0),
    ]


def test_reverting_to_previous_user_type_creates_new_version(spark):
    daily_user_types = [
        (1, "fleet"),
        (2, " FLEET"),
        (3, "taxi"),
        (3, "commuter"),
        (4, None),
        (5, "fleet"),
    ]
    reports = [
        report(n, user_id="U", start_time=make_timestamp(day), user_type=user_type)
        for n, (day, user_type) in enumerate(daily_user_types)
    ]
    assert collect_sorted(user_type_versions(make_df(spark, STAGING, reports))) == [
        ("U", 1, "Fleet", make_timestamp(1), make_timestamp(3), 2),
        ("U", 2, "Commuter", make_timestamp(3), make_timestamp(5), 1),
        ("U", 3, "Fleet", make_timestamp(5), None, 1),
    ]


def test_redelivery_requires_identical_data_lines_in_same_order(spark):
    files = {
        "a": "hxy",
        "b": "Hxy",
        "c": "hyx",
        "d": "hx",
        "e": "h",
        "f": "h",
        "g": "hxy",
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, contents in files.items()
        for line_no, text in enumerate(contents, 1)
    ]
    redelivered_df = find_redelivered_files(make_df(spark, CSV_LINES, lines))
    assert collect_sorted(redelivered_df) == [("b", "a", 2), ("g", "a", 2)]


@pytest.mark.parametrize("max_training_rows", [900, 10**6])
def test_thirty_separable_user_types_are_all_predicted(spark, max_training_rows):
    reports = [
        report(
            n,
            start_time=make_timestamp(1 + (n < 60)),
            user_type=f"t{n % 30}",
            charging_rate_kw=n % 30,
        )
        for n in range(1800)
    ]
    predictions_df = predict_user_types(
        make_df(spark, STAGING, reports), "2024-03-02", max_training_rows
    )
    label_pairs = collect_sorted(predictions_df, "label", "predicted_label")
    assert set(label_pairs) == {(f"t{n}", f"t{n}") for n in range(30)}
