"""Test approximate and iterative analytics against exact, brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from chargemart import Star
from chargemart.analytics import estimates, jobs
from chargemart.analytics.outlier_limits import compute_energy_limits
from chargemart.analytics.spellings import group_similar_spellings
from chargemart.functions.sql import join_facts_to_dimensions
from chargemart.model import FACTS
from tests.builders import make_df, collect_sorted, write_export
from tests.comparison import run_sql


@pytest.fixture(params=["medium", "odd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_rows(source: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(source, query).to_pylist()]


def test_active_user_counts_are_exact_within_sketch_capacity(spark, source):
    from_clause = f"""{join_facts_to_dimensions("user", "time", "station")}
        WHERE (user_id || year || month || location_city) IS NOT NULL"""
    expected = fetch_rows(
        source,
        f"""SELECT ['city_month', 'month', 'city_year', 'all'][
                least(grouping(year, month, location_city) + 1, 4)],
            year, month, location_city, count(*), count(DISTINCT user_id)
        FROM {from_clause}
        GROUP BY GROUPING SETS (
            (year, month, location_city), (year, location_city), (year, month), ())
        HAVING count(*) > 0""",
    )
    assert Counter(collect_sorted(jobs.approx_active_users(spark, source))) == Counter(
        expected
    )


def test_high_cardinality_user_estimates_are_accurate_and_ignore_duplicates(spark):
    users = spark.range(200_000).selectExpr("id AS user_key", "string(id) AS user_id")
    facts = users.selectExpr(
        "user_key", "user_key % 2 AS time_key", "0L AS station_key"
    )
    star = Star.of(
        dim_user=users,
        dim_time=spark.range(2).selectExpr(
            "id AS time_key", "2024 AS year", "int(id) AS month"
        ),
        dim_station=spark.range(1).selectExpr(
            "id AS station_key", "'Avon' AS location_city"
        ),
    )
    baseline = estimates.estimate_active_users(star.with_table(FACTS, facts))
    with_duplicates = estimates.estimate_active_users(
        star.with_table(FACTS, facts.union(facts).repartition(3))
    )
    for row in baseline.collect():
        assert row.users_estimate == pytest.approx(row.sessions_count, rel=0.05)
    assert collect_sorted(baseline.drop("sessions_count")) == collect_sorted(
        with_duplicates.drop("sessions_count")
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    values_by_group = {
        (charger, measure): values
        for measure in estimates.PERCENTILE_MEASURES
        for charger, values in fetch_rows(
            source,
            f"""SELECT charger_type, list({measure}) FROM {join_facts_to_dimensions("station")}
            WHERE {measure} IS NOT NULL GROUP BY 1""",
        )
    }
    rows = jobs.approx_session_percentiles(spark, source).collect()
    expected_keys = [
        (*key, percentile) for key in values_by_group for percentile in (50, 90, 99)
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected_keys)
    for charger, measure, percentile, count, estimate in rows:
        group = values_by_group[charger, measure]
        assert count == len(group) and estimate in group
        assert (
            sum(value < estimate for value in group)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in group)
            >= (percentile / 100 - 0.005) * count - 1
        )


def assert_heavy_hitters(staging) -> None:
    rows = staging.select(*estimates.ID_COLUMNS).collect()
    counts = Counter(
        item for row in rows for item in row.asDict().items() if None not in item
    )
    actual = estimates.find_frequent_ids(staging).collect()
    assert {row[:2] for row in actual} >= {
        k for k, n in counts.items() if n >= 0.005 * len(rows)
    }
    for row in actual:
        assert counts[row[:2]] >= 0.004 * len(rows) and row.total_rows == len(rows)
        assert abs(row.rows_estimate - counts[row[:2]]) <= 0.001 * len(rows)


def test_finds_heavy_hitters(spark, source):
    assert_heavy_hitters(spark.read.parquet(f"{source}/staging_sessions.parquet"))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    """Use 100 users exactly at the frequency threshold and 100 stations just below its tolerance."""
    staging = spark.range(200_000).selectExpr(
        "string(if(id % 2 = 0, id % 200, id)) AS user_id",
        "string(if(id < 79900, id % 100, id)) AS station_id",
    )
    assert_heavy_hitters(staging)


def reference_sigma_clip(values: list, max_passes: int = 20) -> tuple:
    sample, passes = [Fraction(str(value)) for value in values], 0
    while True:
        mean = sum(sample) / len(sample)
        variance = sum((value - mean) ** 2 for value in sample) / len(sample)
        inliers = [value for value in sample if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(sample) or passes == max_passes:
            stddev = math.sqrt(variance)
            stats = float(mean), stddev, mean + 3 * stddev
            return (
                passes,
                len(sample),
                len(values) - len(sample),
                *map(pytest.approx, stats),
            )
        sample, passes = inliers, passes + 1


def test_outlier_limits_match_reference(spark, source):
    energies = fetch_rows(
        source,
        f"""SELECT vehicle_model, list(energy_consumed_kwh) FROM {join_facts_to_dimensions("vehicle")}
        WHERE energy_consumed_kwh IS NOT NULL GROUP BY 1""",
    )
    limits = jobs.adaptive_outlier_limits(spark, source).collect()
    assert {row[0]: row[1:] for row in limits} == {
        m: reference_sigma_clip(values) for m, values in energies
    }


def test_outlier_limits_at_three_sigma_boundary_and_max_passes(spark):
    energies = {
        "exactly three deviations": [999_000.07] * 9 + [999_000.1],
        "just beyond": [0.1] * 10 + [0.3],
        "constant": [0.1] * 3,
        "keeps shrinking": [0] * 20 + [10, 100, 1000, 10_000],
    }
    vehicles = [
        {"vehicle_key": key, "vehicle_model": model}
        for key, model in enumerate(energies)
    ]
    facts = [
        {"vehicle_key": key, "energy_consumed_kwh": value}
        for key, values in enumerate(energies.values())
        for value in values
    ]
    tables = {"dim_vehicle": vehicles, FACTS: facts}
    star = Star.of(
        **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )
    limits = {
        row[0]: row[1:] for row in compute_energy_limits(star, max_passes=3).collect()
    }
    assert limits == {
        model: reference_sigma_clip(values, max_passes=3)
        for model, values in energies.items()
    }
    assert [limits[model][2] for model in energies] == [0, 1, 0, 3]


def test_spelling_groups_match_brute_force(spark):
    # Generate names from a small alphabet so that many pairs have edit distance 1.
    rng = random.Random(2)
    names = ["".join(rng.choices("ab😀é\t", k=rng.randint(1, 6))) for _ in range(250)]
    counts = Counter(names)

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    groups = {name: {name} for name in counts}
    for a, b in combinations(sorted(counts, key=len), 2):
        if is_one_edit_apart(a, b):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (
            name,
            count,
            min(groups[name], key=lambda n: (-counts[n], n.encode())),
            len(groups[name]),
        )
        for name, count in counts.items()
    ]
    raw_names = [f" {name.upper()}" for name in names] + [None, "", "  "]
    actual = group_similar_spellings(
        spark.createDataFrame(zip(raw_names), "city string"), "city"
    )
    assert collect_sorted(actual) == sorted(expected)


def test_regression_requires_two_temperatures_and_fit_score_requires_variance(
    spark, tmp_path
):
    points = {
        1: [(1, 1, 10), (1, 2, 10)],
        2: [(1, 0.1, 0.3), (2, 1, 3), (3, 0.7, 2.1)],
        3: [(1, 3, 1), (2, 5, 1), (3, 7, 1)],
    }
    columns = [
        "vehicle_key",
        "environment_key",
        "energy_consumed_kwh",
        "distance_driven_km",
    ]
    source = write_export(
        tmp_path,
        dim_vehicle=[{"vehicle_key": key, "vehicle_model": str(key)} for key in points],
        dim_environment=[
            {"environment_key": key, "temperature_c": key} for key in (1, 2, 3)
        ],
        **{
            FACTS: [
                dict(zip(columns, (key, *p))) for key in points for p in points[key]
            ]
        },
    )
    assert collect_sorted(jobs.temperature_effect_fit(spark, source)) == [
        ("1", 2, None, None, None),
        ("2", 3, 0, pytest.approx(1 / 3), None),
        ("3", 3, pytest.approx(2), pytest.approx(1), pytest.approx(1)),
    ]
