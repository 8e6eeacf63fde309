"""Tests that evaluate the models on held-out rows and check for target leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, trim, when

from chargemart import Warehouse, read_staging, read_star
from chargemart.functions.sql import join_facts_to_dimensions
from chargemart.learning import jobs
from chargemart.learning.anomalies import score_sessions
from chargemart.learning.energy import estimate_energy
from chargemart.learning.forecast import forecast_energy
from chargemart.learning.segments import segment_users
from chargemart.learning.sql import (
    CHARGING_PROFILES,
    FORECAST_DAYS,
    SCORED_FACTS,
    SCORED_REPORTS,
)
from chargemart.learning.user_types import predict_user_types
from chargemart.model import FACTS, STAGING, TIME
from chargemart.plans.repairs import drop_outliers
from tests.builders import make_df, report, collect_sorted, write_export
from tests.comparison import assert_matches_sql, run_sql

ENERGY = "energy_consumed_kwh"


@pytest.fixture(params=["medium", "odd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_finite_non_negative(values: list) -> None:
    assert all(value is not None and 0 <= value < float("inf") for value in values)


def perturb_energy_from(star, cutoff_date: str):
    """Return the star with non-null energy set to 1 from the cutoff on, and facts repartitioned."""
    should_perturb = (col("start_time").cast("date") >= cutoff_date) & col(
        ENERGY
    ).isNotNull()
    perturbed_energy = when(should_perturb, lit(1).cast("decimal(8,2)")).otherwise(
        col(ENERGY)
    )
    facts_df = (
        star.join(TIME, how="left")
        .withColumn(ENERGY, perturbed_energy)
        .select(*star.facts.columns)
    )
    return star.with_table(FACTS, facts_df.repartition(3))


def test_segmentation_converges_to_compact_clusters(spark, source):
    users_df = jobs.user_segments(spark, source)
    assert_matches_sql(users_df.drop("segment"), source, CHARGING_PROFILES)
    rows = users_df.collect()
    if rows:
        features, segments = np.array([row[2:5] for row in rows]), np.array(
            [r.segment for r in rows]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), segments]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
        assert assigned_sq_distances.sum() <= 0.6 * (features**2).sum()


def test_segments_are_independent_of_partitioning(spark, medium, configure):
    star = read_star(spark, medium)
    expected = collect_sorted(segment_users(star))
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        collect_sorted(segment_users(star.with_table(FACTS, star.facts.repartition(5))))
        == expected
    )


def test_users_with_identical_profiles_share_one_segment(spark, tmp_path):
    readings = {ENERGY: 0.1, "soc_start_pct": 0.7, "soc_end_pct": 80}
    facts = [{"session_key": n, "user_key": min(n, 2), **readings} for n in range(5)]
    users = [{"user_key": key, "user_id": str(key)} for key in range(3)]
    source = write_export(tmp_path, dim_user=users, **{FACTS: facts})
    assert collect_sorted(jobs.user_segments(spark, source), "segment") == [(0,)] * 3


@pytest.mark.parametrize("count", [1, 2, 4])
def test_each_user_gets_own_segment_when_fewer_users_than_segments(
    spark, tmp_path, count
):
    soc_readings = {"soc_start_pct": 20, "soc_end_pct": 80}
    facts = [
        {"session_key": n, "user_key": n, ENERGY: 10 * n, **soc_readings}
        for n in range(count)
    ]
    users = [{"user_key": n, "user_id": str(n)} for n in range(count)]
    source = write_export(tmp_path, dim_user=users, **{FACTS: facts})
    assert collect_sorted(jobs.user_segments(spark, source), "segment") == [
        (n,) for n in range(count)
    ]


def test_energy_model_scores_all_missing_and_held_out_rows(spark, source):
    predictions_df = jobs.missing_energy_model(spark, source)
    assert_matches_sql(predictions_df.drop("predicted_kwh"), source, SCORED_FACTS)
    assert_finite_non_negative([row.predicted_kwh for row in predictions_df.collect()])


def test_energy_model_beats_mean_baseline_without_target_leakage(spark, medium):
    star = read_star(spark, medium)
    predictions_df = estimate_energy(star, "2024-10-01")
    train_mean = run_sql(
        medium,
        f"""SELECT avg({ENERGY}) FROM {join_facts_to_dimensions("time")}
        WHERE start_time < '2024-10-01' AND {ENERGY} BETWEEN 0 AND 500""",
    )[0][0].as_py()
    test_df = predictions_df.filter(col(ENERGY).between(0, 500))
    actual, predicted = np.array(
        collect_sorted(test_df, ENERGY, "predicted_kwh"), dtype=float
    ).T
    assert np.abs(actual - predicted).mean() <= 0.3 * np.abs(actual - train_mean).mean()

    perturbed_predictions_df = estimate_energy(
        perturb_energy_from(star, "2024-10-01"), "2024-10-01"
    )
    assert collect_sorted(perturbed_predictions_df.drop(ENERGY)) == collect_sorted(
        predictions_df.drop(ENERGY)
    )


def test_models_fall_back_to_defaults_without_training_data(spark, odd):
    energy_df = jobs.missing_energy_model(spark, odd, learn_before="1900-01-01")
    assert set(collect_sorted(energy_df, "predicted_kwh")) == {(0,)}
    user_types_df = jobs.user_type_model(spark, odd, learn_before="1900-01-01")
    assert set(collect_sorted(user_types_df, "predicted_label")) == {(None,)}


def test_user_type_model_predicts_known_labels_for_missing_and_held_out_rows(
    spark, source
):
    predictions_df = jobs.user_type_model(spark, source)
    assert_matches_sql(predictions_df.drop("predicted_label"), source, SCORED_REPORTS)
    train_labels = run_sql(
        source,
        "SELECT lower(trim(user_type, ' ')) FROM staging_sessions WHERE start_time < '2025-10-01'",
    )[0].to_pylist()
    assert {row.predicted_label for row in predictions_df.collect()} <= set(
        train_labels
    ) - {None, ""}


@pytest.mark.parametrize("size", ["small", "medium"])
def test_user_type_model_beats_majority_baseline_without_target_leakage(
    spark, request, size
):
    staging_df = read_staging(spark, request.getfixturevalue(size))
    predictions_df = predict_user_types(staging_df, "2025-10-01")
    test_rows = predictions_df.filter("role = 'test'").collect()
    num_correct = sum(row.label == row.predicted_label for row in test_rows)
    assert num_correct >= max(
        Counter(row.label for row in test_rows).values()
    ) + 0.15 * len(test_rows)

    is_held_out = (col("start_time").cast("date") >= "2025-10-01") & (
        trim("user_type") != ""
    )
    masked_df = staging_df.withColumn(
        "user_type", when(is_held_out, "?").otherwise(col("user_type"))
    )
    masked_predictions_df = predict_user_types(
        masked_df.drop("user_id").repartition(3), "2025-10-01"
    )
    assert collect_sorted(masked_predictions_df.drop("label")) == collect_sorted(
        predictions_df.drop("label")
    )


def test_user_type_model_trains_on_single_labeled_report(spark):
    staging_df = make_df(spark, STAGING, [report(1), report(2, user_type=" ")])
    assert collect_sorted(predict_user_types(staging_df, "2025-10-01")) == [
        (2, "missing", None, "commuter")
    ]


def test_forecast_covers_every_known_city_and_day(spark, source):
    forecast_df = jobs.city_energy_forecast(spark, source)
    assert_matches_sql(forecast_df.drop("forecast_kwh"), source, FORECAST_DAYS)
    assert_finite_non_negative([row.forecast_kwh for row in forecast_df.collect()])


@pytest.mark.parametrize("size", ["medium", "large"])
def test_forecast_beats_last_week_baseline_without_target_leakage(
    spark, request, tmp_path, size
):
    source = request.getfixturevalue(size)
    forecast_df = jobs.city_energy_forecast(spark, source, str(tmp_path))
    metrics = (
        Warehouse(spark, str(tmp_path)).read("city_energy_forecast_errors").first()
    )
    assert metrics.forecast_rmse_kwh < 0.9 * metrics.baseline_rmse_kwh

    def collect_forecasts(df) -> list[float]:
        return [
            row[-1]
            for row in collect_sorted(df, "location_city", "date", "forecast_kwh")
        ]

    perturbed_star = perturb_energy_from(read_star(spark, source), "2024-12-01")
    assert collect_forecasts(
        forecast_energy(perturbed_star, "2024-12-01", 28)
    ) == pytest.approx(collect_forecasts(forecast_df))


@pytest.mark.parametrize(("weeks", "growth"), [(3, 0), (12, 0.02)])
def test_forecast_extrapolates_noiseless_series_exactly(spark, tmp_path, weeks, growth):
    def compute_energy(day: date) -> float:
        return round(
            (10 + day.weekday()) * (1 + growth * ((day - date(2024, 12, 1)).days // 7)),
            2,
        )

    days = [
        date(2024, 12, 1) - timedelta(days=offset + 1) for offset in range(7 * weeks)
    ]
    source = write_export(
        tmp_path,
        dim_station=[{"station_key": 1, "location_city": "Avon"}],
        dim_time=[{"time_key": key, "date": day} for key, day in enumerate(days)],
        fact_charging_sessions=[
            {
                "session_key": key,
                "time_key": key,
                "station_key": 1,
                ENERGY: compute_energy(day),
            }
            for key, day in enumerate(days)
        ],
    )
    for row in jobs.city_energy_forecast(spark, source).collect():
        assert row.forecast_kwh == pytest.approx(compute_energy(row.date))


def test_anomaly_scores_cover_all_non_outlier_facts(spark, source):
    scores_df = jobs.session_anomaly_scores(spark, source)
    inliers_df = drop_outliers(read_star(spark, source).facts)
    assert collect_sorted(scores_df, "session_key") == collect_sorted(
        inliers_df, "session_key"
    )
    assert_finite_non_negative([row.anomaly_score for row in scores_df.collect()])


def test_injected_anomalies_are_flagged_and_baseline_flag_rate_is_low(spark, medium):
    star = read_star(spark, medium)
    baseline_df = score_sessions(star)
    assert baseline_df.filter("is_anomaly").count() < 0.15 * baseline_df.count()

    should_inject = (col("session_key") % 50 == 0) & col("charging_cost_usd").between(
        1, 100
    )
    cost = when(should_inject, col("charging_cost_usd") * 9).otherwise(
        col("charging_cost_usd")
    )
    rescored_df = score_sessions(
        star.with_table(FACTS, star.facts.withColumn("charging_cost_usd", cost))
    )
    normal_df = baseline_df.filter(
        "anomaly_score < 3 AND cost_per_energy_z IS NOT NULL"
    )
    injected_df = normal_df.join(star.facts.filter(should_inject), "session_key")
    injected_scores_df = rescored_df.join(injected_df, "session_key", "semi")
    assert set(collect_sorted(injected_scores_df, "is_anomaly", "main_reason")) == {
        (True, "cost_per_energy")
    }
