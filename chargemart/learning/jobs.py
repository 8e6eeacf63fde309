"""Machine learning jobs that run on the tables at ``source``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chargemart.learning.anomalies import ANOMALY_THRESHOLD, score_sessions
from chargemart.learning.energy import estimate_energy
from chargemart.learning.forecast import forecast_energy, evaluate_forecasts
from chargemart.learning.segments import segment_users
from chargemart.learning.user_types import MAX_TRAINING_ROWS, predict_user_types
from chargemart.sources.scratch import materialize_with_cleanup
from chargemart.sources.tables import open_target, read_staging, read_star

log = logging.getLogger(__name__)


def user_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster users by charging behavior, for comparison with their declared user types."""
    return segment_users(read_star(spark, source), segments)


def missing_energy_model(
    spark: SparkSession, source: str, learn_before: str = "2024-10-01"
) -> DataFrame:
    """Estimate missing energy readings, and score held-out facts for evaluation."""
    return materialize_with_cleanup(
        spark, lambda: estimate_energy(read_star(spark, source), learn_before)
    )


def user_type_model(
    spark: SparkSession,
    source: str,
    learn_before: str = "2025-10-01",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict missing user types, and score held-out reports for evaluation."""
    return predict_user_types(
        read_staging(spark, source), learn_before, max_training_rows
    )


def city_energy_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: str = "2024-12-01",
    days: int = 28,
) -> DataFrame:
    """Write a daily energy forecast per city, with errors for it and a seasonal naive baseline."""
    warehouse = open_target(spark, target)
    with warehouse.transaction():
        forecasts = forecast_energy(read_star(spark, source), first_day, days)
        stored = warehouse.replace("city_energy_forecast", forecasts)
        metrics = warehouse.replace(
            "city_energy_forecast_errors", evaluate_forecasts(stored)
        )
    log.info("errors of the forecast and the baseline: %s", metrics.first().asDict())
    return stored


def session_anomaly_scores(
    spark: SparkSession, source: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each fact for inconsistency between its energy, cost, duration and charge gained."""
    return materialize_with_cleanup(
        spark, lambda: score_sessions(read_star(spark, source), threshold)
    )
