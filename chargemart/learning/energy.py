"""Regression model that estimates a session's energy from its other readings."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from chargemart.functions.charging import has_plausible_energy, rescale_cost
from chargemart.functions.numbers import to_hundredths
from chargemart.functions.times import timestamp_ntz_literal
from chargemart.learning.features import (
    SEED,
    repartition_deterministically,
    hash_encode,
    assemble_tree_features,
)
from chargemart.model import ENVIRONMENT, STATION, TIME, VEHICLE
from chargemart.sources.scratch import materialize
from chargemart.star import Star


def estimate_energy(star: Star, train_cutoff: str) -> DataFrame:
    """Return ``predicted_kwh`` for facts with null energy ('missing') and held-out facts ('test').

    A decision tree is trained on facts with plausible energy that start before ``train_cutoff``.
    Later facts are held out to measure accuracy; their energy does not leak into any prediction.
    """
    energy = col("energy_consumed_kwh")
    features = _energy_features()
    role = (
        when(energy.isNull(), "missing")
        .when(col("start_time") >= timestamp_ntz_literal(train_cutoff), "test")
        .when(has_plausible_energy(), "training")
    )
    sessions = materialize(
        star.join(TIME, STATION, VEHICLE, ENVIRONMENT, how="left")
        .dropna(subset=["start_time"])
        .withColumns({"role": role, **features})
        .select("session_key", "role", energy, *features)
    ).select("session_key", "role", energy, assemble_tree_features(map(col, features)))

    # Integer labels sum exactly in any order, so ties between splits break deterministically.
    training = sessions.filter(col("role") == "training").withColumn(
        "label", to_hundredths(energy)
    )
    scored = sessions.filter(col("role") != "training")
    if row_count := training.count():
        tree = DecisionTreeRegressor(
            maxDepth=9, maxBins=64, minInstancesPerNode=5, seed=SEED
        )
        scored = tree.fit(
            repartition_deterministically(training, "session_key", row_count)
        ).transform(scored)
    else:
        scored = scored.withColumn("prediction", lit(0.0))
    predicted_kwh = (col("prediction") / 100).alias("predicted_kwh")
    return scored.select("session_key", "role", energy, predicted_kwh)


def _energy_features() -> dict[str, Column]:
    """Build the features. Charge gained is the main predictor; the rest help when it is null."""
    gained_pct = col("soc_end_pct") - col("soc_start_pct")
    return {
        "gained_kwh": gained_pct * col("battery_capacity_kwh") / 100,
        "gained_pct": gained_pct,
        "battery": col("battery_capacity_kwh"),
        "dollars": rescale_cost(col("charging_cost_usd")),
        "minutes": col("charging_duration_min"),
        "distance": col("distance_driven_km"),
        "temperature": col("temperature_c"),
        "charger": hash_encode(col("charger_type")),
    }
