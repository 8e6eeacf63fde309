"""Predict the user type for charging reports where it is missing."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    hour,
    lit,
    nullif,
    pmod,
    weekday,
    when,
    xxhash64,
)

from chargemart.functions.charging import rescale_cost
from chargemart.functions.numbers import safe_divide
from chargemart.functions.text import fold_case
from chargemart.functions.times import timestamp_ntz_literal
from chargemart.learning.features import (
    SEED,
    repartition_deterministically,
    hash_encode,
    assemble_tree_features,
)
from chargemart.sources.scratch import materialize, scratch_scope

MAX_TRAINING_ROWS = 50_000

_READING_COLUMNS = (
    "battery_capacity_kwh",
    "energy_consumed_kwh",
    "charging_duration_hr",
    "charging_rate_kw",
    "soc_start_pct",
    "soc_end_pct",
    "distance_driven_km",
)


def predict_user_types(
    staging: DataFrame, learn_before: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return ``predicted_label`` for unlabelled ('missing') and held-out ('test') reports.

    Trains a random forest on labelled reports that start before ``learn_before``, sampled down to
    at most ``max_training_rows``. Later labelled reports form the test set. Every label in the
    training sample becomes a class, and the hyperparameters do not depend on the data size.
    Features describe charging behaviour only, never user identity.
    """
    label = col("label")
    is_before_cutoff = col("start_time") < timestamp_ntz_literal(learn_before)
    role = (
        when(label.isNull(), "missing")
        .when(is_before_cutoff, "training")
        .when(~is_before_cutoff, "test")
    )
    reports = staging.withColumn(
        "label", nullif(fold_case("user_type"), lit(""))
    ).select(
        "session_id",
        role.alias("role"),
        label,
        assemble_tree_features(_behaviour_features()),
    )
    training_candidates = reports.filter(col("role") == "training")
    to_score = reports.filter(col("role") != "training")

    with scratch_scope(staging.sparkSession):
        training, sample_size = _sample_by_hash(training_candidates, max_training_rows)
        labels = sorted(
            row["label"] for row in training.select(label).distinct().collect()
        )
        if not labels:
            null_prediction = lit(None).cast("string").alias("predicted_label")
            return to_score.select("session_id", "role", label, null_prediction)
        class_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}
        }
        class_index = (array_position(lit(labels), label) - 1).alias(
            "class", metadata=class_metadata
        )
        training = training.select("session_id", "features", class_index)
        model = _build_random_forest().fit(
            repartition_deterministically(training, "session_id", sample_size)
        )
    predicted_label = get(lit(labels), col("prediction").cast("int"))
    return model.transform(to_score).select(
        "session_id", "role", label, predicted_label.alias("predicted_label")
    )


def _sample_by_hash(df: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return up to ``limit`` rows with the lowest ``session_id`` hashes, and the sample size.

    A loose prefilter on the hash keeps most other rows out of the sort.
    """
    n_rows = df.count()
    hash_fraction = pmod(xxhash64("session_id"), lit(2**52)) / 2**52
    candidates = df.filter(hash_fraction * n_rows < 2 * limit + 100)
    return materialize(
        candidates.orderBy(hash_fraction, "session_id").limit(limit)
    ), min(n_rows, limit)


def _build_random_forest() -> RandomForestClassifier:
    """Build the user type classifier.

    Entropy favours splits that halve the classes, so shallow trees can separate many of them.
    Every split considers all features, because a tree stops growing at any node whose feature
    subset has no informative feature.
    """
    return RandomForestClassifier(
        labelCol="class",
        numTrees=8,
        maxDepth=9,
        maxBins=128,
        impurity="entropy",
        minInstancesPerNode=3,
        featureSubsetStrategy="all",
        seed=SEED,
    )


def _behaviour_features() -> list[Column]:
    price_per_kwh = safe_divide(
        rescale_cost(col("charging_cost_usd")), col("energy_consumed_kwh")
    )
    return [
        *map(col, _READING_COLUMNS),
        price_per_kwh,
        hour("start_time"),
        weekday("start_time"),
        hash_encode(fold_case("charger_type")),
    ]
