"""User segmentation by charging behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct, when

from chargemart.functions.charging import SOC_COLUMNS, has_plausible_energy
from chargemart.functions.logic import all_of
from chargemart.learning.features import SEED, repartition_deterministically
from chargemart.reports.measures import SESSIONS
from chargemart.reports.report import Report
from chargemart.sources.scratch import materialize
from chargemart.star import Star

# Maps each feature to its report measure. Features use the measure's unrounded value.
_PROFILE_FEATURES = {
    "mean_energy_kwh": "avg_energy_kwh",
    "mean_soc_start": "avg_soc_start_pct",
    "mean_soc_end": "avg_soc_end_pct",
}


def build_charging_profiles(star: Star) -> DataFrame:
    """Compute each user's mean energy and start and end SOC over their plausible sessions."""
    has_valid_soc = all_of(col(name).between(0, 100) for name in SOC_COLUMNS)
    star = star.where(has_valid_soc & has_plausible_energy())
    sums = Report(["user_id"], [SESSIONS, *_PROFILE_FEATURES.values()]).parts(star)
    means = [
        (col(f"{measure}_sum") / col(SESSIONS)).cast("double").alias(feature)
        for feature, measure in _PROFILE_FEATURES.items()
    ]
    return sums.dropna(subset=["user_id"]).select("user_id", SESSIONS, *means)


def segment_users(star: Star, num_segments: int = 5) -> DataFrame:
    """Return user profiles with a ``segment`` assigned by k-means on standardized features."""
    profiles = materialize(build_charging_profiles(star))
    stat_exprs = [
        struct(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in _PROFILE_FEATURES
    ]
    user_count, *feature_stats = profiles.agg(count("*"), *stat_exprs).first()
    if user_count == 0:
        return profiles.withColumn("segment", lit(0))

    def standardize(feature: str, mean: float, stddev: float | None) -> Column:
        # Round off floating-point noise, which depends on the summation order of the mean.
        return F.round((col(feature) - mean) / stddev, 6) if stddev else lit(0.0)

    scaled = array(
        *(
            standardize(feature, *stats)
            for feature, stats in zip(_PROFILE_FEATURES, feature_stats)
        )
    )
    user_features = profiles.withColumn("features", array_to_vector(scaled))
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        solver="row",
        maxIter=60,
        tol=5e-3,
        seed=SEED,
        predictionCol="segment",
    )
    model = kmeans.fit(
        repartition_deterministically(user_features, "user_id", user_count)
    )
    return model.transform(user_features).drop("features")
