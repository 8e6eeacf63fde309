"""Energy outlier thresholds per vehicle model, computed by iterative three-sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt

from chargemart.functions.numbers import to_hundredths
from chargemart.model import VEHICLE
from chargemart.operators.relational import join_null_safe
from chargemart.sources.scratch import materialize, replace_materialized
from chargemart.star import Star

CLIP_STDDEVS = 3
MAX_ITERATIONS = 20

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def compute_energy_limits(star: Star, max_passes: int = MAX_ITERATIONS) -> DataFrame:
    """Return each model's energy mean, standard deviation and upper limit after sigma clipping.

    The fact table is scanned once to build a histogram by model and energy value. Each iteration
    runs on that histogram and processes all models together.
    """
    histogram = materialize(
        star.join(VEHICLE)
        .dropna(subset=["energy_consumed_kwh"])
        .groupBy("vehicle_model", "energy_consumed_kwh")
        .count()
        .select(
            "vehicle_model",
            to_hundredths(col("energy_consumed_kwh")).alias("value"),
            "count",
        )
    )
    stats = materialize(_compute_histogram_stats(histogram, lit(0), F.sum("count")))
    for pass_number in range(1, max_passes + 1):
        inliers = join_null_safe(histogram, stats, ["vehicle_model"]).filter(
            _is_inlier()
        )
        removed_any = (F.sum("count") < F.max("n")).cast("int")
        stats = replace_materialized(
            stats,
            _compute_histogram_stats(
                inliers, F.max("passes") + removed_any, F.max("initial")
            ),
        )
        if stats.filter(col("passes") == pass_number).isEmpty():
            break
    mean = col("total").cast("double") / col("n") / 100
    stddev = sqrt("scaled_variance") / col("n") / 100
    return stats.select(
        "vehicle_model",
        col("passes").alias("rounds"),
        col("n").alias("kept_count"),
        (col("initial") - col("n")).alias("removed_count"),
        mean.alias("mean_kwh"),
        stddev.alias("stddev_kwh"),
        (mean + CLIP_STDDEVS * stddev).alias("upper_limit_kwh"),
    )


def _compute_histogram_stats(
    histogram: DataFrame, passes: Column, initial_count: Column
) -> DataFrame:
    """Return each model's min, max, count, sum and scaled variance (the integer n**2 * variance).

    Sums use exact decimals and are centred before casting to double. This prevents rounding from
    clipping a value exactly on the threshold, as when nine of ten values are equal.
    """
    value = col("value").cast(_EXACT_DECIMAL_TYPE)
    stats = histogram.groupBy("vehicle_model").agg(
        passes.alias("passes"),
        initial_count.alias("initial"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.sum("count").alias("n"),
        F.sum(value * col("count")).alias("total"),
        F.sum(value * value * col("count")).alias("squares"),
    )
    n = col("n")
    total = col("total")
    centre = expr("total div n").cast(_EXACT_DECIMAL_TYPE)
    centred_sum = (total - n * centre).cast("double")
    centred_sum_squares = (col("squares") - centre * (2 * total - n * centre)).cast(
        "double"
    )
    return stats.withColumn(
        "scaled_variance", n * centred_sum_squares - centred_sum * centred_sum
    )


def _is_inlier() -> Column:
    """Check that a value is within the sigma threshold and was not clipped in an earlier pass."""
    scaled_distance = (
        col("value").cast(_EXACT_DECIMAL_TYPE) * col("n") - col("total")
    ).cast("double")
    within_limit = scaled_distance * scaled_distance <= CLIP_STDDEVS**2 * col(
        "scaled_variance"
    )
    return col("value").between(col("lowest"), col("highest")) & within_limit
