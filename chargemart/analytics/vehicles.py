"""Energy consumption per kilometre by vehicle and temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop, when

from chargemart.functions.charging import MAX_ENERGY_KWH
from chargemart.functions.numbers import to_hundredths, safe_divide
from chargemart.model import ENVIRONMENT, VEHICLE
from chargemart.reports.measures import SESSIONS
from chargemart.reports.report import Report
from chargemart.star import Star


def compute_efficiency_by_temperature(star: Star) -> DataFrame:
    """Divide total energy by total distance per model, age in whole years and 5-degree band."""
    report = Report(
        ["vehicle_model", "age_years", "temp_band"],
        [SESSIONS, "total_energy_kwh", "total_distance_km"],
    )
    kwh_per_km = safe_divide(col("total_energy_kwh"), col("total_distance_km"))
    return report.run(_filter_efficiency_facts(star)).withColumn(
        "kwh_per_km", kwh_per_km
    )


def fit_temperature_effect(star: Star) -> DataFrame:
    """Fit a least-squares linear regression of kWh per km on temperature for each model."""
    # Integer inputs give identical doubles for equal ratios, so zero variance is detected reliably.
    kwh_per_km = to_hundredths(col("energy_consumed_kwh")) / to_hundredths(
        col("distance_driven_km")
    )
    observations = (
        _filter_efficiency_facts(star)
        .join(VEHICLE, ENVIRONMENT)
        .dropna(subset=["temperature_c"])
        .withColumns({"x": col("temperature_c").cast("double"), "y": kwh_per_km})
    )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    covariance = when(has_variance("y"), covar_pop("x", "y")).otherwise(0.0)
    slope = when(has_variance("x"), safe_divide(covariance, var_pop("x")))
    return observations.groupBy("vehicle_model").agg(
        count("*").alias(SESSIONS),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(has_variance("y"), safe_divide(slope * covariance, var_pop("y"))).alias(
            "r_squared"
        ),
    )


def _filter_efficiency_facts(star: Star) -> Star:
    """Keep facts with a positive distance and energy of at most ``MAX_ENERGY_KWH``."""
    is_valid = (col("energy_consumed_kwh") <= MAX_ENERGY_KWH) & (
        col("distance_driven_km") > 0
    )
    return star.where(is_valid)
