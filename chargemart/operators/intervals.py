"""Split intervals at fixed time period boundaries to avoid a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from chargemart.functions.times import floor_to_interval


def split_by_period(intervals: DataFrame, step_micros: int) -> DataFrame:
    """Explode each interval into one row per overlapping period of ``step_micros`` microseconds.

    ``begins`` and ``ends`` are in microseconds and define a non-empty, half-open interval. In the
    result they are clipped to the period that starts at ``period``.
    """
    start = col("begins")
    end = col("ends")
    period = col("period")
    periods = sequence(
        floor_to_interval(start, step_micros), end - 1, lit(step_micros).cast("long")
    )
    return intervals.withColumn("period", explode(periods)).withColumns(
        {"begins": greatest(start, period), "ends": least(end, period + step_micros)}
    )
