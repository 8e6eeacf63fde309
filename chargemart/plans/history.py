"""The user dimension with validity periods (a slowly changing dimension of type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
)

from chargemart.functions.logic import is_distinct_from, is_true
from chargemart.functions.text import title_case
from chargemart.operators.dedup import keep_last

_USER_DAY = ["user_id", "day"]


def user_type_versions(staging: DataFrame) -> DataFrame:
    """One row per unbroken run of one type in a user's sessions.

    A shared account can hold a large part of all sessions, so no window spans a user's rows.
    Runs are found within each day, and a window over the user's days stitches them together.
    """
    runs = _runs_within_days(staging)
    pieces = runs.join(_compute_daily_offsets(runs), _USER_DAY).select(
        "user_id",
        (col("versions_before") + col("run")).cast("int").alias("version"),
        "user_type",
        "valid_from",
        coalesce("next_run_from", "next_day_from").alias("valid_to"),
        "sessions_count",
    )
    return pieces.groupBy("user_id", "version", "user_type").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("sessions_count").alias("sessions_count"),
    )


def _runs_within_days(staging: DataFrame) -> DataFrame:
    day = col("start_time").cast("date")
    # The join would infer these filters for one side only, and the two could not share a shuffle.
    typed = staging.filter(
        day.isNotNull() & isnotnull("user_id") & isnotnull("user_type")
    )
    sessions = keep_last(typed, ["start_time", "user_id"], "session_id").withColumns(
        {"user_type": title_case("user_type"), "day": day}
    )
    in_day = Window.partitionBy(*_USER_DAY).orderBy("start_time")
    changes = is_distinct_from(col("user_type"), lag("user_type").over(in_day))
    next_run = lead("valid_from").over(Window.partitionBy(*_USER_DAY).orderBy("run"))
    return (
        sessions.withColumn("changes", changes)
        .withColumn("run", count_if("changes").over(in_day))
        .groupBy(*_USER_DAY, "run", "user_type")
        .agg(
            F.min("start_time").alias("valid_from"), count("*").alias("sessions_count")
        )
        .withColumn("next_run_from", next_run)
    )


def _compute_daily_offsets(runs: DataFrame) -> DataFrame:
    """Per user and day: the versions before its first run, and when the next day's runs start."""
    days = runs.groupBy(*_USER_DAY).agg(
        count("*").alias("runs"),
        F.min("valid_from").alias("day_from"),
        min_by("user_type", "run").alias("first_type"),
        max_by("user_type", "run").alias("last_type"),
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    continued = is_true(col("first_type") == lag("last_type").over(by_day)).cast("int")
    return days.withColumn("new_versions", col("runs") - continued).select(
        *_USER_DAY,
        (F.sum("new_versions").over(by_day) - col("runs")).alias("versions_before"),
        lead("day_from").over(by_day).alias("next_day_from"),
    )
