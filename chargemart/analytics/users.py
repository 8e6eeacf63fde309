"""User spend and retention. Users are identified by ``user_id``, regardless of user type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from chargemart.functions.numbers import AMOUNT_TYPE, safe_divide
from chargemart.functions.times import month_index
from chargemart.model import TIME, USER
from chargemart.operators.cleaning import fill_with_zero
from chargemart.operators.numbering import running_total
from chargemart.reports.measures import SESSIONS
from chargemart.reports.report import Report
from chargemart.star import Star


def rank_users_by_spend(star: Star) -> DataFrame:
    """Rank all users by descending spend, with their cumulative share of revenue."""
    report = Report(["user_id"], [SESSIONS, "total_cost_usd"])
    user_totals = fill_with_zero(
        report.run(star).dropna(subset=["user_id"]), ["total_cost_usd"]
    )
    sort_keys = ["-total_cost_usd", "user_id"]
    ranked = running_total(
        user_totals, "total_cost_usd", sort_keys, "so_far", rank="spend_rank"
    )
    return ranked.select(
        *report.columns,
        "spend_rank",
        col("so_far").cast(AMOUNT_TYPE).alias("cumulative_cost_usd"),
        safe_divide(col("so_far"), col("grand_total")).alias("cumulative_share"),
    )


def compute_cohort_retention(star: Star) -> DataFrame:
    """Return active users and retention by cohort (month of first session) and month offset."""
    user_months = (
        star.join(TIME, USER)
        .select("user_id", trunc("date", "month").alias("active_month"))
        .dropna()
        .distinct()
    )
    first_month = F.min("active_month").over(Window.partitionBy("user_id"))
    month_offset = month_index(col("active_month")) - month_index(col("cohort_month"))
    # Every user is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        user_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", month_offset.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", safe_divide(col("active_users"), col("cohort_users")))
    )
