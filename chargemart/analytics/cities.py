"""How cities develop over time.

Every window here runs over totals per day or month, so its size is bounded by the calendar and
not by how busy a city is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, unix_date, year

from chargemart.functions.numbers import AMOUNT_TYPE, safe_divide
from chargemart.functions.times import month_index
from chargemart.operators.cleaning import fill_with_zero
from chargemart.reports.measures import SESSIONS
from chargemart.reports.report import Report
from chargemart.star import Star

_ENERGY_COLUMN = "total_energy_kwh"


def compute_monthly_growth(star: Star) -> DataFrame:
    """Each city's monthly energy beside the month before, the year before and the year to date."""
    months = Report(["location_city", "month_start"], [_ENERGY_COLUMN]).run(star)
    by_month = Window.partitionBy("location_city").orderBy(
        month_index(col("month_start"))
    )
    within_year = Window.partitionBy("location_city", year("month_start")).orderBy(
        "month_start"
    )

    def earlier(by: int) -> Column:
        return F.max(_ENERGY_COLUMN).over(by_month.rangeBetween(-by, -by))

    compared = months.dropna(subset=["month_start"]).withColumns(
        {
            "year_to_date_kwh": F.sum(_ENERGY_COLUMN)
            .over(within_year)
            .cast(AMOUNT_TYPE),
            "previous_month_kwh": earlier(1),
            "previous_year_kwh": earlier(12),
        }
    )
    return compared.withColumns(
        {
            f"{period}_ratio": safe_divide(
                col(_ENERGY_COLUMN), col(f"previous_{period}_kwh")
            )
            for period in ("month", "year")
        }
    )


def compute_daily_energy(star: Star) -> DataFrame:
    """Sessions and energy per known city and date; missing energy counts as 0."""
    days = Report(["location_city", "date"], [SESSIONS, _ENERGY_COLUMN]).run(star)
    return fill_with_zero(
        days.dropna(subset=["location_city", "date"]), [_ENERGY_COLUMN]
    )


def compute_rolling_energy(star: Star, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Daily energy with its totals over the last calendar days, the day itself included."""
    by_day = Window.partitionBy("location_city").orderBy(unix_date("date"))
    trailing = {
        f"energy_{days}d_kwh": F.sum(_ENERGY_COLUMN)
        .over(by_day.rangeBetween(1 - days, 0))
        .cast(AMOUNT_TYPE)
        for days in spans
    }
    return compute_daily_energy(star).withColumns(trailing)


def get_top_stations(star: Star, count: int) -> DataFrame:
    """The stations with the highest revenue in each city and month, and their share of it.

    The rank filter is applied before the shuffle too, so a city with very many stations sends
    only a few per task. For the same reason its total is an aggregate, not a second window.
    """
    city_month = ["year", "month", "location_city"]
    stations = (
        Report([*city_month, "station_id"], ["total_cost_usd"]).run(star).dropna()
    )
    by_revenue = Window.partitionBy(*city_month).orderBy(
        desc("total_cost_usd"), "station_id"
    )
    ranked = stations.withColumn("station_rank", row_number().over(by_revenue))
    cities = stations.groupBy(*city_month).agg(
        F.sum("total_cost_usd").alias("city_cost_usd")
    )
    share = safe_divide(col("total_cost_usd"), col("city_cost_usd")).alias(
        "revenue_share"
    )
    return (
        ranked.filter(col("station_rank") <= count)
        .join(cities, city_month)
        .select(*city_month, "station_rank", "station_id", "total_cost_usd", share)
    )
