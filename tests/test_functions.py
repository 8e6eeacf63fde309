"""Boundary-value tests for column expressions."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.types import IntegerType

from chargemart.functions import charging, times
from chargemart.functions.logic import is_distinct_from
from chargemart.functions.numbers import assignment_cast, exact_mean
from chargemart.functions.text import title_case


def evaluate(spark, expression, values, data_type="decimal(8,2)") -> list:
    """Cast the string values to `data_type`, apply the expression and collect the results."""
    literals = array(*(lit(value).cast("string") for value in values))
    input_df = spark.range(1).select(explode(literals).alias("text"))
    return [
        row[0]
        for row in input_df.select(expression(col("text").cast(data_type))).collect()
    ]


def to_decimals(*values: str | None) -> list[Decimal | None]:
    return [value and Decimal(value) for value in values]


def test_title_case_treats_non_alphanumerics_as_word_boundaries(spark):
    cases = {
        "  arrow e-LINE ": "Arrow E-Line",
        "o'darrow": "O'Darrow",
        "ultra-rapid 350kW": "Ultra-Rapid 350kw",
        "cargo 3.5T": "Cargo 3.5t",
        "weekend_rider": "Weekend_Rider",
        "\tfleet\xa0": "\tFleet\xa0",
        "ÉTÉ  новоГОР": "Été  Новогор",
        "McCoy": "Mccoy",
        "ⓐb": "ⓐB",
        "   ": "",
        None: None,
    }
    assert evaluate(spark, title_case, cases, "string") == list(cases.values())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text("aBzZ09 -'_.[~\t\n\xa0éÖжЖ😀", max_size=8), min_size=40, max_size=80
    )
)
def test_title_case_matches_python_reference(spark, texts):
    def is_alphanumeric(character: str) -> bool:
        return unicodedata.category(character)[0] in "LN"

    def reference_title_case(text: str) -> str:
        runs = ("".join(run) for _, run in groupby(text.strip(" "), is_alphanumeric))
        return "".join(run[0].upper() + run[1:].lower() for run in runs)

    expected = list(map(reference_title_case, texts))
    assert evaluate(spark, title_case, [*texts, *expected], "string") == expected * 2


def test_exact_mean_avoids_double_rounding(spark):
    df = spark.range(10_001).select(when(col("id") == 0, 50).otherwise(0).alias("x"))
    assert df.agg(exact_mean(col("x").cast("decimal(8,2)"))).first()[0] == 0
    assert df.limit(0).agg(exact_mean("x")).first()[0] is None


def test_only_costs_above_threshold_are_converted_from_cents(spark):
    costs = ["1000", "1000.50", "100000.49", "-5000", None]
    expected = to_decimals("1000", "10.01", "1000", "-5000", None)
    assert evaluate(spark, charging.rescale_cost, costs) == expected


def test_minutes_and_integer_conversions_round_half_away_from_zero(spark):
    hours = ["16.67", "16.68", "-0.01", None]
    assert evaluate(spark, charging.hours_to_minutes, hours) == [1000, 1001, -1, None]
    assert evaluate(
        spark, lambda x: assignment_cast(x, IntegerType()), ["2.5", "-2.5"]
    ) == [3, -3]


@pytest.mark.parametrize(
    ("energy", "distance", "expected"),
    [
        ("30", "150", "0.2"),
        ("1", "0", None),
        ("1", "-1", None),
        ("49.99", "999800.01", "0"),
    ],
)
def test_efficiency_requires_positive_distance_and_avoids_double_rounding(
    spark, energy, distance, expected
):
    def compute_efficiency(distance_km):
        return charging.charging_efficiency(
            lit(energy).cast("decimal(8,2)"), distance_km
        )

    assert evaluate(spark, compute_efficiency, [distance]) == to_decimals(expected)


def test_battery_buckets(spark):
    capacities = ["-5", "39.99", "40", "59.99", "60", "79.99", "80", None]
    expected = [
        label for label in ("<40", "40-59.99", "60-79.99", ">=80") for _ in range(2)
    ]
    assert evaluate(spark, charging.battery_bucket, capacities) == expected


def test_day_parts(spark):
    timestamps = [
        f"2024-03-10 {hour:02d}:59:59" for hour in (0, 5, 6, 11, 12, 17, 18, 23)
    ]
    expected = [
        part for part in ("Night", "Morning", "Afternoon", "Evening") for _ in range(2)
    ]
    assert evaluate(spark, times.day_part, timestamps, "timestamp_ntz") == expected
    assert evaluate(spark, times.day_part, [None], "timestamp_ntz") == ["Night"]


def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark):
    def round_trip(timestamp):
        return times.from_micros(times.to_micros(timestamp))

    timestamps = [
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59.999999",
        "9999-12-31 23:59:59.999999",
    ]
    expected = [
        datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23),
        datetime(9999, 12, 31, 23),
    ]
    assert evaluate(spark, times.hour_start, timestamps, "timestamp_ntz") == expected
    assert (
        list(map(str, evaluate(spark, round_trip, timestamps, "timestamp_ntz")))
        == timestamps
    )


def test_calendar_parts(spark):
    parts = times.calendar_parts(times.timestamp_ntz_literal("2023-12-31 23:59:59"))
    assert spark.range(1).withColumns(parts).first()[1:] == (
        date(2023, 12, 31),
        12,
        2023,
    )


def test_is_distinct_from_is_null_safe(spark):
    assert evaluate(spark, lambda x: is_distinct_from(x, lit(None)), ["1", None]) == [
        True,
        False,
    ]
