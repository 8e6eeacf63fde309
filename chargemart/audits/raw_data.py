"""Data quality audits of raw CSV deliveries and the staging table, before any load runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from chargemart.functions import charging
from chargemart.functions.logic import all_of, is_distinct_from
from chargemart.functions.text import fold_case
from chargemart.functions.times import day_part
from chargemart.model import REPORTED_COLUMNS, SESSION_NATURAL_KEY
from chargemart.operators.dedup import superseded_rows
from chargemart.operators.relational import join_null_safe

# When unpivoting, each value is stored in the struct field that matches its data type.
_PROFILE_VALUE_TYPES = {
    "number": DecimalType(8, 2),
    "time": TimestampNTZType(),
    "text": StringType(),
}


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Find files with the same data lines, in the same order, as an earlier file.

    Each file gets a 128-bit fingerprint by XORing the hashes of its (line number, text) pairs.
    XOR is order-independent, so a file's lines need not share a partition. Headers are ignored.
    """
    fingerprint_cols = ["data_lines", "hash_0", "hash_1"]
    hashes = [bit_xor(xxhash64(lit(seed), "line_no", "line_text")) for seed in (0, 1)]
    lines_by_file = lines.filter(col("line_no") > 1).groupBy("file_name")
    files = lines_by_file.agg(count("*"), *hashes).toDF("file_name", *fingerprint_cols)
    first_files = files.groupBy(*fingerprint_cols).agg(
        F.min("file_name").alias("first_file_name")
    )
    return (
        join_null_safe(files, first_files, fingerprint_cols)
        .filter(is_distinct_from(col("file_name"), col("first_file_name")))
        .select("file_name", "first_file_name", "data_lines")
    )


def find_superseded_reports(staging: DataFrame) -> DataFrame:
    """Find reports superseded by a later one, and flag those with identical values."""
    latest = col("kept")
    same_values = all_of(
        col(name).eqNullSafe(latest[name]) for name in REPORTED_COLUMNS
    )
    return superseded_rows(staging, SESSION_NATURAL_KEY, "session_id").select(
        "session_id",
        "user_id",
        "start_time",
        "station_id",
        latest["session_id"].alias("kept_session_id"),
        same_values.alias("same_values"),
    )


def count_rule_violations_by_station(staging: DataFrame) -> DataFrame:
    """Count violations of each rule per station. A report can violate several rules."""
    duration_min = charging.hours_to_minutes(col("charging_duration_hr"))
    start_time = col("start_time")
    violations = {
        "negative_rows": charging.has_negative_reading(),
        "bad_soc_rows": charging.has_invalid_soc(),
        "bad_battery_rows": charging.lacks_battery_capacity(),
        "incomplete_rows": charging.is_incomplete(),
        "high_cost_rows": col("charging_cost_usd") > charging.MAX_COST_USD,
        "outlier_rows": charging.exceeds_limits(duration_min),
        "reversed_time_rows": col("end_time") < start_time,
        "wrong_day_part_rows": start_time.isNotNull()
        & (fold_case("time_of_day") != lower(day_part(start_time))),
    }
    return staging.groupBy("station_id").agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )


def profile_columns(
    staging: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Compute each column's null count, exact distinct count and range in a single scan.

    The table is unpivoted into narrow (column, value) rows, pre-aggregated before the shuffle.
    """

    def to_typed_struct(name: str) -> Column:
        col_type = type(staging.schema[name].dataType)
        fields = (
            (col(name) if isinstance(dtype, col_type) else lit(None))
            .cast(dtype)
            .alias(field)
            for field, dtype in _PROFILE_VALUE_TYPES.items()
        )
        return struct(lit(name).alias("column_name"), *fields)

    unpivoted = staging.select(inline(array(*map(to_typed_struct, columns))))
    value_counts = unpivoted.groupBy("column_name", *_PROFILE_VALUE_TYPES).count()
    # Add a zero-count row per column so every column is reported even if the table is empty.
    placeholders = staging.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("count")
    )
    is_null = all_of(col(field).isNull() for field in _PROFILE_VALUE_TYPES)
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.max(length("text")).alias("max_length"),
        )
    )
