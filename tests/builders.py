"""Builders for small test tables. All ids, names and readings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from chargemart.model import (
    CSV_LINES,
    DIMENSIONS,
    FACT_MEASURES,
    FACTS,
    REPORTED_COLUMNS,
    SCHEMAS,
    STAGING,
)

HEADER = ",".join(REPORTED_COLUMNS)


def report(session_id: int, **changes: object) -> dict:
    """Build a valid, complete session report, by default with a unique user and start time."""
    start = changes.get("start_time") or datetime(2023, 12, 31, 8) + timedelta(
        days=session_id
    )
    defaults = {
        "session_id": session_id,
        "user_id": f"U{session_id}",
        "vehicle_model": "arrow model 3",
        "battery_capacity_kwh": 60,
        "station_id": "S1",
        "location_city": "new harbour",
        "start_time": start,
        "end_time": start + timedelta(minutes=90),
        "energy_consumed_kwh": 30,
        "charging_duration_hr": 1.5,
        "charging_rate_kw": 20,
        "charging_cost_usd": 12,
        "time_of_day": "evening",
        "day_of_week": "monday",
        "soc_start_pct": 20,
        "soc_end_pct": 80,
        "distance_driven_km": 150,
        "temperature_c": 20,
        "vehicle_age_years": 2,
        "charger_type": "level 2",
        "user_type": "commuter",
    }
    return defaults | changes


def make_correction(session_id: int, of: int, **changes: object) -> dict:
    """Build a correction record for the session described by ``report(of)``."""
    return report(of, **changes) | {"session_id": session_id}


def csv_line(row: dict, **raw_fields: str) -> str:
    """Serialize a report as a CSV line, inserting ``raw_fields`` verbatim."""

    def format_field(value: object) -> str:
        if isinstance(value, str) and (value == "" or set(value) & set(',"')):
            return '"{}"'.format(value.replace('"', '""'))
        return "" if value is None else str(value)

    return ",".join(
        raw_fields.get(name, format_field(row[name])) for name in REPORTED_COLUMNS
    )


def write_csv(path: Path, lines: Iterable[str], line_break: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_break for line in [HEADER, *lines]).encode())


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }

    def coerce(column: str, value: object) -> object:
        return (
            Decimal(str(value))
            if column in decimal_columns and value is not None
            else value
        )

    return pa.Table.from_pylist(
        [{c: coerce(c, v) for c, v in row.items()} for row in rows], schema
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def write_export(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet export of all tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


# (typical values, edge cases) per column. Typical values have low cardinality to force collisions.
_COLUMN_VALUES = {
    "user_id": (
        ["U-00000101", "U-GUEST", "U-GUEST", "U-2", "U-3"],
        ["u-guest", " U-2", "", "Ü"],
    ),
    "user_type": (
        ["Commuter", "Fleet", "ride-HAIL "],
        ["", "  ", "Fleet\t", "\xa0fleet", "a_b"],
    ),
    "vehicle_model": (
        ["Arrow 3", "Élan Gt-E"],
        ["  éLAN gt-e", "", 'd\'or, "x"', "3.5T 😀a"],
    ),
    "battery_capacity_kwh": ([39.99, 40, 60], [0, -5, 59.99, 79.99, 80, 9999.99]),
    "vehicle_age_years": ([0, 2.5], [-0.01, -1.5, 0.99, 999.99]),
    "station_id": (
        ["ST-00000002", "ST-1", "ST-3", "ST-4"],
        ["st-1", "ST-1 ", "", "😀", "ﬁ"],
    ),
    "location_city": (
        ["Avon", "Avon", "Новогор"],
        ["avo", " AVNO", "Avon\t", "", "a", "😀von"],
    ),
    "charger_type": (
        ["Dc Fast", "Dc Fast", "Level 2"],
        ["DC FAST ", "", "Ultra-Rapid 350kw"],
    ),
    "time_of_day": (["Night", "Morning"], [" night", "EVENING", ""]),
    "day_of_week": (["Sunday"], ["sunday ", "Monday"]),
    "temperature_c": ([-2.25, -0.5, 0, 9.99, 10], [-127, 2.25, -0.04, 999.99, -999.99]),
    "energy_consumed_kwh": ([10, 20.01, 33.33, 7.5], [0, -1, 500, 500.01, 999999.99]),
    "charging_cost_usd": (
        [0.01, 5, 12.35],
        [0, -3, 1000, 1000.5, 100000.49, 100000.5, 999999.99],
    ),
    "charging_duration_hr": ([0.01, 1.5, 2.99], [-0.33, 16.67, 16.68, 999.99]),
    "charging_duration_min": ([1, 90, 200], [-5, 0, 1000, 1001, 2**31 - 1001]),
    "charging_rate_kw": ([11], [0, -1, 9999.99]),
    "distance_driven_km": ([30, 150, 99.99], [0, -10, 0.01, 999999.99]),
    "soc_start_pct": ([0, 20, 45.5], [-0.01, 100, 120]),
    "soc_end_pct": ([80, 100], [-1, 0, 100.01]),
}
# Covers midnight, month boundaries, both New York DST transitions and a pre-epoch timestamp.
_START_TIMES = [
    datetime(1969, 12, 31, 23, 30, 0, 500_000),
    datetime(2023, 3, 31, 18),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 7, 15),
    datetime(2024, 11, 3, 1, 15),
    datetime(2024, 11, 30, 5, 59, 59, 999_999),
    datetime(2025, 10, 1, 12),
]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate tables with unique, non-null keys and many nulls, boundary values and duplicates."""
    rng = random.Random(seed)

    def generate_row() -> dict:
        row = {
            name: rng.choice(pools[rng.random() < 0.12])
            for name, pools in _COLUMN_VALUES.items()
        }
        start = rng.choice(_START_TIMES) + timedelta(
            minutes=rng.choice([0, 0, 0, 30, 360, 1440])
        )
        duration = timedelta(minutes=rng.choice([30, 30, 90, 90, 1000, 1001, 0, -5]))
        row |= {"start_time": start, "end_time": start + duration}
        row |= {"date": start.date(), "month": start.month, "year": start.year}
        return {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }

    dimension_keys = {
        "user_key": range(100, 112),
        "vehicle_key": range(1, 21, 2),
        "station_key": range(1, 31),
        "time_key": range(-3, 90),
        "environment_key": range(1, 16),
    }

    def generate_fact(session_key: int) -> dict:
        # About 5% of foreign keys are null or orphaned (one past the dimension's maximum key).
        foreign_keys = {
            key: rng.choice(
                valid_keys if rng.random() > 0.05 else [None, valid_keys[-1] + 1]
            )
            for key, valid_keys in dimension_keys.items()
        }
        row = generate_row()
        return {
            "session_key": session_key,
            **foreign_keys,
            **{name: row[name] for name in FACT_MEASURES},
        }

    staging = [generate_row() for _ in range(size)]
    staging += rng.choices(staging, k=size // 10)
    # Mix deliberately malformed CSV lines with well-formed ones.
    mutations = [str] * 6 + [
        lambda text: text[:40],
        "{},".format,
        '"{}'.format,
        lambda _: "",
    ]
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": rng.choice(mutations)(csv_line(generate_row())),
        }
        for name, n_lines in {
            "b.csv": 60,
            "B 1.csv": 40,
            "é/+%.csv": 30,
            "_.csv": 1,
        }.items()
        for line_no in range(1, n_lines + 1)
    ]
    return {
        STAGING: [row | {"session_id": 3 * i - 5} for i, row in enumerate(staging)],
        CSV_LINES: lines,
        FACTS: [generate_fact(2 * i + 1) for i in range(size)],
        **{
            d.table: [generate_row() | {d.key: key} for key in dimension_keys[d.key]]
            for d in DIMENSIONS
        },
    }
