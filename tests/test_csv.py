"""Tests for CSV parsing and ingestion. All malformed lines are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime
from decimal import Decimal

import pytest

from chargemart import Warehouse
from chargemart.model import CSV_LINES, STAGING
from chargemart.operators.constraints import IntegrityError
from chargemart.plans import ingest, jobs
from chargemart.sources import csv
from tests.builders import (
    HEADER,
    csv_line,
    make_df,
    generate_edge_case_tables,
    report,
    collect_sorted,
    write_csv,
)

VALID_LINE = csv_line(report(1))
SPECIAL_CHARS_TEXT = 'a "",\'\\#\t\0é\ufeff\uffff'


def make_line(**raw_fields: str) -> str:
    return csv_line(report(1), **raw_fields)


def parse_csv_lines(spark, lines):
    rows = [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=2)
    ]
    return csv.parse_lines(make_df(spark, CSV_LINES, rows)).orderBy("line_no")


def test_valid_fields_are_cast_to_schema_types(spark):
    cases = [
        ("user_id", "", None),
        ("user_id", '""', ""),
        ("user_id", '""""', '"'),
        ("user_id", "#1 ", "#1 "),
        ("user_id", "\\N", "\\N"),
        ("user_type", '" a,""b""\\"', ' a,"b"\\'),
        ("day_of_week", "😀" * 15, "😀" * 15),
        ("temperature_c", "-1.005", Decimal("-1.01")),
        ("temperature_c", '"007"', Decimal(7)),
        ("temperature_c", "999.994" + "9" * 50, Decimal("999.99")),
        ("start_time", "2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
        ("end_time", '"0001-01-01 00:00:00"', datetime(1, 1, 1)),
    ]
    parsed_df = parse_csv_lines(
        spark, [make_line(**{name: raw}) for name, raw, _ in cases]
    )
    for row, (name, _, expected) in zip(parsed_df.collect(), cases, strict=True):
        assert (row[name], row.reason) == (expected, None)


def test_malformed_lines_include_rejection_reason(spark):
    malformed_numbers = ["1e1", "+1", ".5", "5.", " 1", '"1,5"', '""', "NaN", "$1", "١"]
    malformed_timestamps = [
        "2024-01-01",
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "0000-01-01 00:00:00",
    ]
    out_of_range_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
    ]
    cases = {
        "": "wrong number of fields",
        VALID_LINE + ",": "wrong number of fields",
        VALID_LINE.rpartition(",")[0]: "wrong number of fields",
        HEADER: "battery_capacity_kwh is unreadable",
        make_line(user_type='"open'): "broken quoting",
        make_line(user_id='a"b'): "broken quoting",
        make_line(user_id='"a"b'): "broken quoting",
        make_line(soc_end_pct="999.995"): "soc_end_pct is out of range",
        make_line(soc_end_pct="9" * 60): "soc_end_pct is out of range",
        make_line(
            user_type='"' + 'x""' * 20_000 + '"'
        ): "user_type is longer than 30 characters",
        **{
            make_line(soc_end_pct=raw): "soc_end_pct is unreadable"
            for raw in malformed_numbers
        },
        **{
            make_line(end_time=raw): "end_time is unreadable"
            for raw in malformed_timestamps
        },
        **{
            make_line(end_time=raw): "end_time is out of range"
            for raw in out_of_range_timestamps
        },
    }
    assert (
        dict(
            collect_sorted(
                csv.select_malformed_lines(parse_csv_lines(spark, cases)),
                "line_text",
                "reason",
            )
        )
        == cases
    )


def test_edge_case_rows_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(3)
    rows = generate_edge_case_tables(seed=3)[STAGING]
    for session_id, row in enumerate(rows, start=1):
        random_strings = (
            "".join(rng.choices(SPECIAL_CHARS_TEXT, k=rng.randrange(6)))
            for _ in range(2)
        )
        row |= dict(
            zip(["user_id", "user_type"], random_strings), session_id=session_id
        )
        for name in ("start_time", "end_time"):
            row[name] = row[name] and row[name].replace(microsecond=0)
    write_csv(tmp_path / "all.csv", map(csv_line, rows))
    loaded_df = jobs.csv_folder_load(spark, str(tmp_path))
    assert collect_sorted(loaded_df) == collect_sorted(make_df(spark, STAGING, rows))


def test_session_ids_are_sequential_across_files_splits_and_chunks(
    spark, warehouse, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    configure("spark.sql.files.openCostInBytes", 0)
    monkeypatch.setattr(ingest, "LINES_PER_CHUNK", 16)
    input_dir = tmp_path / "in box"
    file_names = ["B.csv", "a +%41.csv", "sub/é.csv"]
    for name, line_break in zip(file_names, ["\n", "\r\n", "\n"]):
        lines = [
            "bad" if n % 10 == 0 else make_line(user_id=f"{name}:{n}")
            for n in range(2, 70)
        ]
        write_csv(input_dir / name, lines, line_break)
    headerless_csv = "\n".join([VALID_LINE, make_line(user_id="zipped")])
    (input_dir / "z.csv.gz").write_bytes(gzip.compress(headerless_csv.encode()))

    staging_df = ingest.load_staging(warehouse, csv.read_lines(spark, str(input_dir)))

    user_ids = [
        f"{name}:{n}" for name in file_names for n in range(2, 70) if n % 10
    ] + ["zipped"]
    assert collect_sorted(staging_df, "session_id", "user_id") == list(
        enumerate(user_ids, start=1)
    )
    rejected_rows = collect_sorted(
        warehouse.read(ingest.REJECTED_LINES), "file_name", "line_no", "line_text"
    )
    assert rejected_rows == [
        (name, n, "bad") for name in file_names for n in range(10, 70, 10)
    ]


def test_embedded_carriage_return_does_not_split_line(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [make_line(user_id='"a\rb"')], line_break="\r\n")
    loaded_df = jobs.csv_folder_load(spark, str(tmp_path))
    assert collect_sorted(loaded_df, "user_id", "user_type") == [("a\rb", "commuter")]


def test_strict_load_is_atomic(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "warehouse")
    write_csv(input_dir / "a.csv", [VALID_LINE])
    jobs.csv_folder_load(spark, str(input_dir), target, strict=True)
    write_csv(input_dir / "b.csv", [VALID_LINE, "cut,short"])
    with pytest.raises(IntegrityError, match="b.csv"):
        jobs.csv_folder_load(spark, str(input_dir), target, strict=True)
    assert Warehouse(spark, target).read(STAGING).count() == 1


def test_append_continues_session_ids_and_skips_loaded_files(
    spark, warehouse, tmp_path
):
    warehouse.replace(STAGING, make_df(spark, STAGING, [report(40)]))
    input_dir = tmp_path / "inbox"

    def run_append() -> list[tuple]:
        return collect_sorted(
            jobs.csv_folder_append(spark, str(input_dir), warehouse.location)
        )

    write_csv(input_dir / "b.csv", [VALID_LINE, "bad", VALID_LINE])
    write_csv(input_dir / "c.csv", [])
    initial_load_log = [("b.csv", 2, 1, 41, 42), ("c.csv", 0, 0, None, None)]
    assert run_append() == initial_load_log
    assert run_append() == initial_load_log
    write_csv(input_dir / "a.csv", [VALID_LINE])
    assert run_append() == [("a.csv", 1, 0, 43, 43), *initial_load_log]
    reopened_warehouse = Warehouse(spark, warehouse.location)
    assert collect_sorted(reopened_warehouse.read(STAGING), "session_id") == [
        (40,),
        (41,),
        (42,),
        (43,),
    ]
    assert reopened_warehouse.read(ingest.REJECTED_LINES).count() == 1


def test_hidden_files_skipped_by_spark_are_reported(spark, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "warehouse")
    hidden_paths = [".c.csv", "_b.csv", "week/_late"]
    for name in ["a.csv", *hidden_paths[:2], "week/_late/d.csv"]:
        write_csv(input_dir / name, [VALID_LINE])
    (input_dir / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="cannot skip"):
        jobs.csv_folder_load(spark, str(input_dir), target, strict=True)
    assert jobs.csv_folder_load(spark, str(input_dir), target).count() == 1
    assert collect_sorted(Warehouse(spark, target).read(ingest.SKIPPED_FILES)) == [
        (path,) for path in hidden_paths
    ]
    assert "_b.csv" in caplog.text


def test_multipart_file_preserves_name_and_line_numbers(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "warehouse")
    write_csv(input_dir / "z1", [VALID_LINE, "bad"])
    write_csv(input_dir / "plain.csv", ["bad", VALID_LINE])
    (input_dir / "z0").write_text(f"{VALID_LINE}\nworse\n")
    parts = [("z1", "_long.csv", 1), ("z0", "_long.csv", 4)]
    manifest_df = spark.createDataFrame(
        parts, "part string, file_name string, first_line long"
    )
    manifest_df.write.parquet(str(input_dir / csv.MANIFEST))
    load_log_df = jobs.csv_folder_append(spark, str(input_dir), target)
    assert collect_sorted(load_log_df) == [
        ("_long.csv", 2, 2, 1, 2),
        ("plain.csv", 1, 1, 3, 3),
    ]
    rejected_df = Warehouse(spark, target).read(ingest.REJECTED_LINES).drop("reason")
    assert collect_sorted(rejected_df) == [
        ("_long.csv", 3, "bad"),
        ("_long.csv", 5, "worse"),
        ("plain.csv", 2, "bad"),
    ]
