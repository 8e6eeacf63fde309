"""Parse incoming CSV files into typed *records*, one per line.

A record has ``file_name``, ``line_no``, the twenty reported columns, and a ``reason`` that is
null for a valid line. A malformed line also keeps its ``line_text``. Line 1 is the file's header.

A sender that renames files or splits them into parts adds a Parquet table ``_manifest`` to the
folder. It maps each ``part`` (an entry in the folder) to its original ``file_name`` and the number
of its ``first_line``. Records then use those file names and line numbers.

Spark's CSV reader is too permissive for a load that must quarantine malformed lines: it reads
"131,5" as 1315, accepts unclosed quotes, shifts fields after a stray byte-order mark and cannot
number lines. Instead, each line is validated against a regex built from the declared schema, split
with built-in functions and cast to the declared types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, DecimalType, StringType

from chargemart.model import REPORTED_COLUMNS, TEXT_LIMITS, schema_of
from chargemart.sources.files import hadoop_path, list_hidden, list_names
from chargemart.sources.scratch import materialize
from chargemart.sources.states import get_export_state

VALID_LINE_COLUMNS = ("file_name", "line_no", *REPORTED_COLUMNS)
MALFORMED_LINE_COLUMNS = ("file_name", "line_no", "reason", "line_text")

# Split on line feeds only; by default a lone carriage return also ends a line.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_SCHEMA = schema_of(*REPORTED_COLUMNS)

_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

MANIFEST = "_manifest"
_SPLIT_COLUMNS = ("file_name", "first_line", "block_start")


def is_valid_line() -> Column:
    return (col("line_no") > 1) & col("reason").isNull()


def is_malformed_line() -> Column:
    return (col("line_no") > 1) & col("reason").isNotNull()


def select_valid_lines(records: DataFrame) -> DataFrame:
    return records.filter(is_valid_line()).select(*VALID_LINE_COLUMNS)


def select_malformed_lines(records: DataFrame) -> DataFrame:
    return records.filter(is_malformed_line()).select(*MALFORMED_LINE_COLUMNS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under a folder recursively, without line numbers."""
    lines = with_file_metadata(spark.read.text(folder, **TEXT_OPTIONS), folder)
    manifest_files = [
        f"{folder}/{MANIFEST}/{name}"
        for name in list_names(spark, f"{folder}/{MANIFEST}")
    ]
    if not manifest_files:
        return lines
    manifest_df = spark.read.parquet(*manifest_files).select(
        "part", struct("file_name", "first_line").alias("listed")
    )
    lines = with_scan_positions(lines).withColumn(
        "part", substring_index("file_name", "/", 1)
    )
    overrides = {
        name: coalesce(f"listed.{name}", name) for name in ("file_name", "first_line")
    }
    return (
        lines.join(manifest_df, "part", "left")
        .withColumns(overrides)
        .drop("part", "listed")
    )


def list_skipped_files(spark: SparkSession, folder: str) -> list[str]:
    """List the paths ``read_lines`` skips because Spark ignores names starting with _ or a dot."""
    return [path for path in list_hidden(spark, folder) if path != MANIFEST]


def with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Tag each line of a text scan with its file name, relative to ``folder``, and input split."""
    fs, fs_path = hadoop_path(text_df.sparkSession, folder)
    root = fs.makeQualified(fs_path).toUri().getPath().rstrip("/")
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return text_df.select(
        substr(path, lit(len(root) + 2)).alias("file_name"),
        lit(1).cast("long").alias("first_line"),
        col("_metadata.file_block_start").alias("block_start"),
        rtrim("value", lit("\r")).alias("line_text"),
    )


def with_scan_positions(lines: DataFrame) -> DataFrame:
    """Record the scan order of unnumbered lines. Must be called before any shuffle."""
    if {"line_no", "position"} & set(lines.columns):
        return lines
    return lines.withColumn("position", monotonically_increasing_id())


def read_records(lines: DataFrame, with_values: bool = True) -> DataFrame:
    """Parse lines into records and materialize them so they can be reused without reparsing.

    ``lines`` come from ``read_lines``, or from a table that already has ``line_no``.
    """
    parsed_df = parse_lines(with_scan_positions(lines))
    records = materialize(
        parsed_df if with_values else parsed_df.drop(*REPORTED_COLUMNS)
    )
    return records if "line_no" in lines.columns else _number_lines(records)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a rejection ``reason`` for malformed lines."""
    line = col("line_text")
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_ANY_FIELD_PATTERN}),")
    )
    raw_fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    raw_values = {
        name: get("fields", index) for index, name in enumerate(REPORTED_COLUMNS)
    }
    return (
        lines.withColumn("fields", transform(raw_fields, _unquote))
        .withColumns({f.name: raw_values[f.name].try_cast(f.dataType) for f in _SCHEMA})
        .withColumn("reason", _rejection_reason(line, raw_values))
        .withColumn("line_text", when(isnotnull("reason"), line))
        .drop("fields")
    )


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a value that changes if a file is added, removed or rewritten. Reads only metadata."""
    return f"{get_export_state(spark, folder)}, skipping {list_skipped_files(spark, folder)}"


def _number_lines(records: DataFrame) -> DataFrame:
    """Convert scan positions to line numbers without shuffling a whole file into one task.

    Positions are consecutive within a split, so a running total of the split sizes is enough.
    """
    split_window = Window.partitionBy("file_name", "first_line").orderBy("block_start")
    split_first_line = (
        col("first_line") + F.sum("lines").over(split_window) - col("lines")
    )
    offsets_df = materialize(
        records.groupBy(*_SPLIT_COLUMNS)
        .agg(F.min("position").alias("first_position"), count("*").alias("lines"))
        .select(
            *_SPLIT_COLUMNS, (split_first_line - col("first_position")).alias("shift")
        )
    )
    return (
        records.join(offsets_df, list(_SPLIT_COLUMNS))
        .withColumn("line_no", col("position") + col("shift"))
        .drop("first_line", "block_start", "position", "shift")
    )


def _value_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "(?s:.*)"
    return (
        _DECIMAL_PATTERN if isinstance(data_type, DecimalType) else _TIMESTAMP_PATTERN
    )


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _ANY_FIELD_PATTERN
    return '(?:{0}|"{0}"|)'.format(_value_pattern(data_type))


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _rejection_reason(line: Column, raw_values: Mapping[str, Column]) -> Column:
    """Return the reason a line is rejected, or null. A valid line costs only one regex match."""
    patterns = lit([rf"\A{_value_pattern(f.dataType)}\z" for f in _SCHEMA])
    first_invalid_position = array_position(zip_with("fields", patterns, rlike), False)
    field_errors = lit([f"{name} is unreadable" for name in REPORTED_COLUMNS])
    format_error = (
        when(
            ~_matches_fully(line, f"{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+"),
            "broken quoting",
        )
        .when(size("fields") != len(_SCHEMA), "wrong number of fields")
        .otherwise(element_at(field_errors, first_invalid_position.cast("int")))
    )
    return coalesce(
        when(
            ~_matches_fully(
                line, ",".join(_field_pattern(f.dataType) for f in _SCHEMA)
            ),
            format_error,
        ),
        *(
            when(isnull(name) & isnotnull(raw_value), f"{name} is out of range")
            for name, raw_value in raw_values.items()
            if name not in TEXT_LIMITS
        ),
        *(
            when(length(name) > limit, f"{name} is longer than {limit} characters")
            for name, limit in TEXT_LIMITS.items()
        ),
    )
