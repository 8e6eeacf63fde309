"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^ \t-\r]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "x",
    "  two  spaces  \n\nand lines \r\n",
    "ÄÖÜ Straße İstanbul ǅ",
    "no break em\x85next\x1cfile",
    "漢字かな 😀👩‍👩‍👧 \U0010ffff",
    "nul\x00byte �﻿",
    "▁marked▁ ▁▁ words▁",
    "<s></s><unk><|endoftext|> <0x41>",
    "it's 'll don't'S 123,456.7",
    " " * 100 + "indented",
    "ab" * 20_000,
    "a very long text " * 40_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row rank identity normalised found draw salt leaf item last epoch domain kept keep_id
    group_size component root n_tokens ids spans digest payload record_id block score col""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``doc_id, text`` tuples with optional ``lang, source`` values."""
    padded_rows = [(*row, *("en", "src0")[len(row) - 2 :]) for row in rows]
    schema = "doc_id long, text string, lang string, source string"
    return table(spark, padded_rows, schema).repartition(partitions)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, a duplicate id and rows with null ids."""
    duplicate_rows = [
        (100, "twice the same"),
        (100, "twice the same"),
        (101, "one"),
        (101, "another"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_rows,
        (None, "without an id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def read_texts(source_dir: str) -> list[tuple[int, str]]:
    documents = pq.read_table(f"{source_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def query_row_counts(source_dir: str, table_name: str, query: str) -> Counter:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{source_dir}/{table_name}.parquet")
        )
        return to_multiset(connection.sql(query).fetchall())


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
