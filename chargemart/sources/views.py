"""Catalog entries that expose a warehouse to SQL users.

Each table is a view with only its declared columns. The view is backed by an external table in a
second database, whose partitions point to the current folders; the catalog never owns the files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import SparkSession

from chargemart.sources.files import hadoop_path
from chargemart.sources.stored_table import LOAD_ID, StoredTable


def refresh_catalog_entries(
    spark: SparkSession,
    location: str,
    tables: Mapping[str, StoredTable],
    changed: Collection[str],
    database: str,
    columns: Mapping[str, Sequence[str]],
) -> None:
    """Refresh the entries of the changed tables, or of all tables if either database is missing."""
    # Qualify the path, or the catalog would resolve a relative location against its own folder.
    fs, fs_path = hadoop_path(spark, location)
    root = fs.makeQualified(fs_path).toString()
    backing_db = f"{database}_files"
    if not all(map(spark.catalog.databaseExists, (database, backing_db))):
        changed = tables
        for name in (database, backing_db):
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
                [name, f"{root}/_{name}"],
            )
    for name in filter(str.isidentifier, changed):
        view = f"{database}.{name}"
        external_table = f"{backing_db}.{name}"
        _drop_external(spark, external_table)
        if name in tables:
            _create_external(spark, external_table, tables[name], f"{root}/{name}")
            _create_view(
                spark, view, external_table, tables[name], columns.get(name, ())
            )
        else:
            spark.sql("DROP VIEW IF EXISTS IDENTIFIER(?)", [view])


def _drop_external(spark: SparkSession, identifier: str) -> None:
    if spark.catalog.tableExists(identifier):
        if spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise ValueError(f"{identifier} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(?)", [identifier])


def _create_external(
    spark: SparkSession, identifier: str, table: StoredTable, folder: str
) -> None:
    columns_ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema
    )
    partition_by = ", ".join([LOAD_ID, *table.layout.partition_by])
    spark.sql(
        f"CREATE TABLE IDENTIFIER(?) ({columns_ddl}, {LOAD_ID} string) USING parquet "
        f"PARTITIONED BY ({partition_by}) LOCATION ?",
        [identifier, folder],
    )
    if table.folders:
        partition_clauses = " ".join(map(_partition_clause, table.folders))
        spark.sql(f"ALTER TABLE IDENTIFIER(?) ADD {partition_clauses}", [identifier])


def _create_view(
    spark: SparkSession,
    view: str,
    external_table: str,
    table: StoredTable,
    columns: Sequence[str],
) -> None:
    select_list = ", ".join(
        f"`{name}`"
        for name in columns or table.schema.names
        if name in table.schema.names
    )
    query = f"SELECT {select_list} FROM {external_table}"
    if table.retired:
        depth = len(table.layout.partition_by) + 2
        retired = ", ".join(map(repr, table.retired))
        query += f" WHERE substring_index(_metadata.file_path, '/', -{depth}) NOT IN ({retired})"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return "PARTITION ({})".format(
        ", ".join(f"{name} = '{value}'" for name, value in pairs)
    )
