"""Read and write tables in a job's source and target locations.

A *source* is a warehouse or an export (a folder with one ``<table>.parquet`` file or folder per
table). A *target* is always a warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from chargemart.model import SCHEMAS, STAGING
from chargemart.operators.relational import join_null_safe
from chargemart.session import run_concurrently
from chargemart.sources.layout import Layout
from chargemart.sources.scratch import new_scratch_path
from chargemart.sources.states import get_export_state
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star


def read_star(spark: SparkSession, source: str) -> Star:
    """Read a source's tables. Exports always use the declared schema, never an inferred one."""
    warehouse = Warehouse(spark, source)

    def get_export_path(name: str) -> str:
        return f"{warehouse.location}/{name}.parquet"

    export_star = Star(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(get_export_path(name)),
        lambda name: get_export_state(spark, get_export_path(name)),
    )
    return export_star.overlaid(warehouse.star(), set(warehouse.tables))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_star(spark, source).table(name)


def read_staging(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, STAGING)


def open_target(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at ``target``, defaulting to a new one under the scratch root."""
    return Warehouse(spark, target or new_scratch_path(spark, "warehouse"))


def replace_tables(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    layouts: Mapping[str, Layout] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently in one transaction and read them back."""
    layouts = layouts or {}

    def replace_table(name: str) -> DataFrame:
        return warehouse.replace(name, tables[name], layouts.get(name))

    with warehouse.transaction():
        return dict(
            zip(tables, run_concurrently(warehouse.spark, replace_table, tables))
        )


def append_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Append to several tables concurrently in one transaction, creating any that are missing."""

    def append_table(name: str) -> None:
        warehouse.create(name, tables[name].schema)
        warehouse.append(name, tables[name])

    with warehouse.transaction():
        run_concurrently(warehouse.spark, append_table, tables)


def merge_into(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    keys_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``df``, rewriting only the files that contain a key from ``keys_df``.

    ``merge_fn`` receives the union of those files and ``df``, and returns the rows to write.
    The search for matching files scans only the key columns of the partitions present in ``df``.
    """
    matched_files = warehouse.files_holding(
        name, keys_df, warehouse.layout(name).partitions_of(df)
    )
    combined_df = (
        warehouse.read_files(name, matched_files).select(*df.columns).union(df)
    )
    warehouse.replace_files(name, matched_files, merge_fn(combined_df))


def delete_from(warehouse: Warehouse, name: str, keys_df: DataFrame) -> None:
    """Delete the rows that match ``keys_df``, rewriting only the files that contain them."""
    if matched_files := warehouse.files_holding(name, keys_df):
        remaining_df = join_null_safe(
            warehouse.read_files(name, matched_files), keys_df, keys_df.columns, "anti"
        )
        warehouse.replace_files(name, matched_files, remaining_df)


def sync_tables(
    warehouse: Warehouse, source_star: Star, layouts: Mapping[str, Layout]
) -> Star:
    """Copy the tables in ``layouts`` using those layouts, and return a star that uses the copies.

    Each copy records its source state in a note, which any write clears. A table is skipped if it
    has the requested layout and is either an up-to-date copy or the source table itself.
    """
    target_star = warehouse.star()

    def is_up_to_date(name: str) -> bool:
        states = (
            [warehouse.note(name, "copy_of"), target_star.state(name)]
            if name in warehouse
            else []
        )
        return (
            source_star.state(name) in filter(None, states)
            and warehouse.layout(name) == layouts[name]
        )

    stale_tables = {
        name: source_star.table(name) for name in layouts if not is_up_to_date(name)
    }
    with warehouse.transaction():
        replace_tables(warehouse, stale_tables, layouts)
        for name in stale_tables:
            warehouse.annotate(name, copy_of=source_star.state(name))
    return source_star.overlaid(warehouse.star(), layouts)


def prepare_working_copy(
    spark: SparkSession, source: str, target: str | None, *names: str
) -> Warehouse:
    """Open the target warehouse and copy any of the named tables it is missing from the source.

    Use this in jobs that modify stored tables. Exports are left untouched, and the job runs in
    place when source and target are the same warehouse.
    """
    warehouse = open_target(spark, target)
    source_star = read_star(spark, source)
    replace_tables(
        warehouse,
        {name: source_star.table(name) for name in names if name not in warehouse},
    )
    return warehouse


def resolve_star(warehouse: Warehouse, source: str) -> Star:
    """Return the warehouse's tables, falling back to the source for any that are missing.

    Use this in jobs that fully overwrite a table, where a working copy would just be replaced.
    """
    return read_star(warehouse.spark, source).overlaid(
        warehouse.star(), set(warehouse.tables)
    )
