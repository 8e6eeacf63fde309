"""Test warehouse commits, restarts and table reads."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from chargemart import Warehouse
from chargemart.sources.catalog import register_database
from chargemart.sources.layout import Layout
from chargemart.sources.scratch import (
    materialize,
    scratch_scope,
    get_scratch_root,
    replace_materialized,
)
from chargemart.sources.tables import merge_into
from tests.builders import collect_sorted

BY_YEAR = Layout(partition_by=["year"])


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.location)


def make_year_df(spark, *rows: tuple):
    return spark.createDataFrame(rows, "year int, id int")


def test_table_can_be_overwritten_with_data_read_from_itself(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(3))
    warehouse.replace("t", original_df.withColumn("id", col("id") * 10))
    assert collect_sorted(reopen_warehouse(warehouse).read("t")) == [(0,), (10,), (20,)]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]
    [unused_dir] = warehouse.unused_folders()
    assert collect_sorted(spark.read.parquet(unused_dir)) == collect_sorted(original_df)


def test_transaction_is_atomic(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    with pytest.raises(ConnectionError), warehouse.transaction():
        warehouse.append("a", spark.range(5))
        warehouse.replace("b", spark.range(5))
        assert "b" not in reopen_warehouse(warehouse)
        raise ConnectionError
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert "b" not in reader and reader.read("a").count() == 1


def test_create_preserves_existing_table_and_append_validates_types(spark, warehouse):
    schema = make_year_df(spark).schema
    warehouse.create("t", schema)
    assert warehouse.read("t").dtypes == [("year", "int"), ("id", "int")]
    warehouse.append("t", make_year_df(spark, (2024, 1)).select("id", "year"))
    warehouse.create("t", schema)
    assert collect_sorted(warehouse.read("t")) == [(2024, 1)]
    with pytest.raises(ValueError, match="do not fit"):
        warehouse.append("t", spark.range(1).withColumn("year", lit(2024)))


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    before_df = warehouse.replace(
        "t", make_year_df(spark, (2023, 1), (2024, 2), (None, 3)), BY_YEAR
    )
    affected_partitions = BY_YEAR.partitions_of(before_df.filter("id > 1"))
    assert collect_sorted(warehouse.read("t", affected_partitions)) == [
        (2024, 2),
        (None, 3),
    ]
    files = warehouse.files_holding("t", before_df.select("year"), affected_partitions)
    warehouse.replace_files("t", files, make_year_df(spark, (None, 4), (2025, 5)))
    after_df = reopen_warehouse(warehouse).read("t")
    assert collect_sorted(after_df) == [(2023, 1), (2025, 5), (None, 4)]
    [unchanged_file] = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "year=2023" in unchanged_file
    assert collect_sorted(spark.read.parquet(*warehouse.unused_folders())) == [
        (2,),
        (3,),
    ]


def test_merge_rewrites_only_file_containing_changed_row(spark, warehouse):
    layout = Layout(partition_by=["year"], sort_by=["id"], rows_per_file=2)
    before_df = warehouse.replace(
        "t", make_year_df(spark, *((2024, n) for n in range(6))), layout
    )
    database = register_database(warehouse, "merged_files")
    for new_id, rewritten_rows in [(9, []), (3, [(2,), (3,)])]:
        updates_df = make_year_df(spark, (2024, new_id))
        merge_into(
            warehouse,
            "t",
            updates_df,
            updates_df.select("id"),
            lambda df: df.distinct(),
        )
        removed_files = set(before_df.inputFiles()) - set(
            reopen_warehouse(warehouse).read("t").inputFiles()
        )
        assert [
            row
            for file in removed_files
            for row in collect_sorted(spark.read.parquet(file))
        ] == rewritten_rows
    assert len(warehouse.unused_folders()) == 1
    expected = [(2024, n) for n in (0, 1, 2, 3, 4, 5, 9)]
    assert (
        collect_sorted(warehouse.read("t"))
        == collect_sorted(spark.table(f"{database}.t"))
        == expected
    )


def test_compaction_preserves_rows_and_metadata(spark, warehouse):
    warehouse.replace("t", make_year_df(spark, (2024, 1)), BY_YEAR)
    warehouse.append("t", make_year_df(spark, (2024, 2)))
    warehouse.annotate("t", last_key=2)
    warehouse.compact("t")
    assert len(warehouse.read("t").inputFiles()) == 1
    assert collect_sorted(warehouse.read("t")) == [(2024, 1), (2024, 2)]
    assert warehouse.note("t", "last_key") == 2


def test_batches_are_applied_exactly_once_and_in_order(spark, warehouse):
    warehouse.create("t", spark.range(1).schema)

    def apply_batch(batch_id: int) -> bool:
        writer = reopen_warehouse(warehouse)
        return writer.apply_once(
            "feed", batch_id, lambda: writer.append("t", spark.range(2))
        )

    assert [apply_batch(0), apply_batch(0), apply_batch(1), apply_batch(0)] == [
        True,
        False,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="before batch 2"):
        apply_batch(3)
    assert reopen_warehouse(warehouse).read("t").count() == 4


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, warehouse):
    concurrent_writer = reopen_warehouse(warehouse)
    warehouse.replace("t", spark.range(1))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace("t", spark.range(9))
    assert reopen_warehouse(warehouse).read("t").count() == 1


def test_catalog_reflects_committed_state(spark, warehouse):
    warehouse.replace("t", make_year_df(spark, (2020, 9)), BY_YEAR)
    register_database(warehouse, "catalog_test")
    warehouse = reopen_warehouse(warehouse)
    warehouse.replace("t", make_year_df(spark, (2024, 1), (None, 2)))
    warehouse.append("t", make_year_df(spark, (2024, 3)))
    warehouse.create("none_yet", make_year_df(spark).schema)
    assert collect_sorted(spark.table("catalog_test.t")) == collect_sorted(
        warehouse.read("t")
    )
    assert spark.table("catalog_test.none_yet").count() == 0


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_spark)
    cluster_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_scratch_root(cluster_spark) == "hdfs:///shared"


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_file_path(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_file_path(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_file_path(materialize(spark.range(1)))
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(get_scratch_root(spark).removeprefix("file:"))

    with scratch_scope(spark):
        with scratch_scope(spark):
            first_df = materialize(spark.range(1), outlive_scope=True)
        assert get_file_path(first_df).exists()
        second_df = replace_materialized(first_df, first_df.union(first_df))
        assert not get_file_path(first_df).exists() and second_df.count() == 2
    assert not get_file_path(second_df).exists()
