"""Materialize intermediate results in the cluster's shared checkpoint folder.

Lineage is truncated by writing Parquet rather than by caching, so results survive executor loss
and downstream reads still get column pruning and accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from chargemart.sources.files import hadoop_path
from chargemart.sources.layout import get_encoding_options

# The folders that each active scope deletes on exit, outermost scope first.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chargemart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/chargemart/{prefix}_{uuid4().hex}"


def materialize(df: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Write a DataFrame to scratch storage and return it as a plain Parquet scan.

    With ``outlive_scope``, cleanup is left to the parent of the current ``scratch_scope``, if any.
    """
    folder = new_scratch_path(df.sparkSession, "scratch")
    df.write.options(**get_encoding_options(df)).parquet(folder)
    if scopes := _scopes.get()[: -1 if outlive_scope else None]:
        scopes[-1].append(folder)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def replace_materialized(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize the next iteration of a loop and delete the previous iteration's files.

    ``previous_df`` must have been returned by ``materialize``.
    """
    materialized_df = materialize(df)
    _remove(df.sparkSession, _folder_by_df.pop(previous_df))
    return materialized_df


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    with scratch_scope(spark):
        return materialize(compute(), outlive_scope=True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created inside the block.

    Use it around work that ends in a write. DataFrames materialized inside must not be read
    afterwards, unless they were created with ``outlive_scope=True``.
    """
    scratch_folders: list[str] = []
    token = _scopes.set((*_scopes.get(), scratch_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in scratch_folders:
            _remove(spark, folder)


def _remove(spark: SparkSession, folder: str) -> None:
    fs, fs_path = hadoop_path(spark, folder)
    fs.delete(fs_path, True)
