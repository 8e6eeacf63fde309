"""File-level change detection for tables.

A *state* is a small dictionary that can be stored in a table's notes. A warehouse table's state
lists its folders, whose files are immutable. An exported table's state is a digest of its file
listing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargemart.sources.files import hadoop_path, list_names
from chargemart.sources.stored_table import folder_of


class FileChanges(NamedTuple):
    """Full paths of added and removed files. The removed files are still readable."""

    added: tuple[str, ...] = ()
    removed: tuple[str, ...] = ()


def get_export_state(spark: SparkSession, path: str) -> dict:
    """Return the state of a file, or of all files under a folder. Reads only metadata."""
    fs, fs_path = hadoop_path(spark, path)
    status = fs.getFileStatus(fs_path)
    if status.isFile():
        return {
            "path": path,
            "files": 1,
            "newest": status.getModificationTime() * 1000,
            "digest": status.getLen(),
        }
    return {"path": path, **_summarize_listing(_list_files(spark, path))}


def get_file_changes(spark: SparkSession, old: dict, new: dict) -> FileChanges | None:
    """Diff two states. Return None if the table was rewritten or the paths differ."""
    if old == new:
        return FileChanges()
    if old["path"] != new["path"]:
        return None
    return (_diff_table_states if "folders" in new else _diff_export_states)(
        spark, old, new
    )


def _diff_table_states(spark: SparkSession, old: dict, new: dict) -> FileChanges | None:
    root = new["path"]
    common_folders = set(old["folders"]) & set(new["folders"])
    if old["folders"] and not common_folders:
        return None
    changed_folders = set(old["folders"]) ^ set(new["folders"])
    listings = {
        folder: list_names(spark, f"{root}/{folder}") for folder in changed_folders
    }

    def get_exclusive_files(state: dict, other_state: dict) -> tuple[str, ...]:
        files = {
            f"{folder}/{name}"
            for folder in state["folders"]
            for name in listings.get(folder, ())
        }
        files |= {
            file for file in other_state["retired"] if folder_of(file) in common_folders
        }
        return tuple(f"{root}/{file}" for file in sorted(files - set(state["retired"])))

    removed = get_exclusive_files(old, new)
    # A retention policy may since have deleted whole folders or individual files.
    existing = {
        f"{path}/{name}"
        for path in set(map(folder_of, removed))
        for name in list_names(spark, path)
    }
    if not all(listings.values()) or not existing.issuperset(removed):
        return None
    return FileChanges(get_exclusive_files(new, old), removed)


def _diff_export_states(
    spark: SparkSession, old: dict, new: dict
) -> FileChanges | None:
    """Diff two export states. Exports are unversioned, so only added files can be tracked."""
    files_df = _list_files(spark, new["path"])
    is_old = col("modified") <= (old["newest"] or 0)
    if {"path": old["path"], **_summarize_listing(files_df.filter(is_old))} != old:
        return None
    return FileChanges(
        tuple(sorted(row.path for row in files_df.filter(~is_old).collect()))
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )


def _summarize_listing(files_df: DataFrame) -> dict:
    agg_exprs = [
        "count(*) AS files",
        "max(modified) AS newest",
        "bit_xor(xxhash64(*)) AS digest",
    ]
    return files_df.selectExpr(*agg_exprs).first().asDict()
