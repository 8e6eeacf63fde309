"""A directory of Parquet tables with atomic commits, so jobs can write and restart safely.

Plain Parquet cannot overwrite a table that is being read, nor update six tables atomically.
So every write goes to a new folder, ``<table>/load_id=<id>/``, and a small JSON manifest in
``_versions/`` then lists the folders that make up each table. A job that fails before writing
the manifest commits nothing. Committed data files are never modified or deleted; see
``Warehouse.unused_folders`` for retention. A warehouse supports only one writer job at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from chargemart.operators.relational import join_null_safe
from chargemart.sources import files, views
from chargemart.sources.layout import DEFAULT_LAYOUT, Layout
from chargemart.sources.stored_table import LOAD_ID, StoredTable, folder_of
from chargemart.star import Star

FILE_PATH_COLUMN = "stored_in"
_DRAFT_SUFFIX = "~draft"


def draft_table_name(name: str) -> str:
    """Return the name of the draft that stages a table's next version, hidden from its readers."""
    return name + _DRAFT_SUFFIX


class Warehouse:
    """A snapshot of the tables at a location, taken on construction, plus its own later commits."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.tables: dict[str, StoredTable] = {}
        self.version = 0
        self._last_batches: dict[str, int] = {}
        self._catalog: dict | None = None
        self._own_loads: dict[str, str] = {}
        self._in_transaction = False
        self._versions = f"{self.location}/_versions"
        if manifest_files := files.list_names(spark, self._versions):
            manifest = json.loads(
                files.read_text(spark, f"{self._versions}/{manifest_files[-1]}")
            )
            self.version = manifest["version"]
            self._last_batches = manifest["last_batches"]
            self._catalog = manifest.get("catalog")
            self.tables = {
                name: StoredTable.from_json(t) for name, t in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def path(self, name: str) -> str:
        return f"{self.location}/{name.removesuffix(_DRAFT_SUFFIX)}"

    def read(
        self, name: str, partitions: Iterable[Row] | None = None, located: bool = False
    ) -> DataFrame:
        """Read a snapshot of a table or of selected partitions, unaffected by later writes.

        If ``located``, add ``FILE_PATH_COLUMN`` with each row's file path, in the format that
        ``replace_files`` expects.
        """
        table = self._table(name)
        folders = table.folders if partitions is None else table.folders_of(partitions)
        return self._scan(name, table, folders, located)

    def read_files(self, name: str, file_paths: Collection[str]) -> DataFrame:
        return self._scan(name, self._table(name), sorted(file_paths))

    def files_holding(
        self, name: str, keys_df: DataFrame, partitions: Iterable[Row] | None = None
    ) -> list[str]:
        """List the files with a row that matches ``keys_df`` on all its columns (null-safe)."""
        matched_df = join_null_safe(
            self.read(name, partitions, located=True), keys_df, keys_df.columns, "semi"
        )
        return [
            file for (file,) in matched_df.select(FILE_PATH_COLUMN).distinct().collect()
        ]

    def star(self) -> Star:
        """Return a snapshot of the six star schema tables."""
        tables = dict(self.tables)

        def get_state(name: str) -> dict:
            listing = {
                "folders": list(tables[name].folders),
                "retired": list(tables[name].retired),
            }
            return {"path": self.path(name), **listing}

        return Star(
            lambda name: self._scan(name, tables[name], tables[name].folders), get_state
        )

    def layout(self, name: str) -> Layout:
        return self.tables[name].layout if name in self else DEFAULT_LAYOUT

    def note(self, name: str, key: str) -> object:
        return self.tables[name].notes.get(key) if name in self else None

    def unused_folders(self) -> list[str]:
        """List folders and files of superseded or uncommitted writes, for retention cleanup."""
        referenced = {
            f"{self.path(n)}/{folder}"
            for n, table in self.tables.items()
            for folder in table.folders
        }
        ancestors = {
            folder[:i]
            for folder in referenced
            for i, char in enumerate(folder)
            if char == "/"
        }
        unused = [
            f"{self.path(n)}/{file}"
            for n, table in self.tables.items()
            for file in table.retired
        ]
        load_dirs = files.list_nested(self.spark, self.location, 2)
        pending = [
            f"{self.location}/{path}" for path in load_dirs if f"/{LOAD_ID}=" in path
        ]
        for folder in pending:
            if folder in ancestors:
                pending += (
                    f"{folder}/{name}" for name in files.list_names(self.spark, folder)
                )
            elif folder not in referenced:
                unused.append(folder)
        return sorted(unused)

    def show_as(self, database: str, columns: Mapping[str, Sequence[str]]) -> None:
        """Expose only the given tables and columns in a catalog database, and keep it in sync."""
        catalog = {
            "database": database,
            "columns": {n: list(c) for n, c in columns.items()},
        }
        if catalog != self._catalog:
            self._catalog = catalog
            self._publish()
        views.refresh_catalog_entries(
            self.spark, self.location, self.tables, changed=self.tables, **catalog
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it fails."""
        if self._in_transaction:
            yield
            return
        snapshot = dict(self.tables), dict(self._last_batches)
        self._in_transaction = True
        try:
            yield
            if (self.tables, self._last_batches) != snapshot:
                self._publish()
        except BaseException:
            self.tables, self._last_batches = snapshot
            raise
        finally:
            self._in_transaction = False
        changed = [
            n
            for n in self.tables | snapshot[0]
            if self.tables.get(n) != snapshot[0].get(n)
        ]
        if self._catalog and changed:
            views.refresh_catalog_entries(
                self.spark, self.location, self.tables, changed, **self._catalog
            )

    def apply_once(
        self, feed: str, batch_id: int, apply_changes: Callable[[], object]
    ) -> bool:
        """Apply a feed's batch unless it is already committed; return whether it was applied.

        Batch IDs start at 0. The ID is committed atomically with the changes, which makes
        replaying a batch after a restart idempotent.
        """
        expected_id = self._last_batches.get(feed, -1) + 1
        if batch_id < expected_id:
            return False
        if batch_id > expected_id:
            raise ValueError(
                f"{feed}: batch {batch_id} came before batch {expected_id}"
            )
        with self.transaction():
            apply_changes()
            self._last_batches[feed] = batch_id
        return True

    def create(
        self, name: str, schema: StructType, layout: Layout = DEFAULT_LAYOUT
    ) -> None:
        """Create an empty table if it does not exist."""
        with self.transaction():
            self.tables.setdefault(name, StoredTable(schema, layout))

    def replace(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, which may derive from that table, and read it back."""
        self._add(name, StoredTable(df.schema, layout or self.layout(name)), df)
        return self.read(name)

    def append(self, name: str, df: DataFrame, arranged: bool = False) -> None:
        """Append rows, matching columns by name; see ``Layout.write`` for ``arranged``."""
        self._add(name, self._table(name), df, arranged)

    def replace_files(
        self, name: str, file_paths: Collection[str], df: DataFrame
    ) -> None:
        """Logically delete files and append rows to any partition. Nothing else is rewritten."""
        table = self._table(name)
        table = replace(table, retired=[*table.retired, *file_paths])
        emptied_folders = {
            folder
            for folder in set(map(folder_of, file_paths))
            if not self._paths(name, table, [folder])
        }
        folders = [folder for folder in table.folders if folder not in emptied_folders]
        retired = [
            file for file in table.retired if folder_of(file) not in emptied_folders
        ]
        self._add(name, replace(table, folders=folders, retired=retired), df)

    def compact(self, name: str) -> None:
        """Rewrite a table to compact its small files, preserving its rows and metadata notes."""
        with self.transaction():
            notes = self._table(name).notes
            self.replace(name, self.read(name))
            self.annotate(name, **notes)

    def drop_column(self, name: str, column: str) -> None:
        """Drop a column from a table's schema without rewriting its data files."""
        with self.transaction():
            table = self._table(name)
            schema = StructType([f for f in table.schema if f.name != column])
            self.tables[name] = replace(table, schema=schema)

    def annotate(self, name: str, **notes: object) -> None:
        with self.transaction():
            table = self._table(name)
            self.tables[name] = replace(table, notes={**table.notes, **notes})

    def promote(self, name: str) -> None:
        """Replace a table with its draft."""
        with self.transaction():
            self.tables[name] = self.tables.pop(draft_table_name(name))
            self._own_loads.pop(draft_table_name(name), None)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        with self.transaction():
            self.tables.pop(name, None)

    def discard_draft(self, name: str) -> None:
        """Drop a table's draft, and delete its files if this instance wrote them."""
        self.drop(draft_table_name(name))
        if folder := self._own_loads.pop(draft_table_name(name), None):
            fs, path = files.hadoop_path(self.spark, folder)
            fs.delete(path, True)

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise KeyError(f"no table {name} in the warehouse at {self.location}")
        return self.tables[name]

    def _paths(
        self, name: str, table: StoredTable, entries: Iterable[str]
    ) -> list[str]:
        """Resolve full paths, expanding each folder with retired files into its active files."""
        root = self.path(name)
        retired = set(table.retired)
        partial_folders, paths = set(map(folder_of, retired)), []
        for entry in entries:
            file_names = (
                files.list_names(self.spark, f"{root}/{entry}")
                if entry in partial_folders
                else None
            )
            paths += (
                [entry]
                if file_names is None
                else (f"{entry}/{file}" for file in file_names)
            )
        return [f"{root}/{path}" for path in paths if path not in retired]

    def _scan(
        self,
        name: str,
        table: StoredTable,
        entries: Sequence[str],
        located: bool = False,
    ) -> DataFrame:
        if entries:
            reader = self.spark.read.schema(table.schema).option(
                "basePath", self.path(name)
            )
            df = reader.parquet(*self._paths(name, table, entries))
            file_path = substring_index(
                "_metadata.file_path", "/", -len(table.layout.partition_by) - 2
            )
        else:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`"
                for f in table.schema
            ]
            df = self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
            file_path = lit("")
        columns = [f"`{column}`" for column in table.schema.names]
        return (
            df.select(*columns, file_path.alias(FILE_PATH_COLUMN))
            if located
            else df.selectExpr(*columns)
        )

    def _add(
        self, name: str, table: StoredTable, df: DataFrame, arranged: bool = False
    ) -> None:
        expected_dtypes = {(f.name, f.dataType.simpleString()) for f in table.schema}
        if mismatch := expected_dtypes ^ set(df.dtypes):
            raise ValueError(f"rows do not fit the table {name}: {sorted(mismatch)}")
        load_dir = f"{LOAD_ID}={self.version + 1:08d}_{uuid4().hex[:12]}"
        table.layout.write(
            df.select(*table.schema.names), f"{self.path(name)}/{load_dir}", arranged
        )
        self._own_loads[name] = f"{self.path(name)}/{load_dir}"
        new_folders = [load_dir]
        if depth := len(table.layout.partition_by):
            partitions = files.list_nested(
                self.spark, f"{self.path(name)}/{load_dir}", depth
            )
            new_folders = [f"{load_dir}/{partition}" for partition in partitions]
        with self.transaction():
            self.tables[name] = replace(
                table, folders=[*table.folders, *new_folders], notes={}
            )

    def _publish(self) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "last_batches": self._last_batches,
            "catalog": self._catalog,
            "tables": {name: table.to_json() for name, table in self.tables.items()},
        }
        files.create_text_file_atomically(
            self.spark, self._versions, f"{version:012d}.json", json.dumps(manifest)
        )
        self.version = version
