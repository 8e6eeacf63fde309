"""Metadata that a warehouse stores for each table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Row
from pyspark.sql.types import StructType

from chargemart.sources.layout import DEFAULT_LAYOUT, Layout

LOAD_ID = "load_id"


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a table made up of the files in ``folders``, excluding the ``retired`` files.

    Paths are relative to the table's root folder. Notes remain valid until the table's next write.
    """

    schema: StructType
    layout: Layout = DEFAULT_LAYOUT
    folders: Sequence[str] = ()
    notes: dict[str, object] = field(default_factory=dict)
    retired: Sequence[str] = ()

    def to_json(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }

    @classmethod
    def from_json(cls, data: dict) -> StoredTable:
        schema = StructType.fromJson(data["schema"])
        layout = Layout(**data["layout"])
        return cls(
            schema, layout, data["folders"], data["notes"], data.get("retired", ())
        )

    def folders_of(self, partitions: Iterable[Row]) -> list[str]:
        partition_paths = {self.layout.folder_of(partition) for partition in partitions}
        return [
            folder
            for folder in self.folders
            if folder.partition("/")[2] in partition_paths
        ]


def folder_of(file: str) -> str:
    return file.rpartition("/")[0]
