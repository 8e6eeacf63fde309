"""Access paths: the foreign keys that the fact table is clustered by for data skipping.

They are part of the fact table's layout, so reloads and merges write new facts in the same way.
Adding a path preserves the existing paths and the monthly partitions that merges need.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from chargemart.model import FACTS, FOREIGN_KEYS, STATION, USER
from chargemart.sources.layout import Layout
from chargemart.sources.warehouse import Warehouse

# High-cardinality keys get Bloom filters: most files whose range covers a value do not contain it.
_SPARSE_KEYS = (USER.key, STATION.key)


def with_lookup_keys(layout: Layout, *keys: str) -> Layout:
    """Return the fact layout with ``keys`` added to its clustering keys."""
    if unknown := set(keys) - set(FOREIGN_KEYS):
        raise ValueError(f"no foreign keys: {sorted(unknown)}")
    cluster_keys = [key for key in FOREIGN_KEYS if key in (*layout.cluster_by, *keys)]
    if not cluster_keys:
        return layout
    return replace(
        layout,
        cluster_by=cluster_keys,
        sort_by=layout.sort_by or ["session_key"],
        bloom_filters=[key for key in cluster_keys if key in _SPARSE_KEYS],
    )


def build_fact_layout(facts: DataFrame, warehouse: Warehouse, *keys: str) -> Layout:
    """Return the warehouse's fact layout with ``keys`` added to its clustering keys.

    The existing partitioning and sort order are dropped if ``facts`` lacks any of their columns.
    """
    layout = warehouse.layout(FACTS)
    if not {*layout.partition_by, *layout.sort_by} <= set(facts.columns):
        layout = Layout(cluster_by=layout.cluster_by)
    return with_lookup_keys(layout, *keys)


def optimize_for_lookups(warehouse: Warehouse, *keys: str) -> None:
    """Rewrite the fact table to also cluster by ``keys``. No-op if the layout is unchanged."""
    layout = with_lookup_keys(warehouse.layout(FACTS), *keys)
    if layout != warehouse.layout(FACTS):
        warehouse.replace(FACTS, warehouse.read(FACTS), layout)
