"""Import a star schema exported from another system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chargemart.audits.integrity import find_orphan_facts, count_table_rows
from chargemart.model import DIMENSIONS, FACTS, PRIMARY_KEYS
from chargemart.operators.constraints import require_primary_keys
from chargemart.operators.relational import union_with_label
from chargemart.plans.reload import create_star
from chargemart.sources.scratch import materialize
from chargemart.sources.tables import append_tables
from chargemart.sources.warehouse import Warehouse
from chargemart.star import Star

REJECTED_FACTS = "rejected_facts"


def import_star(warehouse: Warehouse, export: Star) -> DataFrame:
    """Append an exported star schema as is, enforcing the key constraints the export lacks.

    A null or duplicate primary key fails the import and rolls it back. Facts with an unknown
    foreign key are quarantined in ``rejected_facts``. Returns ``rows_read``, ``rows_rejected``
    and ``rows_loaded`` (the total row count after the import) for each table.
    """
    create_star(warehouse)
    with warehouse.transaction():
        append_tables(warehouse, {d.table: export.members(d) for d in DIMENSIONS})
        incoming = warehouse.star().with_table(FACTS, export.facts)
        all_facts = warehouse.read(FACTS).unionByName(export.facts)
        require_primary_keys({**incoming.tables(), FACTS: all_facts}, PRIMARY_KEYS)
        rejected = materialize(find_orphan_facts(incoming))
        accepted = export.facts.join(rejected, "session_key", "anti")
        append_tables(warehouse, {FACTS: accepted, REJECTED_FACTS: rejected})
    counts = {
        "rows_read": count_table_rows(export.tables()),
        "rows_loaded": count_table_rows(warehouse.star().tables()),
        "rows_rejected": count_table_rows({FACTS: rejected}),
    }
    metrics = [
        F.sum(when(col("figure") == name, col("row_count")).otherwise(0)).alias(name)
        for name in counts
    ]
    return union_with_label("figure", counts).groupBy("table_name").agg(*metrics)
