"""Register a warehouse as a catalog database for SQL users and reporting tools."""

from __future__ import annotations

import re

from chargemart.model import SCHEMAS
from chargemart.sources.warehouse import Warehouse
from chargemart.summaries.definitions import SUMMARIES

DECLARED_COLUMNS = {
    **{name: schema.names for name, schema in SCHEMAS.items()},
    **{name: summary.report.columns for name, summary in SUMMARIES.items()},
}


def register_database(warehouse: Warehouse, database: str | None = None) -> str:
    """Create the database if it does not exist and expose every table with its declared columns.

    The warehouse stores the database name, so each later load, merge or refresh updates the
    catalog automatically. Returns the name, which defaults to the warehouse's folder name.
    """
    database = database or re.sub(
        r"\W", "_", warehouse.location.rpartition("/")[2], flags=re.A
    )
    if not re.fullmatch(r"\w+", database, re.A):
        raise ValueError(f"{database} is not a plain name for a database")
    warehouse.show_as(database, DECLARED_COLUMNS)
    return database
