"""List fact rows with dimension attributes, using a configurable join strategy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from chargemart.model import ENVIRONMENT, FACTS, STATION, TIME, USER, VEHICLE, Dimension
from chargemart.operators.relational import top_rows
from chargemart.star import Star

USER_AND_VEHICLE = {USER: "user_id", VEHICLE: "vehicle_model"}
DATE_AND_STATION = {TIME: "date", STATION: "station_id"}

# Nested loop joins are omitted because comparing all pairs does not scale. A broadcast join is
# Spark's way of probing a dimension once per fact row without shuffling the fact table.
STRATEGIES = ("adaptive", "merge", "shuffle_hash", "broadcast")
# Hash tables cannot spill, so only force hash joins on dimensions that do not grow with the facts.
HASHABLE = (VEHICLE, ENVIRONMENT)
MAX_HASHED_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 48

# Over-fetch factor: a preview first joins this multiple of the requested row count.
_PREVIEW_MARGIN = 2


def list_sessions(
    star: Star, attributes: Mapping[Dimension, str], strategy: str = "adaptive"
) -> DataFrame:
    """Inner-join facts to dimensions and return ``session_key`` plus one attribute per dimension.

    'adaptive' lets Spark choose the join strategy, and 'merge' applies to all joins. 'shuffle_hash'
    and 'broadcast' apply only to the dimensions in ``HASHABLE`` and raise a ValueError if one is
    too large. Spark then chooses the strategy for the other dimensions, regardless of their size.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy}; choose from {STRATEGIES}")
    for dimension, attribute in attributes.items():
        members = star.members(dimension).select(dimension.key, attribute)
        if strategy == "merge":
            members = members.hint(strategy)
        elif strategy != "adaptive" and dimension in HASHABLE:
            _require_small(members, attribute, dimension.table)
            members = members.hint(strategy)
        star = star.with_table(dimension.table, members)
    return star.join(*attributes).select("session_key", *attributes.values())


def first_sessions(
    star: Star, attributes: Mapping[Dimension, str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of the session listing, ordered by ``session_key``.

    Nearly every fact has matching dimension rows, so joining only the lowest keys is almost always
    enough and avoids shuffling the fact table. Otherwise, fall back to joining all facts.
    """

    def join_and_limit(facts: DataFrame) -> DataFrame:
        return top_rows(
            list_sessions(star.with_table(FACTS, facts), attributes),
            count,
            "session_key",
        )

    facts_with_keys = star.facts.dropna(
        subset=[dimension.key for dimension in attributes]
    )
    preview = join_and_limit(
        top_rows(facts_with_keys, count * _PREVIEW_MARGIN, "session_key")
    )
    return preview if preview.count() == count else join_and_limit(facts_with_keys)


def _require_small(members: DataFrame, attribute: str, table: str) -> None:
    attribute_bytes = coalesce(octet_length(col(attribute).cast("string")), lit(0))
    estimated_bytes = (
        members.agg(F.sum(attribute_bytes + _BYTES_PER_HASHED_ROW)).first()[0] or 0
    )
    if estimated_bytes > MAX_HASHED_BYTES:
        raise ValueError(
            f"{table} is too large for a forced hash table; use 'adaptive' or 'merge'"
        )
