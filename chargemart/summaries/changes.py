"""Change detection for facts added or removed since a summary was computed.

A summary records the state of its source tables. Comparing that with their current state gives
the changed files, and only those are read. If the fact table's writer supplies its own change
set, the files do not need to be diffed.
"""

from __future__ import annotations

from functools import cache
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chargemart.model import FACT_COLUMNS, FACTS, Dimension
from chargemart.operators.pruning import prune_by_key_ranges
from chargemart.reports.report import Report
from chargemart.session import run_concurrently
from chargemart.sources.scratch import materialize
from chargemart.sources.states import FileChanges, get_file_changes
from chargemart.star import Star

SIGN = "sign"


class FactChanges(NamedTuple):
    """The facts added and removed between the state ``since`` and the current state."""

    since: dict
    added: DataFrame
    removed: DataFrame


def get_source_states(star: Star, report: Report) -> dict[str, dict] | None:
    """Return the states of a report's source tables, or None if any is unknown."""
    table_names = [FACTS, *(dimension.table for dimension in report.dimensions)]
    states = run_concurrently(star.facts.sparkSession, star.state, table_names)
    return None if None in states else dict(zip(table_names, states))


class ChangeTracker:
    """Computes fact deltas up to one star snapshot, memoizing them for reuse across summaries."""

    def __init__(self, star: Star, known_changes: FactChanges | None = None) -> None:
        self.star = star
        self._known = known_changes
        self._lock = Lock()
        self._signed_facts = cache(self._signed_facts)
        self._adopts_old_facts = cache(self._adopts_old_facts)

    def since(
        self, covered: dict[str, dict] | None, report: Report
    ) -> DataFrame | None:
        """Return facts to add (``SIGN`` 1) and retract (-1), or None if a full rebuild is needed.

        That is the case if the fact table was fully rewritten or referenced dimension rows changed.
        """
        spark = self.star.facts.sparkSession
        current = get_source_states(self.star, report)
        if covered is None or current is None:
            return None
        changes = {
            name: get_file_changes(spark, covered[name], current[name])
            for name in current
        }
        if None in changes.values() or any(
            changes[d.table].removed for d in report.dimensions
        ):
            return None
        use_known_changes = (
            self._known is not None and self._known.since == covered[FACTS]
        )
        with self._lock:
            delta_df = self._signed_facts(changes[FACTS], use_known_changes)
            for dimension in report.dimensions:
                added_files = changes[dimension.table].added
                if added_files and self._adopts_old_facts(
                    dimension, added_files, delta_df
                ):
                    return None
            return delta_df

    def _signed_facts(self, files: FileChanges, use_known_changes: bool) -> DataFrame:
        if use_known_changes:
            return _with_sign(self._known.added, 1).union(
                _with_sign(self._known.removed, -1)
            )
        facts_df = self.star.facts.select(*FACT_COLUMNS)
        added_df = _with_sign(_read_files(facts_df, files.added), 1)
        if not files.removed:
            return added_df
        # Most rows of a rewritten file appear as both added and removed, and cancel out.
        combined_df = added_df.union(
            _with_sign(_read_files(facts_df, files.removed), -1)
        )
        net_df = combined_df.groupBy(*FACT_COLUMNS).agg(F.sum(SIGN).alias(SIGN))
        return materialize(net_df.filter(col(SIGN) != 0))

    def _adopts_old_facts(
        self, dimension: Dimension, added_files: tuple[str, ...], delta_df: DataFrame
    ) -> bool:
        """Return whether a late-arriving dimension member matches a previously orphaned fact."""
        key = dimension.key
        new_keys_df = _read_files(self.star.members(dimension).select(key), added_files)
        current_df = prune_by_key_ranges(self.star.facts, new_keys_df, key).select(
            key, lit(1).alias(SIGN)
        )
        previous_df = current_df.union(delta_df.select(key, -col(SIGN)))
        return bool(
            previous_df.join(new_keys_df, key, "semi").agg(F.sum(SIGN)).first()[0]
        )


def _with_sign(facts_df: DataFrame, sign: int) -> DataFrame:
    return facts_df.select(*FACT_COLUMNS, lit(sign).alias(SIGN))


def _read_files(template_df: DataFrame, files: tuple[str, ...]) -> DataFrame:
    reader = template_df.sparkSession.read.schema(template_df.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*files) if files else template_df.limit(0)
