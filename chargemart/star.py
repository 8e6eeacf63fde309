"""The star schema: a fact table and its five dimensions."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame

from chargemart.model import DIMENSIONS, FACTS, STAR_TABLES, Dimension

_DIMENSION_COLUMNS = [name for dimension in DIMENSIONS for name in dimension.columns]


class Star:
    """A snapshot of the six warehouse tables.

    Each table is loaded lazily and memoized, so a query lists only the files it needs and
    every query on the same star sees the same files. ``state`` describes those files (see
    ``sources.states``), and returns None for a table that is not a plain scan of them.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        state: Callable[[str], dict | None] = lambda name: None,
    ) -> None:
        self.state = cache(state)
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> Star:
        """Build a star from DataFrames keyed by table name; unused tables may be omitted."""
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    @property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    def members(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.table)

    def with_table(self, name: str, df: DataFrame) -> Star:
        """Return a copy of this star with one table replaced by ``df``."""
        return self.overlaid(Star(lambda _: df), [name])

    def overlaid(self, other: Star, table_names: Collection[str]) -> Star:
        """Return a copy of this star with the named tables taken from ``other``."""
        return Star(
            lambda name: (other if name in table_names else self).table(name),
            lambda name: (other if name in table_names else self).state(name),
        )

    def where(self, condition: Column) -> Star:
        """Return a copy of this star with its facts filtered by a condition on fact columns."""
        return self.with_table(FACTS, self.facts.filter(condition))

    def join(self, *dimensions: Dimension, how: str = "inner") -> DataFrame:
        """Join the fact table to the given dimensions.

        No join hints are used. The user, station and especially time dimensions grow with the
        facts, so Spark broadcasts a dimension only while its measured size allows, and otherwise
        shuffles it and splits skewed partitions. If a dimension column is also denormalized into
        the fact table, the dimension's value takes precedence.
        """
        joined_df = self.facts.drop(*_DIMENSION_COLUMNS)
        for dimension in dimensions:
            joined_df = joined_df.join(self.members(dimension), dimension.key, how)
        return joined_df
