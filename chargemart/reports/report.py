"""Aggregation of fact measures by dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargemart.model import TIME, Dimension
from chargemart.operators.relational import group_by_sets, sort_rows
from chargemart.reports.attributes import dimension_of, with_derived, with_filters
from chargemart.reports.measures import (
    partial_aggregates,
    merge_partials,
    finalize_measures,
)
from chargemart.sources.scratch import materialize
from chargemart.star import Star


@dataclass(frozen=True)
class Report:
    """An aggregate query on the star schema. Only the dimensions it references are joined.

    ``by`` lists the grouping attributes; nulls form their own group. ``where`` holds filters as in
    ``with_filters``. ``order`` lists the sort columns, with a leading minus for descending.
    """

    by: Sequence[str]
    measures: Sequence[str]
    where: Mapping[str, object] = field(default_factory=dict)
    order: Sequence[str] = ()
    limit: int | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.by, *self.measures]

    @property
    def dimensions(self) -> list[Dimension]:
        """The dimensions in join order: filtered ones, then time while rows are still narrow."""
        grouping = sorted(
            map(dimension_of, self.by), key=lambda dimension: dimension is not TIME
        )
        return list(dict.fromkeys([*map(dimension_of, self.where), *grouping]))

    def run(self, star: Star) -> DataFrame:
        return self.present(self.parts(star))

    def parts(self, star: Star) -> DataFrame:
        """Compute the measures' partial aggregates, one row per group."""
        star = with_filters(with_derived(star, self.by), self.where)
        dimensions = self.dimensions
        if len(dimensions) == 1 and TIME not in dimensions:
            # Pre-aggregate to one row per join key so that hot keys cannot skew the join.
            grouped_facts = star.facts.groupBy(dimensions[0].key)
            return _roll_up(
                self, grouped_facts.agg(*partial_aggregates(self.measures)), star
            )
        return (
            star.join(*dimensions)
            .groupBy(*self.by)
            .agg(*partial_aggregates(self.measures))
        )

    def present(self, partials: DataFrame) -> DataFrame:
        """Finalize the measures from partial aggregates, then apply the sort order and limit."""
        df = partials.withColumns(finalize_measures(self.measures)).select(
            *self.columns
        )
        df = sort_rows(df, *self.order) if self.order else df
        return df if self.limit is None else df.limit(self.limit)


def compute_report_partials(
    star: Star, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Compute partial aggregates for several reports, sharing the join to the time dimension.

    That join shuffles two tables of the same size and dominates a report's cost, so the
    unfiltered reports that need it are computed in one pass, each as a grouping set.
    """
    shareable = {
        name: r for name, r in reports.items() if TIME in r.dimensions and not r.where
    }
    partials = _compute_shared_partials(star, shareable) if len(shareable) > 1 else {}
    return {
        name: partials[name] if name in partials else r.parts(star)
        for name, r in reports.items()
    }


def _compute_shared_partials(
    star: Star, reports: Mapping[str, Report]
) -> dict[str, DataFrame]:
    def get_grain(report: Report) -> list[str]:
        """Return the grouping columns, replacing non-time attributes with their dimension keys."""
        return sorted(
            {n if dimension_of(n) is TIME else dimension_of(n).key for n in report.by}
        )

    star = with_derived(
        star, [name for report in reports.values() for name in report.by]
    )
    grains = {str(get_grain(report)): get_grain(report) for report in reports.values()}
    measures = [name for report in reports.values() for name in report.measures]
    partials = materialize(
        group_by_sets(star.join(TIME), "grain", grains, partial_aggregates(measures))
    )
    return {
        name: _roll_up(
            report, partials.filter(col("grain") == str(get_grain(report))), star
        )
        for name, report in reports.items()
    }


def _roll_up(report: Report, partials: DataFrame, star: Star) -> DataFrame:
    """Join the non-time dimensions and roll up. Time attributes must already be in ``partials``."""
    for dimension in report.dimensions:
        if dimension is not TIME:
            partials = partials.join(star.members(dimension), dimension.key)
    return partials.groupBy(*report.by).agg(*merge_partials(report.measures))
