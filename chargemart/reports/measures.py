"""Measure definitions for reports and summaries.

Each measure is represented by additive *partial aggregates*, such as a sum and a count for a
mean. This allows facts to be aggregated before a join, rolled up to a coarser grain or merged
incrementally, while rounding only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from chargemart.functions.numbers import mean_from_sum, sum_amount

SESSIONS = "sessions_count"

# Map each measure to the fact column that it sums or averages.
TOTALS = {
    "total_energy_kwh": "energy_consumed_kwh",
    "total_cost_usd": "charging_cost_usd",
    "total_distance_km": "distance_driven_km",
}
MEANS = {
    "avg_energy_kwh": "energy_consumed_kwh",
    "avg_cost_usd": "charging_cost_usd",
    "avg_duration_min": "charging_duration_min",
    "avg_distance_km": "distance_driven_km",
    "avg_soc_start_pct": "soc_start_pct",
    "avg_soc_end_pct": "soc_end_pct",
}


class _PartialAggregates(NamedTuple):
    """Partial aggregate names, mapped to the fact columns they sum or count."""

    sums: Mapping[str, str]
    counts: Mapping[str, str]


def partial_aggregates(measures: Iterable[str]) -> list[Column]:
    """Return expressions that compute the measures' partial aggregates from fact rows."""
    sums, counts = _required_partials(measures)
    return [
        *(sum_amount(column).alias(name) for name, column in sums.items()),
        *(count(column).alias(name) for name, column in counts.items()),
    ]


def merge_partials(measures: Iterable[str]) -> list[Column]:
    """Return expressions that sum partial aggregates, preserving their names and types."""
    sums, counts = _required_partials(measures)
    return [
        *(sum_amount(name).alias(name) for name in sums),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts),
    ]


def negate_partials(measures: Iterable[str]) -> dict[str, Column]:
    """Return expressions that negate partial aggregates, so merging them retracts their facts."""
    sums, counts = _required_partials(measures)
    return {name: -col(name) for name in (*sums, *counts)}


def nullify_empty_sums(measures: Iterable[str]) -> dict[str, Column]:
    """Return expressions that reset a sum to null once all its values have been retracted."""
    return {
        name: when(col(f"{name.removesuffix('_sum')}_count") > 0, col(name))
        for name in _required_partials(measures).sums
    }


def finalize_measures(measures: Iterable[str]) -> dict[str, Column]:
    """Return expressions that compute means from partials. Other measures are already final."""
    return {
        name: mean_from_sum(col(f"{name}_sum"), col(f"{name}_count"))
        for name in measures
        if name in MEANS
    }


def _required_partials(measures: Iterable[str]) -> _PartialAggregates:
    sums, counts = {}, {}
    for name in measures:
        if name == SESSIONS:
            counts[name] = "*"
        elif name in TOTALS:
            sums[name] = counts[f"{name}_count"] = TOTALS[name]
        elif name in MEANS:
            sums[f"{name}_sum"] = counts[f"{name}_count"] = MEANS[name]
        else:
            raise ValueError(
                f"unknown measure {name}; choose from {[SESSIONS, *TOTALS, *MEANS]}"
            )
    return _PartialAggregates(sums, counts)
