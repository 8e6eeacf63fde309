"""The three rule sets for loading staging data into the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from chargemart.functions.charging import (
    SOC_COLUMNS,
    hours_to_minutes,
    is_incomplete,
    rescale_cost,
)
from chargemart.model import COLUMN_TYPES, FACTS, TIME, VEHICLE, Dimension
from chargemart.plans.dimensions import distinct_members, match_by_lookup, match_exactly
from chargemart.plans.repairs import recompute_day_parts, repair_batteries, repair_facts
from chargemart.plans.staging import is_beyond_repair, is_unloadable, repair_values
from chargemart.star import Star

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadRules:
    """The validation and transformation rules of a full load strategy.

    ``rejects`` flags invalid standardized reports and ``clean`` corrects the values of the rest.
    ``measure`` derives a session's six measures and ``match`` looks up its dimension members.
    ``repairs`` maps table names to fixes applied on write. Fixes that change a lookup column
    must run after the facts are built, so they belong in ``repairs_after_lookup``.
    """

    name: str
    rejects: Callable[[], Column]
    clean: Step
    measure: Step
    match: Callable[[DataFrame, Star], DataFrame]
    keeps_unreachable_members: bool = False
    repairs: Mapping[str, Step] = field(default_factory=dict)
    repairs_after_lookup: Mapping[str, Step] = field(default_factory=dict)

    def screen(self, reports: DataFrame) -> DataFrame:
        """Add a ``rejected`` flag. Storing it lets later scans prune the columns the rules read."""
        return reports.withColumn("rejected", self.rejects())

    def sessions(self, flagged_reports: DataFrame) -> DataFrame:
        return self.clean(flagged_reports).filter(~col("rejected")).drop("rejected")

    def members(self, sessions: DataFrame, dimension: Dimension) -> DataFrame:
        """Return a dimension's distinct members, before surrogate keys are assigned."""
        if not self.keeps_unreachable_members:
            sessions = sessions.dropna(subset=list(dimension.lookup))
        return distinct_members(sessions, dimension)

    def repaired(self, table: str, df: DataFrame) -> DataFrame:
        return self.repairs[table](df) if table in self.repairs else df


def reported_measures(sessions: DataFrame) -> DataFrame:
    """Derive minutes from the reported hours, not the timestamps. Null measures stay null."""
    minutes = hours_to_minutes(col("charging_duration_hr"))
    return sessions.withColumn("charging_duration_min", minutes)


def guarded_measures(sessions: DataFrame) -> DataFrame:
    """Derive the measures, replacing null or out-of-range values with 0.

    A cost is rescaled again if it is still too high after cleaning, so 250000 ends up as 25.
    """
    zero = lit(0)
    sanitized = {
        "energy_consumed_kwh": greatest("energy_consumed_kwh", zero),
        "distance_driven_km": greatest("distance_driven_km", zero),
        "charging_cost_usd": coalesce(rescale_cost(col("charging_cost_usd")), zero),
        "charging_duration_hr": coalesce("charging_duration_hr", zero),
        **{
            name: when(col(name).between(0, 100), col(name)).otherwise(zero)
            for name in SOC_COLUMNS
        },
    }
    typed_columns = {
        name: value.cast(COLUMN_TYPES[name]) for name, value in sanitized.items()
    }
    return reported_measures(sessions.withColumns(typed_columns))


# Clean first, then load. A session fans out to one fact for every charger type of its station
# and every pair of labels reported for its start and end times.
ETL = LoadRules(
    "etl",
    rejects=is_beyond_repair,
    clean=repair_values,
    measure=guarded_measures,
    match=match_by_lookup,
)

# Load first, then repair. Sessions fan out as above; those with a null battery capacity, vehicle
# age or temperature produce dimension members but no fact.
ELT = LoadRules(
    "elt",
    rejects=is_unloadable,
    clean=lambda reports: reports,
    measure=reported_measures,
    match=match_by_lookup,
    keeps_unreachable_members=True,
    repairs={TIME.table: recompute_day_parts, FACTS: repair_facts},
    repairs_after_lookup={VEHICLE.table: repair_batteries},
)

# Clean first, then load exactly one fact per complete session. Use this rule set for totals.
SINGLE_GRAIN = LoadRules(
    "single_grain",
    rejects=lambda: is_beyond_repair() | is_incomplete(),
    clean=lambda reports: repair_values(reports).dropna(subset=["temperature_c"]),
    measure=guarded_measures,
    match=match_exactly,
)

LOAD_RULES = {rules.name: rules for rules in (ETL, ELT, SINGLE_GRAIN)}
