"""Dry runs that predict load results by counting dimension matches, without loading data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from chargemart.functions.logic import all_of, any_null, is_distinct_from
from chargemart.functions.numbers import sum_amount
from chargemart.model import DIMENSIONS, FACTS, FOREIGN_KEYS, LABEL_COLUMNS
from chargemart.operators.cleaning import fill_with_zero, standardize_text
from chargemart.operators.relational import join_null_safe, union_all
from chargemart.plans.rules import ELT, ETL, LoadRules
from chargemart.plans.staging import standardized_reports
from chargemart.sources.scratch import materialize
from chargemart.star import Star

_LOOKUP_COLUMNS = [name for dimension in DIMENSIONS for name in dimension.lookup]


def resolve_keys(staging: DataFrame, star: Star) -> DataFrame:
    """Return each staging row's lowest matching key per dimension and its predicted fact count.

    The stored dimensions are aggregated by lookup key first, so the joins cannot duplicate rows.
    """
    df = standardize_text(staging, LABEL_COLUMNS)
    df = fill_with_zero(
        df, ["battery_capacity_kwh", "vehicle_age_years", "temperature_c"]
    )
    df = df.withColumn("fact_rows", lit(1))
    for dimension in DIMENSIONS:
        match_counts = (
            star.members(dimension)
            .dropna(subset=list(dimension.lookup))
            .groupBy(*dimension.lookup)
            .agg(F.min(dimension.key).alias(dimension.key), count("*").alias("count"))
        )
        df = _apply_join_fanout(df, match_counts, dimension.lookup)
    return df.select("session_id", *FOREIGN_KEYS, "fact_rows")


def predict_fact_counts(records: DataFrame, rules: LoadRules) -> DataFrame:
    """Return the sessions of a lookup-based load with their predicted ``fact_rows`` counts."""
    sessions = rules.sessions(rules.screen(records))
    predictions = sessions.withColumn(
        "fact_rows", (~any_null(_LOOKUP_COLUMNS)).cast("long")
    )
    for dimension in DIMENSIONS:
        if dimension.lookup != dimension.attributes:
            match_counts = (
                rules.members(sessions, dimension).groupBy(*dimension.lookup).count()
            )
            # Join only the few ambiguous lookup keys; all other sessions match exactly once.
            ambiguous_keys = match_counts.filter(col("count") > 1)
            predictions = _apply_join_fanout(
                predictions, ambiguous_keys, dimension.lookup, otherwise=1
            )
    return predictions


def trace_row_outcomes(staging: DataFrame) -> DataFrame:
    """Return each staging row's predicted outcome and fact count in the ETL load."""
    records = materialize(standardized_reports(staging))
    # Each session_id appears in the union once for every stage that retains it.
    stages = [
        staging.select("session_id"),
        records.select("session_id"),
        predict_fact_counts(records, ETL).select("session_id", "fact_rows"),
    ]
    stage_count = count("*")
    fact_count = coalesce(F.max("fact_rows"), lit(0))
    outcome = (
        when(stage_count == 1, "superseded")
        .when(stage_count == 2, "invalid")
        .when(fact_count == 0, "incomplete")
        .when(fact_count == 1, "loaded")
        .otherwise("repeated")
    )
    by_session = union_all(stages).groupBy("session_id")
    return by_session.agg(outcome.alias("outcome"), fact_count.alias("fact_rows"))


def compare_loads(staging: DataFrame) -> DataFrame:
    """Reconcile ETL and ELT fact counts, energy and cost by month, and count differing sessions."""
    records = materialize(standardized_reports(staging))
    join_keys = ["session_id", "year", "month"]

    def simulate_load(rules: LoadRules) -> DataFrame:
        predictions = predict_fact_counts(records, rules).filter(col("fact_rows") > 0)
        return rules.repaired(FACTS, rules.measure(predictions)).select(
            "session_id",
            year("start_time").alias("year"),
            month("start_time").alias("month"),
            col("fact_rows").alias(f"{rules.name}_facts"),
            col("energy_consumed_kwh").alias(f"{rules.name}_energy_kwh"),
            col("charging_cost_usd").alias(f"{rules.name}_cost_usd"),
        )

    loads = (ETL.name, ELT.name)
    amounts = ("energy_kwh", "cost_usd")
    in_etl = col("etl_facts").isNotNull()
    in_elt = col("elt_facts").isNotNull()
    cost_changed = (
        in_etl & in_elt & is_distinct_from(col("etl_cost_usd"), col("elt_cost_usd"))
    )
    monthly_totals = (
        simulate_load(ETL)
        .join(simulate_load(ELT), join_keys, "full")
        .groupBy("year", "month")
        .agg(
            *(
                zeroifnull(F.sum(f"{load}_facts")).alias(f"{load}_facts")
                for load in loads
            ),
            *(
                sum_amount(col(f"{load}_{amount}") * col(f"{load}_facts")).alias(
                    f"{load}_{amount}"
                )
                for amount in amounts
                for load in loads
            ),
            count_if(in_etl & ~in_elt).alias("only_etl_sessions"),
            count_if(cost_changed).alias("cost_changed_sessions"),
        )
    )
    totals_match = all_of(
        col(f"etl_{x}").eqNullSafe(col(f"elt_{x}")) for x in ("facts", *amounts)
    )
    return monthly_totals.withColumn("agree", totals_match)


def _apply_join_fanout(
    df: DataFrame,
    match_counts: DataFrame,
    join_keys: tuple[str, ...],
    otherwise: int = 0,
) -> DataFrame:
    fact_count = col("fact_rows") * coalesce("count", lit(otherwise))
    joined = join_null_safe(df, match_counts, join_keys, "left")
    return joined.withColumn("fact_rows", fact_count).drop("count")
