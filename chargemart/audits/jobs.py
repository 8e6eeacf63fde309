"""Read-only audit jobs over the tables at ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from chargemart.audits import dry_runs, integrity, raw_data
from chargemart.model import CSV_LINES, DIMENSIONS, PRIMARY_KEYS
from chargemart.operators.constraints import require_primary_keys
from chargemart.plans.staging import clean_staging
from chargemart.sources.scratch import materialize_with_cleanup
from chargemart.sources.tables import read_staging, read_star, read_table


def warehouse_table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count of each of the six star schema tables."""
    return integrity.count_table_rows(read_star(spark, source).tables())


def foreign_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report unmatched facts and unreferenced members per dimension."""
    return integrity.audit_foreign_keys(read_star(spark, source))


def dimension_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Raise on invalid dimension primary keys and report lookup keys that cause join fan-out."""
    star = read_star(spark, source)
    require_primary_keys({d.table: star.members(d) for d in DIMENSIONS}, PRIMARY_KEYS)
    return integrity.audit_lookup_ambiguity(star)


def fact_repeat_audit(spark: SparkSession, source: str) -> DataFrame:
    """Sessions stored as several facts, with the energy and cost that they add."""
    return integrity.find_duplicate_sessions(read_star(spark, source))


def cleaned_record_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the staging rows that remain after ETL cleaning, as a pre-load check."""
    return clean_staging(read_staging(spark, source)).agg(
        count("*").alias("cleaned_records")
    )


def csv_redelivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find files redelivered under a different name, which deduplication by filename misses."""
    return raw_data.find_redelivered_files(read_table(spark, source, CSV_LINES))


def superseded_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Find staging rows superseded by a later record and report whether any values changed."""
    return raw_data.find_superseded_reports(read_staging(spark, source))


def staging_rule_report(spark: SparkSession, source: str) -> DataFrame:
    """Count data quality rule violations in staging per station to identify faulty sources."""
    return raw_data.count_rule_violations_by_station(read_staging(spark, source))


def staging_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile nulls, distinct values and ranges for each source column in staging."""
    return raw_data.profile_columns(read_staging(spark, source))


def staging_key_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up each staging row's keys in the stored dimensions and predict its fact count."""
    return dry_runs.resolve_keys(read_staging(spark, source), read_star(spark, source))


def load_grain_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each staging row's fact count in the ETL load, or the reason it would be dropped."""
    return materialize_with_cleanup(
        spark, lambda: dry_runs.trace_row_outcomes(read_staging(spark, source))
    )


def etl_elt_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare the predicted results of the ETL and ELT loads by month."""
    return materialize_with_cleanup(
        spark, lambda: dry_runs.compare_loads(read_staging(spark, source))
    )
