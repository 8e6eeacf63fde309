"""Jobs that load or update the warehouse.

Each job reads ``source`` and writes to the warehouse at ``target``. Without a target it writes to
a new warehouse in the cluster's shared folder, which effectively makes it a dry run.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when
from pyspark.sql.types import DataType

from chargemart.audits.integrity import (
    require_single_grain,
    require_valid_keys,
    count_table_rows,
)
from chargemart.functions.charging import lacks_battery_capacity
from chargemart.functions.logic import is_distinct_from
from chargemart.functions.times import day_part
from chargemart.model import (
    CSV_LINES,
    DIMENSIONS,
    ENVIRONMENT,
    FACT_COLUMNS,
    FACTS,
    LABEL_COLUMNS,
    STAGING,
    STAR_TABLES,
    STATION,
    TIME,
    USER,
    VEHICLE,
    Dimension,
)
from chargemart.operators.cleaning import delete_where, standardize_text
from chargemart.operators.key_filter import prefiltered_left_join
from chargemart.plans import consolidation, ingest, merge, repairs, staging
from chargemart.plans.chain import run_chain
from chargemart.plans.dimensions import add_members, assign_keys, last_key
from chargemart.plans.history import user_type_versions
from chargemart.plans.importing import import_star
from chargemart.plans.orphans import REPAIRED_KEYS, repair_orphan_facts
from chargemart.plans.reload import (
    create_star,
    draft_dimensions,
    loaded_sessions,
    reload_star,
)
from chargemart.plans.rules import ELT, ETL, LOAD_RULES, SINGLE_GRAIN
from chargemart.sources import csv
from chargemart.sources.catalog import register_database
from chargemart.sources.scratch import scratch_scope
from chargemart.sources.tables import (
    resolve_star,
    open_target,
    read_staging,
    read_star,
    read_table,
    replace_tables,
    prepare_working_copy,
)
from chargemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def csv_folder_load(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite staging with the CSV files in ``source``, quarantining malformed lines."""
    return ingest.load_folder(open_target(spark, target), source, strict)


def csv_folder_append(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the CSV files in the ``source`` folder to staging, skipping those already loaded."""
    warehouse = open_target(spark, target)
    ingest.record_skipped_files(warehouse, source)
    return ingest.append_staging(warehouse, csv.read_lines(spark, source))


def csv_folder_to_summaries(
    spark: SparkSession, source: str, target: str | None = None, rules: str = ETL.name
) -> DataFrame:
    """Run the restartable pipeline from the CSV files in ``source`` to validated summaries."""
    return run_chain(
        spark, source, open_target(spark, target).location, LOAD_RULES[rules]
    )


def csv_append_to_staging(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Idempotently append the raw CSV lines table to staging and return one row per file."""
    warehouse = prepare_working_copy(spark, source, target, STAGING)
    return ingest.append_staging(warehouse, read_table(spark, source, CSV_LINES))


def csv_file_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report which input files would pass a strict load."""
    return ingest.validate_files(
        open_target(spark, target), read_table(spark, source, CSV_LINES)
    )


def staging_keep_last(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate staging, keeping each session's most recently loaded record even if invalid."""
    return staging.latest_reports(read_staging(spark, source))


def etl_clean_staging(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write staging with duplicates removed, values repaired and invalid rows rejected."""
    cleaned = staging.clean_staging(read_staging(spark, source))
    stored = open_target(spark, target).replace("staging_cleaned", cleaned)
    log.info("%d cleaned staging rows", stored.count())
    return stored


def elt_clean_staging(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write staging without duplicate, invalid or incomplete rows, leaving values unchanged."""
    validated = staging.filter_valid_staging(read_staging(spark, source))
    return open_target(spark, target).replace("staging_checked", validated)


def etl_dim_user(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build only the user dimension, with one row per user and user type."""
    return _rebuild_dimension(spark, source, target, USER)


def etl_dim_vehicle(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build only the vehicle dimension, with one row per model, battery capacity and age."""
    return _rebuild_dimension(spark, source, target, VEHICLE)


def etl_dim_station(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build only the station dimension, with one row per station, city and charger type."""
    return _rebuild_dimension(spark, source, target, STATION)


def etl_dim_time(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build only the time dimension, with one row per start time, end time and reported labels."""
    return _rebuild_dimension(spark, source, target, TIME)


def etl_dim_environment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build only the environment dimension, imputing missing temperatures with the mean."""
    return _rebuild_dimension(spark, source, target, ENVIRONMENT)


def etl_warehouse_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the staging data, reload the star schema and return the denormalized facts."""
    warehouse = open_target(spark, target)
    reload_star(warehouse, read_staging(spark, source), ETL)
    return loaded_sessions(warehouse.star())


def elt_warehouse_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload the star schema, then repair battery capacities, day parts and outliers."""
    warehouse = open_target(spark, target)
    reload_star(warehouse, read_staging(spark, source), ELT)
    return loaded_sessions(warehouse.star())


def single_grain_fact_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reload the star schema, failing unless there is exactly one fact per complete session."""
    warehouse = open_target(spark, target)
    reload_star(
        warehouse,
        read_staging(spark, source),
        SINGLE_GRAIN,
        checks=[require_single_grain],
    )
    return loaded_sessions(warehouse.star())


def warehouse_reload_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Test recovery: interrupt a reload of a populated warehouse before the facts, then resume it.

    Returns row counts before and after the reload; for staging, before and after cleaning.
    """
    raw = read_staging(spark, source)
    run_id = uuid4().hex
    interrupted = prepare_working_copy(spark, source, target, *STAR_TABLES)
    counts_before = count_table_rows({STAGING: raw, **interrupted.star().tables()})
    draft_dimensions(interrupted, raw, ETL, run_id)

    restarted = Warehouse(spark, interrupted.location)
    counts = reload_star(restarted, raw, ETL, run_id, checks=[require_valid_keys])
    counts_after = create_map(*(lit(part) for pair in counts.items() for part in pair))
    return counts_before.select(
        "table_name",
        col("row_count").alias("rows_before"),
        counts_after[col("table_name")].cast("long").alias("rows_after"),
    )


def warehouse_create_and_import(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the warehouse and its catalog database, and import a star schema, enforcing keys."""
    warehouse = open_target(spark, target)
    create_star(warehouse)
    register_database(warehouse, database)
    return import_star(warehouse, read_star(spark, source))


def vehicle_battery_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Impute missing or invalid battery capacities in the vehicle dimension with the mean."""
    warehouse = open_target(spark, target)
    vehicles = resolve_star(warehouse, source).members(VEHICLE)
    flagged = vehicles.withColumn("repaired", lacks_battery_capacity())
    return _store_revision(
        warehouse, VEHICLE.table, repairs.repair_batteries(flagged), "repaired"
    )


def time_of_day_recompute(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute ``time_of_day`` in the time dimension from ``start_time``."""
    warehouse = open_target(spark, target)
    changed = is_distinct_from(col("time_of_day"), day_part(col("start_time")))
    flagged = (
        resolve_star(warehouse, source).members(TIME).withColumn("changed", changed)
    )
    return _store_revision(
        warehouse, TIME.table, repairs.recompute_day_parts(flagged), "changed"
    )


def fact_efficiency_and_outlier_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add kWh per km to the fact table and delete its outliers."""
    warehouse = open_target(spark, target)
    return warehouse.replace(
        FACTS, repairs.repair_facts(resolve_star(warehouse, source).facts)
    )


def fact_repeat_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the fact table to restore its grain, keeping the first fact per session."""
    warehouse = open_target(spark, target)
    return warehouse.replace(
        FACTS, consolidation.deduplicate_facts(resolve_star(warehouse, source))
    )


def dimension_duplicate_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate identical dimension members and return the facts remapped to surviving keys."""
    warehouse = open_target(spark, target)
    with scratch_scope(spark):
        deduplicated = consolidation.deduplicate_dimensions(
            resolve_star(warehouse, source)
        )
        return replace_tables(warehouse, deduplicated.tables())[FACTS]


def unknown_member_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Map null and dangling foreign keys to an all-null unknown member, so reports drop no facts.

    ``repaired_keys`` is the number of foreign keys this run changed in each fact.
    """
    warehouse = prepare_working_copy(
        spark, source, target, *(d.table for d in DIMENSIONS)
    )
    facts = repair_orphan_facts(warehouse, resolve_star(warehouse, source).facts)
    return facts.select(*FACT_COLUMNS, REPAIRED_KEYS)


def column_retype(
    spark: SparkSession, source: str, table: str, column: str, data_type: str
) -> DataFrame:
    """Change a column's type, to "decimal(5,2)" for example, in the warehouse at ``source``."""
    new_type = DataType.fromDDL(data_type)
    return repairs.retype_column(Warehouse(spark, source), table, column, new_type)


def dim_user_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert new users and user types into the dimension; new rows have a null ``previous_key``."""
    warehouse = prepare_working_copy(spark, source, target, USER.table)
    users = read_staging(spark, source).select(*USER.attributes).dropna().distinct()
    with scratch_scope(spark):
        _, high_water_mark = add_members(
            warehouse, USER, standardize_text(users, ["user_type"])
        )
    previous_key = when(col(USER.key) <= high_water_mark, col(USER.key))
    return warehouse.read(USER.table).select(
        USER.key, previous_key.alias("previous_key"), *USER.columns
    )


def fact_session_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert staging into the star schema; return every fact as 'inserted', 'updated' or 'kept'."""
    warehouse = merge.mergeable_copy(spark, source, target)
    is_new = col("session_key") > last_key(warehouse, FACTS, "session_key")
    changes = merge.upsert_staging(warehouse, read_staging(spark, source))
    unchanged = col("session_id").isNull()
    inserted = col("previous_key").isNull()
    # Inserted facts have keys above the high-water mark, so only updates need a lookup.
    stored = warehouse.read(FACTS)
    existing = delete_where(stored, is_new).drop("session_id")
    existing = prefiltered_left_join(
        existing, changes.filter(~inserted), ["session_key"]
    )
    facts = existing.unionByName(stored.filter(is_new), allowMissingColumns=True)
    return facts.select(
        "session_key",
        when(unchanged | ~inserted, col("session_key")).alias("previous_key"),
        "session_id",
        when(unchanged, "kept")
        .when(inserted, "inserted")
        .otherwise("updated")
        .alias("action"),
        "user_id",
        "start_time",
        "station_id",
        "energy_consumed_kwh",
        "charging_cost_usd",
    )


def user_type_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each user's type history with validity periods (SCD type 2)."""
    versions = user_type_versions(read_staging(spark, source))
    return open_target(spark, target).replace("dim_user_history", versions)


def _store_revision(
    warehouse: Warehouse, name: str, df: DataFrame, flag_column: str
) -> DataFrame:
    """Overwrite a table and return its rows with a flag column that is dropped from its schema."""
    with warehouse.transaction():
        stored = warehouse.replace(name, df)
        warehouse.drop_column(name, flag_column)
    return stored


def _rebuild_dimension(
    spark: SparkSession, source: str, target: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = open_target(spark, target)
    if FACTS in warehouse and not warehouse.read(FACTS).isEmpty():
        raise ValueError(
            f"new keys in {dimension.table} would orphan the facts; reload the star"
        )
    members = ETL.members(
        staging.repaired_reports(read_staging(spark, source)), dimension
    )
    # Standardize labels once per distinct spelling of a member instead of once per staging row.
    members = standardize_text(
        members, set(LABEL_COLUMNS) & set(dimension.attributes)
    ).distinct()
    with scratch_scope(spark):
        return warehouse.replace(dimension.table, assign_keys(members, dimension))
