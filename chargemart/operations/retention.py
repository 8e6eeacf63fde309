"""Archive old facts to a separate warehouse with its own star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chargemart.functions.times import timestamp_ntz_literal
from chargemart.model import DIMENSIONS, FACTS, PRIMARY_KEYS, TIME
from chargemart.operators.constraints import require_no_violations
from chargemart.operators.pruning import prune_by_key_ranges
from chargemart.operators.relational import join_null_safe
from chargemart.session import run_concurrently
from chargemart.sources.scratch import materialize, scratch_scope
from chargemart.sources.tables import delete_from
from chargemart.sources.warehouse import Warehouse


def archive_before(live: Warehouse, archive: Warehouse, cutoff: str) -> None:
    """Move facts that start before the cutoff to the archive.

    Their time dimension rows are moved too; the other dimension rows they reference are copied.

    The archive is committed first and its writes are idempotent, so a rerun completes a job that
    failed between the two commits. A full reload resets the surrogate keys: any resulting key
    conflict fails the job, and a new archive is required.
    """
    if archive.location == live.location:
        raise ValueError("the archive must be another warehouse")
    star = live.star()
    with scratch_scope(live.spark):
        expired_times = star.members(TIME).filter(
            col("start_time") < timestamp_ntz_literal(cutoff)
        )
        facts = materialize(_pruned_semi_join(star.facts, expired_times, TIME.key))
        to_archive = {
            d.table: _pruned_semi_join(star.members(d), facts, d.key)
            for d in DIMENSIONS
        }
        to_archive[FACTS] = facts
        with archive.transaction():
            run_concurrently(
                live.spark,
                lambda table: _append_missing_rows(archive, table, to_archive[table]),
                to_archive,
            )
        with live.transaction():
            for table in (FACTS, TIME.table):
                delete_from(live, table, facts.select(PRIMARY_KEYS[table]).distinct())


def _pruned_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    distinct_keys = keys_df.select(key).distinct()
    return (
        prune_by_key_ranges(df, keys_df, key)
        .join(distinct_keys, key, "semi")
        .select(df.columns)
    )


def _append_missing_rows(archive: Warehouse, table: str, df: DataFrame) -> None:
    if table not in archive:
        archive.replace(table, df)
        return
    key = PRIMARY_KEYS[table]
    archived = prune_by_key_ranges(archive.read(table), df, key)
    # The live fact table gains columns on its first merge; the archive keeps its existing schema.
    df = df.unionByName(archived.limit(0), allowMissingColumns=True).select(
        archived.columns
    )
    missing = materialize(join_null_safe(df, archived, archived.columns, "anti"))
    require_no_violations(
        missing.join(archived, key, "semi"), f"the archive has another row for a {key}"
    )
    if not missing.isEmpty():
        archive.append(table, missing)
