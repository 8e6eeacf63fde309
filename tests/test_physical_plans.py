"""Test physical plans for scalability: scan pruning, minimal shuffles and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from chargemart import Star, read_staging, read_star
from chargemart.analytics import jobs as analytics
from chargemart.audits import dry_runs, raw_data
from chargemart.audits import jobs as audits
from chargemart.lookups import jobs as lookups
from chargemart.lookups import listings, selective
from chargemart.model import DIMENSIONS, FACTS, TIME
from chargemart.operators.pruning import MAX_KEY_RANGES, key_ranges, prune_by_key_ranges
from chargemart.plans import jobs as loads
from chargemart.plans.dimensions import assign_keys
from chargemart.plans.history import user_type_versions
from chargemart.plans.rules import ETL, SINGLE_GRAIN
from chargemart.plans.staging import clean_staging
from chargemart.reports import jobs as reports
from chargemart.reports.standard import COST_BY_USER_TYPE
from chargemart.sources.access_paths import optimize_for_lookups
from chargemart.sources.layout import Layout
from chargemart.sources.scratch import materialize
from chargemart.summaries import jobs as summaries
from tests.builders import collect_sorted


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Count the rows output by Parquet scans that read `column`. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    matching_scans = [scan for scan in scans if column in scan.schema().simpleString()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def count_scanned_facts(df: DataFrame) -> int:
    return count_scanned_rows(df, "session_key")


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 2000)


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables: default partitions and skew rule, no broadcasts, tiny thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 200)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")


def with_skew(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Introduce skew by giving a third of the rows the same values in `columns`."""
    is_hot = col(key) % 3 == 0
    sample_row = df.dropna().first()
    hot_values = {
        c: lit(str(sample_row[c])).cast(df.schema[c].dataType) for c in columns
    }
    skewed_df = df.withColumns(
        {c: when(is_hot, hot_values[c]).otherwise(col(c)) for c in columns}
    )
    return materialize(skewed_df.repartition(8))


def test_clean_staging_computes_mean_without_extra_sort(spark, small, capsys):
    clean_staging(read_staging(spark, small)).explain("formatted")
    subquery_plan = capsys.readouterr().out.partition("===== Subqueries =====")[2]
    assert "partial_max_by" in subquery_plan and "Sort" not in subquery_plan


def test_report_reads_only_required_columns_and_dimensions(spark, small):
    plan = get_final_plan(reports.monthly_energy_by_city(spark, small))
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ]
    assert sorted(scanned_columns) == [
        ["station_key", "location_city"],
        ["station_key", "time_key", "energy_consumed_kwh"],
        ["time_key", "month", "year"],
    ]


def test_dashboard_filters_are_pushed_down(spark, medium):
    plan = get_final_plan(reports.dashboard_slice(spark, medium))
    for pushed_filter in (
        "EqualTo(year,2024)",
        "LessThan(temperature_c,10.00)",
        "In(charger_type",
    ):
        assert pushed_filter in plan


def test_summary_read_prunes_partitions_and_skips_fact_table(spark, small):
    plan = get_final_plan(summaries.summary_station_read(spark, small))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024", plan)
    assert "EqualTo(station_id,ST-00000002)" in plan and FACTS not in plan


@pytest.mark.parametrize(
    "job", [lookups.fact_layout_and_lookups, lookups.sessions_in_time_range]
)
def test_layouts_enable_data_skipping_for_lookups(spark, medium, configure, job):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 20)
    assert (
        0
        < count_scanned_facts(job(spark, medium))
        < read_star(spark, medium).facts.count() / 4
    )


def test_stored_layout_is_reused(spark, small, tmp_path):
    first_df, second_df = (
        lookups.fact_layout_and_lookups(spark, small, str(tmp_path)) for _ in range(2)
    )
    assert first_df.inputFiles() == second_df.inputFiles()


def test_filtering_by_sparse_member_keys_keeps_all_matching_facts(spark, small):
    facts_df = read_star(spark, small).facts.withColumn(
        "time_key", col("session_key") * 2**22
    )
    members_df = facts_df.select("time_key").filter(col("session_key") % 2 == 0)
    assert (
        selective.filter_facts_by_members(facts_df, members_df, "time_key").count()
        == members_df.count()
    )


def test_outlier_key_keeps_separate_range_when_range_count_is_capped(spark):
    recent_df = spark.range(2**40, 2**40 + 300 * 2**20, 10_000)
    keys_df = recent_df.union(spark.range(5, 6)).toDF("time_key")
    ranges = key_ranges(keys_df, "time_key")
    assert (
        ranges[0] == (5, 5) and ranges[1][0] == 2**40 and len(ranges) == MAX_KEY_RANGES
    )
    assert prune_by_key_ranges(keys_df, keys_df, "time_key").count() == keys_df.count()


def test_late_arriving_fact_does_not_widen_time_dimension_scan(
    spark, large, warehouse, configure
):
    configure("spark.sql.adaptive.enabled", False)
    time_df = read_star(spark, large).members(TIME)
    time_df = warehouse.replace(TIME.table, time_df, Layout(cluster_by=[TIME.key]))
    batch_df = (
        time_df.orderBy(desc(TIME.key))
        .limit(1000)
        .union(time_df.orderBy(TIME.key).limit(1))
    )
    assert (
        count_scanned_rows(
            prune_by_key_ranges(time_df, batch_df, TIME.key), "start_time"
        )
        < time_df.count() / 20
    )


def test_natural_id_lookup_uses_single_pruned_fact_scan(spark, large, configure):
    configure("spark.sql.adaptive.enabled", False)
    sessions_df = lookups.sessions_by_natural_id(spark, large)
    assert (
        0 < count_scanned_facts(sessions_df) < read_star(spark, large).facts.count() / 4
    )
    assert (
        len(re.findall(r"ReadSchema: struct<session_key", get_final_plan(sessions_df)))
        == 1
    )


def test_clustering_enables_data_skipping_on_all_four_keys(spark, warehouse, configure):
    configure("spark.sql.adaptive.enabled", False)
    cardinalities = {
        "user_key": 50_000,
        "vehicle_key": 600,
        "station_key": 10_000,
        "time_key": 10**6,
    }
    key_exprs = [
        f"pmod(xxhash64(id, {size}), {size}) AS {key}"
        for key, size in cardinalities.items()
    ]
    warehouse.replace(
        FACTS, spark.range(10**6).selectExpr("id AS session_key", *key_exprs)
    )
    optimize_for_lookups(warehouse, *cardinalities)
    for key, size in cardinalities.items():
        assert (
            count_scanned_facts(warehouse.read(FACTS).filter(col(key) == size // 3))
            < 10**6 / 3
        )


@pytest.mark.parametrize(
    ("strategy", "operator"),
    [
        ("merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
        ("broadcast", "BroadcastHashJoin"),
    ],
)
def test_hash_join_is_not_forced_on_unbounded_dimension(
    spark, small, configure, strategy, operator
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(
        lookups.sessions_with_user_and_vehicle(spark, small, strategy)
    )
    joins = re.findall(r"(\w+Join) \[(\w+)", plan)
    assert joins == [(operator, "vehicle_key"), ("SortMergeJoin", "user_key")]


@pytest.mark.parametrize(
    "job", [lookups.sessions_by_hash_join, lookups.sessions_by_broadcast_join]
)
def test_hash_join_rejects_oversized_dimension(spark, small, monkeypatch, job):
    monkeypatch.setattr(listings, "MAX_HASHED_BYTES", 1000)
    with pytest.raises(ValueError, match="dim_vehicle is too large"):
        job(spark, small)


@pytest.mark.parametrize(
    "job",
    [lookups.sessions_with_user_and_vehicle, lookups.sessions_with_date_and_station],
)
def test_all_join_strategies_return_same_rows(spark, odd, job):
    first, *others = (
        collect_sorted(job(spark, odd, strategy)) for strategy in listings.STRATEGIES
    )
    assert first and all(other == first for other in others)


def test_preview_scans_past_facts_with_unmatched_dimension_keys(spark, small):
    star = read_star(spark, small)
    attributes = listings.USER_AND_VEHICLE
    user_key = when(col("session_key") < 500, -1).otherwise(col("user_key"))
    star = star.with_table(FACTS, star.facts.withColumn("user_key", user_key))
    expected = collect_sorted(listings.list_sessions(star, attributes))[:5]
    assert (
        len(expected) == 5
        and collect_sorted(listings.first_sessions(star, attributes, 5)) == expected
    )


@pytest.mark.parametrize(
    "job", [loads.staging_keep_last, analytics.top_stations_per_city]
)
def test_rank_filters_apply_before_shuffle(spark, medium, job):
    assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(job(spark, medium)))


def test_foreign_key_audit_scans_facts_once_without_joins(spark, small):
    plan = get_final_plan(audits.foreign_key_audit(spark, small))
    assert plan.count(FACTS) == 1 and "Join" not in plan


def test_both_sides_of_history_join_share_one_scan(spark, small):
    assert (
        get_final_plan(user_type_versions(read_staging(spark, small))).count("FileScan")
        == 1
    )


def test_star_joins_split_skewed_partitions(spark, medium, as_if_large):
    star = read_star(spark, medium)
    star = star.with_table(
        FACTS, with_skew(star.facts, "session_key", "user_key", "time_key")
    )
    assert get_final_plan(COST_BY_USER_TYPE.run(star)).count("skew=true") == 2


def test_superseded_reports_join_splits_skewed_partitions(spark, medium, as_if_large):
    natural_key = ["user_id", "start_time", "station_id"]
    staging_df = with_skew(read_staging(spark, medium), "session_id", *natural_key)
    assert "skew=true" in get_final_plan(raw_data.find_superseded_reports(staging_df))


def test_all_key_lookups_split_skewed_partitions(spark, medium, as_if_large):
    staging_df = read_staging(spark, medium)
    staging_df = with_skew(staging_df, "session_id", *staging_df.columns[1:])
    plan = get_final_plan(dry_runs.resolve_keys(staging_df, read_star(spark, medium)))
    assert plan.count("skew=true") == 5


@pytest.mark.parametrize("rules", [ETL, SINGLE_GRAIN], ids=lambda rules: rules.name)
def test_load_joins_split_skewed_partitions(spark, medium, as_if_large, rules):
    sessions_df = read_staging(spark, medium)
    sessions_df = with_skew(sessions_df, "session_id", *sessions_df.columns[1:])
    dimension_dfs = {
        d.table: materialize(assign_keys(rules.members(sessions_df, d), d))
        for d in DIMENSIONS
    }
    assert (
        get_final_plan(rules.match(sessions_df, Star.of(**dimension_dfs))).count(
            "skew=true"
        )
        == 5
    )
