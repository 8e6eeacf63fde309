"""Tests that jobs with a SQL equivalent match it exactly on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest
from chargemart.lookups import jobs as lookups
from chargemart.plans import jobs as loads
from chargemart.plans import sql as loads_sql
from chargemart.reports import jobs as reports
from tests.comparison import assert_matches_sql

DATASETS = ["small", "odd", "empty"]
ORDERED_JOBS = {
    reports.monthly_energy_by_city,
    reports.monthly_cost_by_user_type,
    reports.top_stations_by_energy,
    reports.energy_by_battery_bucket,
    reports.energy_by_temperature,
    reports.peak_hours,
    reports.monthly_revenue_by_city,
    lookups.session_list_preview,
}


@pytest.mark.parametrize("tables", DATASETS)
def test_upsert_matches_sql_and_assigns_unique_keys(spark, request, tables):
    source = request.getfixturevalue(tables)
    facts_df = loads.fact_session_upsert(spark, source)
    assert_matches_sql(facts_df.drop("session_key"), source, loads_sql.UPSERTED_FACTS)
    key_pairs = facts_df.select("session_key", "previous_key").collect()
    assert len({key for key, _ in key_pairs} - {None}) == len(key_pairs)
    assert all(previous_key in (key, None) for key, previous_key in key_pairs)
