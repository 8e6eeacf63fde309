"""Tests that dashboard cube parallelism scales with the size of the fact table."""

from __future__ import annotations

import re

from chargemart import Star
from chargemart.model import FACTS, STATION, TIME, USER
from chargemart.reports import dashboard
from tests.builders import make_df, collect_sorted
from tests.test_physical_plans import get_final_plan


def test_cube_partition_count_scales_with_fact_count(spark, monkeypatch):
    monkeypatch.setattr(dashboard, "CUBE_FACTS_PER_TASK", 3)
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (parallelism + 1, 2 * parallelism + 2):
        user_keys = range(3 * num_tasks)
        tables = {
            FACTS: [{USER.key: n, TIME.key: 1, STATION.key: 1} for n in user_keys],
            USER.table: [{USER.key: n, "user_id": f"U{n // 3}"} for n in user_keys],
            TIME.table: [{TIME.key: 1}],
            STATION.table: [{STATION.key: 1}],
        }
        cube_df = dashboard.build_cube(
            Star.of(
                **{name: make_df(spark, name, rows) for name, rows in tables.items()}
            )
        )
        assert re.search(
            rf"\(user_id#\d+, {num_tasks}\), REPARTITION_BY_NUM",
            get_final_plan(cube_df),
        )
        assert (
            collect_sorted(cube_df, "sessions_count", "users_count")
            == [(3 * num_tasks, num_tasks)] * 16
        )
