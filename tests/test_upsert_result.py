"""Test the action that an upsert reports for each fact row."""

from __future__ import annotations

from collections import Counter

from chargemart.model import STAGING
from chargemart.plans.jobs import fact_session_upsert
from chargemart.plans.merge import upsert_staging
from tests.builders import make_correction, make_df, report, write_export


def rows_shuffled(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(rows_shuffled, children)
    )


def test_action_lookup_shuffles_only_updated_facts(
    spark, warehouse, configure, tmp_path
):
    upsert_staging(warehouse, make_df(spark, STAGING, map(report, range(1, 11))))
    batch = [make_correction(50, of=4), *map(report, range(11, 21))]
    source = write_export(tmp_path / "source", **{STAGING: batch})
    facts_df = fact_session_upsert(spark, source, warehouse.location)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    action_counts = Counter(fact.action for fact in facts_df.collect())
    assert action_counts == {"kept": 9, "updated": 1, "inserted": 10}
    assert rows_shuffled(facts_df._jdf.queryExecution().executedPlan()) == 2
