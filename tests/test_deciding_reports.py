"""Tests for selecting the latest report per session from a stream."""

from __future__ import annotations

from chargemart.model import SESSION_NATURAL_KEY, STAGING
from chargemart.streaming import feeds
from tests.builders import make_correction, make_df, report, collect_sorted


def test_only_reports_with_duplicate_natural_keys_are_ranked(spark, monkeypatch):
    original_latest_reports = feeds.latest_reports
    ranked_ids = []

    def spy_latest_reports(reports_df):
        ranked_ids.extend(collect_sorted(reports_df, "session_id"))
        return original_latest_reports(reports_df)

    monkeypatch.setattr(feeds, "latest_reports", spy_latest_reports)
    existing_df = make_df(
        spark, STAGING, [make_correction(20, of=1), report(2), report(5), report(6)]
    )
    incoming_reports = [
        *map(report, (1, 3, 4, 5)),
        make_correction(21, of=2),
        make_correction(22, of=3),
    ]
    latest_df = feeds.deciding_reports(
        make_df(spark, STAGING, incoming_reports),
        existing_df.select(*SESSION_NATURAL_KEY, "session_id"),
    )
    assert collect_sorted(latest_df, "session_id") == [(4,), (21,), (22,)]
    assert ranked_ids == [(1,), (3,), (5,), (21,), (22,)]
