"""Test exact deduplication against reference SQL and hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import substring

from chargemart.llm import frames, jobs, sql
from chargemart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    tree_merge,
)
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    query_row_counts,
    with_conflicting_columns,
)

LONG_TEXT = "word " * 300_000
ROWS = [
    (5, "a b"),
    (3, "a \t\r\n b"),
    (None, "a\x0bb"),
    (4, " a b"),
    (6, "a b"),
    (7, "A b"),
    (9, None),
    (8, ""),
    (10, "twice"),
    (10, "twice"),
    (5, "under a used id"),
    (None, "without an id"),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
]
DROPPED_ROWS = [(5, "a b"), (None, "a\x0bb"), (9, None), (10, "twice")]


def test_job_matches_reference_sql(spark, medium):
    expected = query_row_counts(medium, "documents", sql.EQUAL_TEXT_GROUPS)
    assert to_multiset(jobs.exact_dedup(spark, medium)) == expected


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    docs = with_conflicting_columns(
        make_documents_df(spark, [(*row, None, None) for row in ROWS])
    )
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (4, 6, 7, 5, None, 11, 12)]
    assert to_multiset(find_exact_duplicates(docs).drop("text_digest")) == to_multiset(
        [
            (5, 3, 3, False),
            (3, 3, 3, True),
            (None, 3, 3, False),
            (9, 8, 2, False),
            (8, 8, 2, True),
        ]
        + [(10, 10, 2, True), (10, 10, 2, False), *singletons]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        ROWS
    ) - to_multiset(DROPPED_ROWS)


@pytest.mark.parametrize("bits_per_level", [1, 3])
def test_finds_duplicates_across_partitions(spark, bits_per_level):
    docs = spark.range(0, 900, 1, 19).selectExpr(
        "id AS doc_id", "string(id % 7) AS text"
    )
    report_df = find_exact_duplicates(docs, bits_per_level).select(
        "doc_id", "keep_id", "group_size"
    )
    assert to_multiset(report_df) == to_multiset(
        (n, n % 7, len(range(n % 7, 900, 7))) for n in range(900)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_documents_df(spark, [(n, f"text {n % 40}") for n in range(120)])
    report_df = find_exact_duplicates(
        docs, digest=lambda text: substring(text, 1, 4).cast("binary")
    )
    assert to_multiset(report_df.select("doc_id", "keep_id")) == to_multiset(
        (n, n % 40) for n in range(120)
    )


def test_tree_merge_uses_one_shuffle_per_level_and_native_sort_aggregation(spark):
    leaves_df = spark.range(64).selectExpr(
        "int(id) AS run",
        "struct(unhex(md5(string(id % 5))) AS digest) AS identity",
        "struct(id) AS keeper",
        "1 AS group_size",
    )
    plan = (
        tree_merge(leaves_df, bits_per_level=2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("REPARTITION_BY_COL") == 3
    assert (
        "SortAggregate" in plan and "HashAggregate" not in plan and "Python" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
