"""Test token budget allocation against hand-computed values, and sampling to those budgets."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from chargemart.llm import frames, jobs
from chargemart.llm.mixing import (
    Recipe,
    draw_mixture,
    allocate_leaf_budgets,
    mix_documents,
)
from tests.llm import samples
from tests.llm.samples import to_multiset, make_documents_df

LEAVES = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "de", "c", 1000),
    ("books", "en", "d", 1000),
    ("books", "de", "e", 50),
]
WEIGHTS = {("web",): 3, ("books",): 1, ("web", "en"): 2}


@pytest.mark.parametrize(
    "total, max_epochs, weights, expected",
    [
        pytest.param(40, 1, WEIGHTS, [10, 10, 10, 5, 5], id="no shortage"),
        pytest.param(
            400, 1, WEIGHTS, [190, 10, 100, 50, 50], id="a source helps its sibling"
        ),
        pytest.param(800, 2, WEIGHTS, [380, 20, 200, 100, 100], id="a second epoch"),
        pytest.param(
            2400,
            1,
            WEIGHTS,
            [1000, 10, 790, 550, 50],
            id="a language helps its sibling",
        ),
        pytest.param(
            3000, 1, WEIGHTS, [1000, 10, 1000, 940, 50], id="the other domain helps"
        ),
        pytest.param(
            9000, 1, WEIGHTS, [1000, 10, 1000, 1000, 50], id="too little of everything"
        ),
        pytest.param(
            400,
            1,
            {("books", "en"): 0},
            [165, 10, 175, 0, 50],
            id="a language left out",
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_first(
    spark, total, max_epochs, weights, expected
):
    leaves = samples.table(
        spark, LEAVES, "domain string, lang string, source string, supply long"
    )
    allocated = allocate_leaf_budgets(
        leaves, Recipe(weights=weights, max_epochs=max_epochs), total
    )
    budgets = {row.source: row.budget for row in allocated.collect()}
    assert [budgets.get(source, 0) for source in "abcde"] == expected


def test_default_mixture_matches_token_budget_and_domain_weights(spark, medium):
    total = round(
        0.8
        * sum(len(samples.split_words(text)) for _, text in samples.read_texts(medium))
    )
    domain_tokens = dict(
        jobs.source_mixing(spark, medium)
        .groupBy("domain")
        .sum("tokens_taken")
        .collect()
    )
    assert sum(domain_tokens.values()) == total
    shares = {domain: tokens / total for domain, tokens in domain_tokens.items()}
    assert shares == pytest.approx({"web": 0.5, "books": 0.3, "science": 0.2}, abs=1e-4)


def test_each_leaf_samples_prefix_of_deterministically_shuffled_epochs(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 30), "en", "hot" if n % 5 else "rare")
        for n in range(1500)
    ]
    recipe = Recipe(total_tokens=22_000, max_epochs=3)
    draws = (
        draw_mixture(make_documents_df(spark, rows), recipe)
        .orderBy("source", "token_offset")
        .collect()
    )
    for source, group in groupby(draws, lambda draw: draw.source):
        group, doc_ids = list(group), sorted(n for n, *_, src in rows if src == source)
        offsets = [*accumulate((draw.tokens_taken for draw in group), initial=0)]
        assert [draw.token_offset for draw in group] + [11_000] == offsets
        assert all(draw.tokens_taken == draw.n_tokens for draw in group[:-1])
        *full_epochs, last_epoch = [
            [d.doc_id for d in epoch] for _, epoch in groupby(group, lambda d: d.epoch)
        ]
        assert (
            len(full_epochs)
            == len(set(map(tuple, full_epochs)))
            == (2 if source == "rare" else 0)
        )
        assert all(sorted(epoch) == doc_ids for epoch in full_epochs) and len(
            set(last_epoch)
        ) == len(last_epoch)

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    draw_counts = Counter((draw.doc_id,) for draw in draws)
    assert (
        to_multiset(
            mix_documents(make_documents_df(spark, rows, partitions=7), recipe).select(
                "doc_id"
            )
        )
        == draw_counts
    )
    reseeded = mix_documents(make_documents_df(spark, rows), replace(recipe, seed=2))
    assert to_multiset(reseeded.select("doc_id")) != draw_counts


def test_handles_edge_case_rows(spark):
    rows = [
        *samples.make_edge_case_rows(),
        (200, "no language", None, "src0"),
        (201, "no source", "en", None),
    ]
    docs = samples.with_conflicting_columns(make_documents_df(spark, rows))
    recipe = Recipe(domains={"src0": "web"}, corpus_share=2, max_epochs=2)
    draws = draw_mixture(docs, recipe).filter("epoch = 1 AND doc_id IN (100, 200, 201)")
    assert to_multiset(
        draws.select("doc_id", "domain", "lang", "source", "n_tokens")
    ) == {
        (100, "web", "en", "src0", 6): 1,
        (200, "web", "unknown", "src0", 2): 1,
        (201, "unknown", "en", "unknown", 2): 1,
    }
    mixed = mix_documents(docs, recipe)
    has_words = col("text").rlike(r"\S")
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.filter(has_words)) == to_multiset(
        docs.union(docs).filter(has_words)
    )


def test_empty_or_blank_input_returns_no_rows(spark):
    assert draw_mixture(make_documents_df(spark, []), Recipe()).count() == 0
    assert (
        mix_documents(make_documents_df(spark, [(1, None), (2, " ")]), Recipe()).count()
        == 0
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Recipe(weights={("web",): -1})
