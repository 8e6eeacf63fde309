"""Test language model scoring against a pure-Python n-gram reference model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from chargemart.llm import jobs
from chargemart.llm.lm_scoring import (
    BUCKETS_PER_ORDER,
    fit_weights,
    fit_mixture_weights,
    score_documents,
)
from chargemart.llm.ngram_counts import count_ngrams
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    read_texts,
    with_conflicting_columns,
    split_words,
)

BEGIN, END = " begin", " end"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int = 3) -> None:
        self.order = order
        self.ngrams = Counter()
        self.contexts = Counter()
        for event in (event for text in texts for event in self.events(text)):
            for n in range(1, order + 1):
                self.ngrams[event[-n:]] += 1
                self.contexts[event[-n:-1]] += 1
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def events(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        return [
            tuple(tokens[end - self.order : end])
            for end in range(self.order, len(tokens) + 1)
        ]

    def probability(self, event: tuple, weights: np.ndarray) -> float:
        estimates = [1 / (len(self.vocabulary) + 1)]
        bucket = 0
        for n in range(1, self.order + 1):
            context_count = self.contexts[event[-n:-1]]
            estimates.append(context_count and self.ngrams[event[-n:]] / context_count)
            bucket = (
                n * BUCKETS_PER_ORDER + context_count.bit_length()
                if context_count
                else bucket
            )
        return weights[bucket] @ estimates

    def score(self, text: str | None, weights: np.ndarray) -> float:
        events = Counter(self.events(text))
        return sum(
            n * math.log10(self.probability(event, weights))
            for event, n in events.items()
        )

    def base(self, text: str | None) -> tuple:
        counts = [self.ngrams[event[-1:]] for event in self.events(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((n + 1) / (total + len(self.vocabulary) + 1)) for n in counts
        )
        return len(counts), sum(n > 0 for n in counts), total, score


def generate_trigram_texts(count: int) -> list[tuple]:
    """Generate (doc_id, text) rows where each word depends strongly on the previous two."""
    rng, rows = random.Random(1), []
    for doc_id in range(1000, 1000 + count):
        words = [0, 0]
        for _ in range(rng.randint(5, 60)):
            use_context = rng.random() < 0.7
            words.append(
                (words[-1] + 2 * words[-2] + 1) % 12
                if use_context
                else rng.randrange(12)
            )
        rows.append((doc_id, " ".join(f"W{word}" for word in words[2:])))
    return rows


def test_job_matches_baseline_scores_and_improves_on_held_out_texts(spark, medium):
    texts = dict(read_texts(medium))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], order=1
    )
    rows = jobs.lm_scoring(spark, medium).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert row[2:6] == pytest.approx(reference.base(texts[row.doc_id]), rel=1e-12)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    train_median = np.median([row.perplexity for row in rows if not row.held_out])
    assert train_median == pytest.approx(
        np.median([row.perplexity for row in held_out]), rel=0.25
    )


@pytest.mark.parametrize("order", [2, 3])
def test_edge_case_scores_match_reference_model_with_small_blocks(spark, order):
    rows = [*make_edge_case_rows(), *generate_trigram_texts(300)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    is_training = col("doc_id") % 3 != 0
    weights = fit_weights(count_ngrams(docs, is_training, order))
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order
    )
    scored = score_documents(docs, is_training, order, block_bytes=4000).collect()
    actual = sorted((row.doc_id or 0, *row[2:7]) for row in scored)
    expected = sorted(
        (n or 0, *reference.base(text), reference.score(text, weights))
        for n, text in rows
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]
    for context in [(BEGIN, BEGIN), ("w1", "w2"), ("new", "w2"), ("w1", "new")]:
        events = [
            (*context, token)[-order:] for token in [*reference.vocabulary, "unknown"]
        ]
        assert sum(
            reference.probability(event, weights) for event in events
        ) == pytest.approx(1)


def test_trigram_weight_is_high_for_structured_text_and_low_for_noise(spark):
    weights = fit_weights(
        count_ngrams(
            make_documents_df(spark, generate_trigram_texts(2000)), lit(True), order=3
        )
    )
    assert weights[3 * BUCKETS_PER_ORDER + 9, 3] > 0.9
    rng = random.Random(2)
    noise = [
        (n, " ".join(str(rng.randrange(60)) for _ in range(30))) for n in range(1000)
    ]
    weights = fit_weights(
        count_ngrams(make_documents_df(spark, noise), lit(True), order=3)
    )
    assert weights[3 * BUCKETS_PER_ORDER + 4, 3] < 0.05


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    counts = 1e6 * estimates @ [0.3, 0.7]
    fitted = fit_mixture_weights(estimates, counts, np.full(2, 0.5))
    assert fitted == pytest.approx([0.3, 0.7], abs=1e-4)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = score_documents(
        make_documents_df(spark, [(1, "two words")]), lit(False)
    )
    assert to_multiset(untrained) == {(1, True, 3, 0, 0, 0.0, 0.0, 0.0): 1}
    assert score_documents(make_documents_df(spark, []), lit(True)).count() == 0
