"""Score texts with an n-gram language model smoothed by deleted interpolation.

Follows Jelinek and Mercer (1980). A token's probability interpolates a uniform distribution with
the relative frequencies of each order. The weights depend on a *bucket*, defined by the longest
observed context and its count. They are fitted by expectation-maximisation on leave-one-out
counts: each training document is held out in turn and predicted from the counts of all the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from chargemart.llm.arrays import lengths_to_offsets
from chargemart.llm.frames import stored
from chargemart.llm.ngram_counts import (
    BLOCK_BYTES,
    CountedCorpus,
    PositionCounts,
    TokenBlock,
    count_ngrams,
)
from chargemart.sources.scratch import scratch_scope

MAX_ORDER = 4
# Contexts share a bucket if their counts have the same bit length.
BUCKETS_PER_ORDER = 64
EM_MAX_ITERATIONS = 500
EM_TOLERANCE = 1e-7

# Held-out tokens are grouped by their relative frequencies, quantized in log2 steps of 0.5.
# This bounds the size of the table used to fit each bucket, regardless of corpus size.
_LEVEL_BITS = 7
_LEVELS_PER_OCTAVE = 2
_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double, deleted_score double"""


@dataclass(frozen=True)
class _TokenEstimates:
    """Each token's bucket and its relative frequency at every n-gram order."""

    buckets: np.ndarray
    frequencies: list[np.ndarray]


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and return scores for every input row.

    Tokens are the words of the full text, with A-Z lower-cased, plus an end token. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and the text's log10 probability under add-one unigrams (``base_score``), under the model
    (``score``), and under the model without the text's own counts (``deleted_score``). Use
    ``deleted_score`` to filter a corpus, since the model nearly memorizes its training texts.

    A null or blank text has only the end token. Duplicate rows are counted separately, and ids may
    be null. Without training rows, every token is out of vocabulary and all scores are 0. Empty
    input returns an empty result. Other columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    with scratch_scope(docs.sparkSession):
        corpus = count_ngrams(docs, is_training, order, block_bytes)
        return stored(_score_corpus(corpus, fit_weights(corpus)), outlive_scope=True)


def fit_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit per-bucket weights for the uniform distribution and each order; unseen orders get 0."""
    order = corpus.order
    n_docs = corpus.train_docs
    n_tokens = corpus.train_tokens
    uniform_prob = 1 / (corpus.vocabulary_size + 1)
    seen_orders = np.arange((order + 1) * BUCKETS_PER_ORDER) // BUCKETS_PER_ORDER
    order_mask = np.arange(order + 1) <= seen_orders[:, None]
    priors = order_mask / order_mask.sum(axis=1, keepdims=True)

    def count_cells(block: TokenBlock, counts: list[PositionCounts]) -> pa.Table:
        cells = _quantize_estimates(
            _estimate_frequencies(
                block, counts, n_tokens, n_docs, deleted=block.is_training
            )
        )
        cells, n = np.unique(
            cells[np.repeat(block.is_training, block.lengths)], return_counts=True
        )
        return pa.table({"cell": cells, "n": n})

    def fit_bucket(rows: pa.Table) -> pa.Table:
        rows, bucket = rows.sort_by("cell"), rows["bucket"][0].as_py()
        estimates = _dequantize_frequencies(
            rows["cell"].to_numpy(), order, uniform_prob
        )
        bucket_weights = fit_mixture_weights(
            estimates, rows["n"].to_numpy(), priors[bucket]
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    cell_counts = corpus.map_blocks(count_cells, "cell long, n long")
    cell_counts = cell_counts.groupBy("cell").agg(F.sum("n").alias("n"))
    buckets = cell_counts.withColumn("bucket", shiftright("cell", order * _LEVEL_BITS))
    fitted = buckets.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    weights = priors.copy()
    for bucket, bucket_weights in stored(fitted).collect():
        weights[bucket] = bucket_weights
    return weights


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights by EM. The prior adds one pseudo-count, so its nonzero weights never reach 0."""
    weights = prior
    for _ in range(EM_MAX_ITERATIONS):
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + prior
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < EM_TOLERANCE:
            break
    return weights


def _score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    n_docs = corpus.train_docs
    n_tokens = corpus.train_tokens
    n_types = corpus.vocabulary_size + 1

    def score_block(block: TokenBlock, counts: list[PositionCounts]) -> pa.Table:
        unigrams = counts[0].corpus
        starts = lengths_to_offsets(block.lengths)[:-1]

        def compute_log_probs(deleted: np.ndarray) -> np.ndarray:
            estimates = _estimate_frequencies(block, counts, n_tokens, n_docs, deleted)
            token_probs = weights[estimates.buckets, 0] / n_types
            for n, frequencies in enumerate(estimates.frequencies, 1):
                token_probs += weights[estimates.buckets, n] * frequencies
            return np.add.reduceat(np.log10(token_probs), starts)

        columns = {
            "doc_id": block.doc_ids,
            "held_out": ~block.is_training,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(unigrams > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), n_tokens),
            "base_score": np.add.reduceat(
                np.log10((unigrams + 1) / (n_tokens + n_types)), starts
            ),
            "score": compute_log_probs(deleted=np.zeros_like(block.is_training)),
            "deleted_score": compute_log_probs(deleted=block.is_training),
        }
        return pa.table(columns)

    return corpus.map_blocks(score_block, _SCORE_SCHEMA)


def _estimate_frequencies(
    block: TokenBlock,
    counts: list[PositionCounts],
    n_tokens: int,
    n_docs: int,
    deleted: np.ndarray,
) -> _TokenEstimates:
    """Estimate relative frequencies, leaving out a document's own counts if ``deleted`` marks it.

    Every word is followed by a token, so a context's count equals that of the preceding (n-1)-gram.
    """
    buckets = np.zeros(len(block.tokens), np.int32)
    frequencies = []
    is_deleted = np.repeat(deleted, block.lengths)
    context_counts = np.repeat(n_tokens - deleted * block.lengths, block.lengths)
    for n, count in enumerate(counts, 1):
        ngram_counts = count.corpus - is_deleted * count.document
        seen = context_counts > 0
        frequencies.append(
            np.divide(ngram_counts, context_counts, out=np.zeros(len(seen)), where=seen)
        )
        buckets = np.where(
            seen, n * BUCKETS_PER_ORDER + np.frexp(context_counts)[1], buckets
        )
        context_counts = block.before(ngram_counts, n_docs - deleted)
    return _TokenEstimates(buckets, frequencies)


def _quantize_estimates(estimates: _TokenEstimates) -> np.ndarray:
    """Pack the bucket and quantized frequencies into a cell id; the highest level encodes 0."""
    cells = estimates.buckets.astype(np.int64)
    for frequencies in estimates.frequencies:
        with np.errstate(divide="ignore"):
            levels = np.rint(-_LEVELS_PER_OCTAVE * np.log2(frequencies))
        cells = cells << _LEVEL_BITS | np.clip(levels, 0, 2**_LEVEL_BITS - 1).astype(
            np.int64
        )
    return cells


def _dequantize_frequencies(
    cells: np.ndarray, order: int, uniform_prob: float
) -> np.ndarray:
    """Invert ``_quantize_estimates``, returning a ``uniform_prob`` column and one per order."""
    max_level = 2**_LEVEL_BITS - 1
    levels = cells[:, None] >> _LEVEL_BITS * np.arange(order)[::-1] & max_level
    frequencies = np.where(
        levels == max_level, 0, np.exp2(-levels / _LEVELS_PER_OCTAVE)
    )
    return np.column_stack([np.full(len(cells), uniform_prob), frequencies])
