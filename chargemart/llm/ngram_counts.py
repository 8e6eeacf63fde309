"""Compute corpus-wide n-gram counts for every token position in every document.

Documents are stored in token blocks. Each block sends its distinct n-grams, with their counts in
its own training documents, to the shards that own their hashes. Each shard sums the partial counts
and returns the totals. Even the most frequent n-gram is therefore sent only once per block, no
count is pruned, and no table is broadcast. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id

from chargemart.llm.arrays import (
    iter_blocks,
    get_byte_buffers,
    run_start_mask,
    dictionary_encode_by_frequency,
    hash_words,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    compress_codes,
    run_offsets,
    iter_slices,
    to_binary,
    decompress_codes,
)
from chargemart.llm.frames import select_id_and_text, stored
from chargemart.operators.relational import union_all

BLOCK_BYTES = 6 << 20
TOKENS_PER_SHARD = 1 << 20

# Sentinel tokens for document boundaries, used in place of word hashes.
_BEGIN, _END = 1, 2
_BLOCK_SCHEMA = """doc_ids array<long>, is_training array<boolean>, lengths array<long>,
    n_tokens long, train_tokens long, train_docs long, vocabulary binary, codes binary"""
_REQUEST_SCHEMA = "shard long, block long, ngrams binary, counts binary"
_RESPONSE_SCHEMA = (
    "asker long, shard long, width long, totals binary, n_first_seen long"
)


@dataclass(frozen=True)
class TokenBlock:
    """Concatenated tokens for a batch of documents, each terminated by an end token."""

    doc_ids: pa.Array
    is_training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> TokenBlock:
        vocabulary = np.frombuffer(rows["vocabulary"][row_index].as_py(), np.uint64)
        return cls(
            rows["doc_ids"][row_index].values,
            np.array(rows["is_training"][row_index].values),
            np.array(rows["lengths"][row_index].values),
            vocabulary[decompress_codes(rows["codes"][row_index].as_py())],
        )

    def before(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one position within each document, starting with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def sorted_ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams sorted by hash, along with their end positions."""
        ngrams = mix64(self.tokens)
        for _ in range(n - 1):
            ngrams = mix64(self.before(ngrams, _BEGIN) + self.tokens)
        # Sorting hashes with the position packed into their low bits is much faster than argsort.
        bits = len(ngrams).bit_length()
        packed = np.sort(
            ngrams >> bits << bits | np.arange(len(ngrams), dtype=np.uint64)
        )
        positions = (packed & ((1 << bits) - 1)).view(np.int64)
        return ngrams[positions], positions


@dataclass(frozen=True)
class PositionCounts:
    """Counts of the n-gram at each position, in the training corpus and in its own document."""

    corpus: np.ndarray
    document: np.ndarray


@dataclass(frozen=True)
class CountedCorpus:
    blocks: DataFrame
    answers: DataFrame
    order: int
    train_docs: int
    train_tokens: int
    vocabulary_size: int

    def map_blocks(
        self, func: Callable[[TokenBlock, list[PositionCounts]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts for every order, starting with unigrams."""
        orders = range(1, self.order + 1)

        def apply_to_block(rows: pa.Table, response_table: pa.Table) -> pa.Table:
            block = TokenBlock.of(rows)
            responses = response_table.sort_by("shard").to_pylist()
            return func(
                block, [_get_position_counts(block, n, responses) for n in orders]
            )

        cogrouped = self.blocks.groupBy("block").cogroup(self.answers.groupBy("asker"))
        return cogrouped.applyInArrow(apply_to_block, schema)


def count_ngrams(
    docs: DataFrame, is_training: Column, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Count the n-grams up to ``order`` in the training documents, for use in all documents."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_tokenize, iter_blocks(batches, block_bytes))

    texts = select_id_and_text(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    )
    tokenized = texts.mapInArrow(tokenize, _BLOCK_SCHEMA)
    blocks = stored(tokenized.withColumn("block", monotonically_increasing_id()))
    sums = blocks.agg(
        count("*"), *map(F.sum, ["n_tokens", "train_docs", "train_tokens"])
    ).first()
    n_blocks, n_tokens, train_docs, train_tokens = (value or 0 for value in sums)
    n_shards = max(n_tokens // TOKENS_PER_SHARD, n_blocks)
    # The highest order has the largest shuffle, so run it first, while storage usage is lowest.
    responses = [
        stored(_aggregate_shard_counts(blocks, n, n_shards)).withColumn("n", lit(n))
        for n in range(order, 0, -1)
    ]
    vocabulary_size = responses[-1].agg(F.sum("n_first_seen")).first()[0] or 0
    return CountedCorpus(
        blocks, union_all(responses), order, train_docs, train_tokens, vocabulary_size
    )


def _tokenize(rows: pa.Table) -> pa.RecordBatch:
    words, counts = map(
        np.concatenate, zip(*map(hash_words, iter_slices(rows["text"])))
    )
    tokens = np.insert(words, np.cumsum(counts), _END)
    vocabulary, codes = dictionary_encode_by_frequency(pa.chunked_array([tokens]))
    lengths = counts + 1
    is_training = rows["is_training"].to_numpy()
    columns = {
        "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "is_training": [is_training],
        "lengths": [lengths],
        "n_tokens": [lengths.sum()],
        "train_tokens": [lengths[is_training].sum()],
        "train_docs": [is_training.sum()],
        "vocabulary": [vocabulary.to_numpy().tobytes()],
        "codes": [compress_codes(codes)],
    }
    return pa.record_batch(columns)


def _aggregate_shard_counts(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    def generate_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                yield _build_count_requests(
                    TokenBlock.of(batch, row_index), block_id, n, n_shards
                )

    return (
        blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_build_count_responses, _RESPONSE_SCHEMA)
    )


def _build_count_requests(
    block: TokenBlock, block_id: int, n: int, n_shards: int
) -> pa.RecordBatch:
    """Range-partition a block's counts by hash, so the responses align with its sorted n-grams."""
    ngrams, positions = block.sorted_ngrams(n)
    run_starts = np.flatnonzero(run_start_mask(ngrams))
    is_training = np.repeat(block.is_training, block.lengths)[positions]
    shards = ((ngrams[run_starts] >> 32) * n_shards >> 32).view(np.int64)
    bounds = run_offsets(shards)
    columns = {
        "shard": shards[bounds[:-1]],
        "block": np.full(len(bounds) - 1, block_id),
        "ngrams": to_binary(ngrams[run_starts], bounds),
        "counts": to_binary(
            np.add.reduceat(is_training, run_starts, dtype=np.uint32), bounds
        ),
    }
    return pa.record_batch(columns)


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and return the totals in the smallest dtype that fits.

    The first row also holds the shard's number of distinct n-grams seen in training.
    """
    ngrams, offsets = get_byte_buffers(questions["ngrams"])
    codes = pa.array(ngrams.view(np.uint64)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        codes, weights=get_byte_buffers(questions["counts"])[0].view(np.uint32)
    )
    totals = totals.astype(np.min_scalar_type(int(totals.max())))
    columns = {
        "asker": questions["block"],
        "shard": questions["shard"],
        "width": np.full(len(questions), totals.itemsize),
        "totals": to_binary(totals[codes], offsets // 8),
        "n_first_seen": (np.arange(len(questions)) == 0) * np.count_nonzero(totals),
    }
    return pa.table(columns)


def _get_position_counts(
    block: TokenBlock, n: int, responses: list[dict]
) -> PositionCounts:
    shard_totals = [
        np.frombuffer(row["totals"], f"u{row['width']}")
        for row in responses
        if row["n"] == n
    ]
    ngrams, positions = block.sorted_ngrams(n)
    is_new_ngram = run_start_mask(ngrams)
    corpus_counts = np.empty(len(ngrams), np.int64)
    doc_counts = np.empty(len(ngrams), np.int32)
    corpus_counts[positions] = np.concatenate(shard_totals)[np.cumsum(is_new_ngram) - 1]
    run_starts = np.flatnonzero(
        is_new_ngram
        | run_start_mask(lengths_to_parent_indices(block.lengths)[positions])
    )
    run_lengths = np.diff(run_starts, append=len(ngrams))
    doc_counts[positions] = np.repeat(run_lengths, run_lengths)
    return PositionCounts(corpus_counts, doc_counts)
