"""Shingling, MinHash signatures and executor-side similarity comparisons."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa

from chargemart.llm.arrays import (
    get_byte_buffers,
    iter_groups,
    hash_words,
    mix64,
    lengths_to_offsets,
    iter_slices,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, signature binary"
CANDIDATE_SCHEMA = "doc_id long, block long"
EDGE_SCHEMA = "doc_id long, other_id long"

# Shingles per chunk passed to all hash functions, sized so the products fit in the CPU cache.
_STRIDE = 256
_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair at the threshold shares no band with probability at most ``miss_rate``, and the same
    bound applies to failing the signature check. Both probabilities fall fast as similarity rises.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.threshold_percent < 100
        ):
            raise ValueError(
                "sizes must be positive and the threshold between 0 and 100"
            )

    @property
    def bands(self) -> int:
        band_match_prob = (self.threshold_percent / 100) ** self.band_rows
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values for a pair to reach exact verification."""
        n = self.bands * self.band_rows
        p = self.threshold_percent / 100
        cumulative_prob = 0.0
        for k in range(n):
            log_prob = (
                math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log1p(-p)
            )
            cumulative_prob += math.exp(log_prob)
            if cumulative_prob > self.miss_rate:
                return k
        return n

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        for chunk in iter_slices(texts):
            words, counts = hash_words(chunk)
            for start, end in pairwise(lengths_to_offsets(counts).tolist()):
                width = max(min(self.shingle_words, end - start), 1)
                shingles = words[start : end - width + 1]
                for step in range(1, width):
                    shingles = (
                        mix64(shingles) + words[start + step : end - width + 1 + step]
                    )
                shingles = np.sort(shingles)
                yield np.append(
                    shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]
                )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``doc_id, text`` to ``SKETCH_SCHEMA`` rows, keeping one byte per MinHash value."""
        shape = (2, self.bands * self.band_rows)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 2**32, shape, np.uint32
        )
        multipliers |= 1
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in self.shingle_sets(batch["text"]):
                keys = mix64(shingles).astype(np.uint32)[:, None]
                min_hashes = np.full_like(multipliers, 2**32 - 1)
                for start in range(0, len(keys), _STRIDE):
                    hashes = keys[start : start + _STRIDE] * multipliers
                    hashes += offsets
                    np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
                sizes.append(len(shingles))
                digests.append(hashlib.sha256(shingles).digest())
                signatures.append(min_hashes.astype(np.uint8).tobytes())
            yield pa.record_batch(
                [batch["doc_id"], sizes, digests, signatures],
                names=["doc_id", "n_shingles", "set_digest", "signature"],
            )

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare signatures across components in each ``tile``; return ``CANDIDATE_SCHEMA`` rows.

        For each similar pair, the document in the smaller component is paired with the other's
        block. A pair collides in every ``band`` it shares, but is only counted in the first.
        """
        min_agreement = self.min_agreement
        candidates = (
            _find_tile_candidates(tile, min_agreement, self.band_rows)
            for tile in iter_groups(batches, "tile")
        )
        return _to_record_batches(chain.from_iterable(candidates), "block")

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify exact Jaccard similarity in each ``meeting`` group; return ``EDGE_SCHEMA`` rows.

        A group's targets (``is_host``) are already connected, so each probe gets at most one edge.
        """
        groups = iter_groups(batches, "meeting")
        return _to_record_batches(
            (edge for group in groups for edge in self._links(group)), "other_id"
        )

    def _links(self, group: pa.Table) -> Iterator[tuple[int, int]]:
        """Yield an edge from each probe to its first matching target. Targets must come first."""
        ids = group["doc_id"].to_pylist()
        shingle_sets = self.shingle_sets(group["text"])
        targets = [
            next(shingle_sets)
            for is_target in group["is_host"].to_pylist()
            if is_target
        ]
        sizes = np.array([len(target) for target in targets])
        starts = lengths_to_offsets(sizes)[:-1]
        vocab, inverse = np.unique(np.concatenate(targets), return_inverse=True)
        for probe_id, shingles in zip(ids[len(targets) :], shingle_sets):
            in_probe = (
                shingles.take(np.searchsorted(shingles, vocab), mode="clip") == vocab
            )
            overlap = np.add.reduceat(in_probe[inverse], starts, dtype=np.int64)
            is_similar = 100 * overlap >= self.threshold_percent * (
                sizes + len(shingles) - overlap
            )
            if is_similar.any():
                yield probe_id, ids[is_similar.argmax()]


def count_equal_minima(left: pa.Array, right: pa.Array) -> pa.Array:
    """Count the matching MinHash values in two signature columns, row by row."""
    return pa.array(
        (_to_signature_matrix(left) == _to_signature_matrix(right)).sum(axis=1)
    )


def _to_signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return get_byte_buffers(signatures)[0].reshape(len(signatures), -1)


def _find_tile_candidates(
    tile: pa.Table, min_agreement: int, band_rows: int
) -> set[tuple[int, int]]:
    ids, blocks, components, sizes = (
        tile[name].to_numpy()
        for name in ("doc_id", "block", "component", "component_size")
    )
    signatures = _to_signature_matrix(tile["signature"])
    is_member = tile["is_member"].to_numpy()
    band_start = tile["band"][0].as_py() * band_rows
    candidates = set()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        others = np.flatnonzero(is_member & (components != components[probe]))
        matches = signatures[others] == signatures[probe]
        is_similar = matches.sum(axis=1) >= min_agreement
        others = others[is_similar][
            ~_matching_bands(matches[is_similar, :band_start], band_rows).any(axis=1)
        ]
        wins_tiebreak = (sizes[others] == sizes[probe]) & (
            components[others] < components[probe]
        )
        is_target = (sizes[others] > sizes[probe]) | wins_tiebreak
        candidates.update(
            (ids[probe], block) for block in set(blocks[others[is_target]].tolist())
        )
        candidates.update(
            (doc_id, blocks[probe]) for doc_id in ids[others[~is_target]].tolist()
        )
    return candidates


def _matching_bands(matches: np.ndarray, band_rows: int) -> np.ndarray:
    """Return a per-row mask of the bands in which all MinHash values match."""
    return matches.reshape(len(matches), matches.shape[1] // band_rows, band_rows).all(
        axis=2
    )


def _to_record_batches(
    pairs: Iterable[tuple[int, int]], second_col: str
) -> Iterator[pa.RecordBatch]:
    for rows in batched(pairs, _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T), names=["doc_id", second_col]
        )
