"""Grid partitioning and per-tile matching for the subspace pigeonhole similarity join.

Two unit vectors with cosine similarity ``c`` have a squared distance of ``2 - 2c``. For any split
of their coordinates into blocks, at least one block contributes no more than its proportional
share of that distance. Rotated coordinates are quantized to integers, and the distance threshold
is widened by the worst-case rounding error. Block distances are then exact, so all tasks agree on
the first block in which a pair is within range.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa

from chargemart.llm.arrays import get_byte_buffers, lengths_to_offsets, to_binary

ASSIGNMENT_SCHEMA = (
    "node long, coordinates binary, homes array<long>, visits array<long>"
)
LINK_COUNT_SCHEMA = "node long, n_links long, vec_id long, other_id long"

# Dot products of scaled coordinates stay below 2**24, so they are exact in float32.
_SCALE = 1024
# A cell key packs the vector length, the block index and the cell's index in the block's grid.
_BLOCK_BITS, _GRID_BITS = 16, 30
MAX_LENGTH = 2**_BLOCK_BITS - 1
_ASSIGNMENT_BATCH_SIZE = 512
_PROBE_BATCH_SIZE = 96


@dataclass(frozen=True)
class Subspaces:
    """Blocks of ``block_dims`` rotated coordinates, each with a grid of about ``n_cells`` cells."""

    min_cosine: float
    block_dims: int
    n_cells: int
    seed: int

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign ``node, vector`` rows to grid cells, yielding ``ASSIGNMENT_SCHEMA`` batches.

        In each block, a vector has one home cell (``homes``) and probes the higher-numbered cells
        within range (``visits``). Two vectors within range are therefore compared exactly once
        in that block, in the higher-numbered of their home cells.
        """
        rotation = np.empty((0, 0))
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                if len(rotation) != length:
                    gaussian = np.random.default_rng(self.seed).standard_normal(
                        (length, length)
                    )
                    rotation = np.linalg.qr(gaussian).Q
                rows = batch.filter(lengths == length)
                for start in range(0, len(rows), _ASSIGNMENT_BATCH_SIZE):
                    yield self._placements(
                        rows[start : start + _ASSIGNMENT_BATCH_SIZE], rotation
                    )

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Range-join a tile's probes with its members and verify candidates by cosine similarity.

        To avoid duplicates, a pair is handled only by the first block in which it is within range.
        The result has ``LINK_COUNT_SCHEMA`` and holds each vector's link count and a spanning
        forest of the links, rather than every matching pair.
        """
        vectors = _normalize_rows(tile["vector"].combine_chunks())
        points = (
            get_byte_buffers(tile["coordinates"])[0]
            .view(np.int16)
            .reshape(vectors.shape)
        )
        nodes, copies, is_home = (
            tile[name].to_numpy() for name in ("node", "copies", "is_home")
        )
        probes, members = (
            np.flatnonzero(tile[flag]) for flag in ("is_probe", "is_member")
        )
        block_idx = tile["cell"][0].as_py() >> _GRID_BITS & MAX_LENGTH
        *prev_factors, (left, right) = (
            _range_factors(points[:, block], max_sq_dist)
            for block, max_sq_dist in self._blocks(vectors.shape[1])[: block_idx + 1]
        )
        right = right[members].T.copy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_batch = probes[start : start + _PROBE_BATCH_SIZE]
            mask = left[probe_batch] @ right <= 0
            rows, cols = mask.any(axis=1), mask.any(axis=0)
            probe_idx = probe_batch[rows]
            member_idx = members[cols]
            mask = mask[:, cols][rows]
            mask &= ~is_home[member_idx] | (nodes[probe_idx, None] < nodes[member_idx])
            for prev_left, prev_right in prev_factors:
                mask &= prev_left[probe_idx] @ prev_right[member_idx].T > 0
            if mask.any():
                mask &= vectors[probe_idx] @ vectors[member_idx].T >= self.min_cosine
                rows, cols = np.nonzero(mask)
                np.add.at(n_links, probe_idx[rows], copies[member_idx[cols]])
                np.add.at(n_links, member_idx[cols], copies[probe_idx[rows]])
                roots = _union_pairs(roots, probe_idx[rows], member_idx[cols])
        ids = tile["vec_id"].to_numpy()
        has_links = n_links > 0
        link_counts = {
            "node": nodes,
            "n_links": n_links,
            "vec_id": ids,
            "other_id": ids[roots],
        }
        return pa.table(link_counts).filter(has_links)

    def _blocks(self, length: int) -> list[tuple[slice, int]]:
        """Return each block's coordinate slice and squared distance threshold, in scaled units."""
        radius = math.sqrt(2 - 2 * self.min_cosine) * _SCALE + math.sqrt(length) + 1e-3
        ends = [
            min(start + self.block_dims, length)
            for start in range(0, length, self.block_dims)
        ]
        return [
            (slice(start, end), math.floor(radius**2 * (end - start) / length))
            for start, end in zip([0, *ends], ends)
        ]

    def _placements(
        self, batch: pa.RecordBatch, rotation: np.ndarray
    ) -> pa.RecordBatch:
        length = len(rotation)
        points = np.rint(_normalize_rows(batch["vector"]) @ rotation * _SCALE)
        homes, probe_rows, probe_cells = [], [], []
        for block_idx, (block, max_sq_dist) in enumerate(self._blocks(length)):
            prefix = (length << _BLOCK_BITS | block_idx) << _GRID_BITS
            grid = self._grid(block.stop - block.start, _SCALE / math.sqrt(length))
            home, point_idx, cells = _find_cells_in_range(
                points[:, block], grid, max_sq_dist
            )
            is_after_home = cells > home[point_idx]
            homes.append(prefix | home)
            probe_rows.append(point_idx[is_after_home])
            probe_cells.append(prefix | cells[is_after_home])
        probe_rows = np.concatenate(probe_rows)
        offsets = np.arange(len(batch) + 1)
        columns = {
            "node": batch["node"],
            "coordinates": to_binary(points.astype(np.int16).ravel(), offsets * length),
            "homes": pa.ListArray.from_arrays(
                offsets * len(homes), np.column_stack(homes).ravel()
            ),
            "visits": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(probe_rows, minlength=len(batch))),
                np.concatenate(probe_cells)[np.argsort(probe_rows, kind="stable")],
            ),
        }
        return pa.record_batch(columns)

    def _grid(self, dims: int, stddev: float) -> list[np.ndarray]:
        """Return per-axis bin edges that distribute random directions evenly across the cells."""
        n_bins = [1] * dims
        while math.prod(n_bins) < min(self.n_cells, 2 ** (_GRID_BITS - 1)):
            n_bins[n_bins.index(min(n_bins))] += 1
        quantile = NormalDist(0, stddev).inv_cdf
        return [np.rint([quantile(i / n) for i in range(1, n)]) for n in n_bins]


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors in float64, scaling by a power of two first to avoid overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _find_cells_in_range(
    points: np.ndarray, grid: list[np.ndarray], max_sq_dist: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's home cell and all (point index, cell) pairs within ``max_sq_dist``."""
    point_idx = np.arange(len(points))
    home = np.zeros_like(point_idx)
    cells = np.zeros_like(point_idx)
    sq_dist = np.zeros(len(points))
    for values, edges in zip(points.T, grid):
        lower = np.append(-np.inf, edges)
        upper = np.append(edges, np.inf)
        coords = values[point_idx, None]
        total_sq_dist = sq_dist[:, None] + (np.clip(coords, lower, upper) - coords) ** 2
        pair_idx, bin_idx = np.nonzero(total_sq_dist <= max_sq_dist)
        point_idx = point_idx[pair_idx]
        sq_dist = total_sq_dist[pair_idx, bin_idx]
        cells = cells[pair_idx] * len(lower) + bin_idx
        home = home * len(lower) + np.searchsorted(edges, values)
    return home, point_idx, cells


def _range_factors(
    points: np.ndarray, max_sq_dist: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``A, B`` where ``A @ B.T`` is the pairwise squared distance minus ``max_sq_dist``."""
    points = points.astype(np.float32)
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    ones = np.ones_like(sq_norms)
    return np.hstack([-2 * points, sq_norms - max_sq_dist, ones]), np.hstack(
        [points, ones, sq_norms]
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find, compressing every path to point at its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
