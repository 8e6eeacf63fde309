"""NumPy and Arrow helpers for vectorized processing on executors.

Nested lists are stored as flat values plus the length of each list, so a task can process a
whole batch of texts without allocating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time; intermediate arrays are roughly 50 times this size.
SLICE_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def get_byte_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``values`` in an Arrow binary array, split at the element offsets."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def dictionary_encode_by_frequency(
    values: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return a dictionary sorted by descending frequency, and each value's index into it.

    Frequent values get small codes, which compress well.
    """
    encoded = values.dictionary_encode().combine_chunks()
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes), kind="stable")
    return encoded.dictionary.take(order), np.argsort(order).astype(np.int32)[codes]


def compress_codes(codes: np.ndarray) -> bytes:
    """Compress small integers with zstd, byte-shuffling to group the mostly zero high bytes."""
    byte_planes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress_codes(compressed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.flatten().view("<u4")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_chunks = (ends - starts + 7) >> 3
    first_chunk = lengths_to_offsets(n_chunks)[:-1]
    chunk_indices = np.arange(n_chunks.sum()) - np.repeat(first_chunk, n_chunks)
    byte_offsets = np.repeat(starts, n_chunks) + 8 * chunk_indices
    excess_bits = 8 * np.maximum(byte_offsets + 8 - np.repeat(ends, n_chunks), 0)
    chunk_hashes = mix64(
        (uint64_windows[byte_offsets] << excess_bits.astype(np.uint64))
        ^ mix64(chunk_indices)
    )
    return mix64(
        np.add.reduceat(chunk_hashes, first_chunk) + (ends - starts).astype(np.uint64)
    )


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes and the word count of each text.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    data, offsets = get_byte_buffers(texts)
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return hash_spans(lowercased, starts, ends), np.diff(
        np.searchsorted(starts, offsets)
    )


def iter_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[pa.Array | pa.ChunkedArray]:
    """Yield consecutive slices of whole texts; each exceeds ``SLICE_BYTES`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, end in pairwise(run_offsets(starts // SLICE_BYTES)):
        yield texts[start:end]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``block_bytes`` of ``text``, plus at most one row.

    Block boundaries depend on the rows and their order, not on the input batch boundaries.
    """

    def assign_block_ids() -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            # Add a per-row overhead, since empty texts also use memory.
            offsets = total_bytes + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + 32
            )
            total_bytes = offsets[-1]
            yield offsets[:-1] // block_bytes, batch

    return _regroup(assign_block_ids())


def iter_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per run of equal keys. Faster than ``applyInArrow`` for many tiny groups."""
    return _regroup((batch[key].to_numpy(), batch) for batch in batches)


def _regroup(
    keyed_batches: Iterable[tuple[np.ndarray, pa.RecordBatch]],
) -> Iterator[pa.Table]:
    runs = (
        (keys[start], batch[start:end])
        for keys, batch in keyed_batches
        for start, end in pairwise(run_offsets(keys))
    )
    for _, group in groupby(runs, itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])
