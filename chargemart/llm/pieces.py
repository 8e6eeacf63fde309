"""SentencePiece encoding using a lookup table of distinct chunks, and decoding.

If no piece contains a whitespace marker after another character, a text can be split before every
run of markers, and each resulting *chunk* is tokenized independently of its context. Encoding has
three stages:

1. Dictionary-encode each block of documents into its distinct chunks and a chunk index for every
   position.
2. Hash-partition the chunks into shards, which tokenize each distinct chunk in the corpus once.
   Even the most frequent word is sent only once per block, which avoids shard skew.
3. Shuffle the token ids back to their block and join them to the chunk positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from chargemart.llm.arrays import (
    iter_blocks,
    get_byte_buffers,
    dictionary_encode_by_frequency,
    hash_spans,
    lengths_to_offsets,
    compress_codes,
    run_offsets,
    iter_slices,
    to_binary,
    decompress_codes,
)
from chargemart.llm.frames import select_id_and_text

SPACE_MARKER = "▁"
BLOCK_BYTES = 16 << 20
TEXT_BYTES_PER_SHARD = 8 << 20

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_CHUNKS_PER_CALL = 20_000
_CHUNKS_PER_BATCH = 200_000
_IDS_TYPE = pa.list_(pa.int32())
# Each row holds either a block layout keyed by block (negative address) or chunks keyed by shard.
_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "block": pa.int64(),
        "chunks": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "chunks_per_doc": pa.binary(),
        "chunk_at_position": pa.binary(),
        "shard_of_chunk": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "recipient": pa.int64(),
        "shard": pa.int64(),
        "n_ids": _IDS_TYPE,
        "ids": pa.binary(),
    }
)
_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": _IDS_TYPE})


def encode(
    docs: DataFrame,
    model_path: str,
    block_bytes: int = BLOCK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` for each input row, without BOS or EOS tokens.

    ``with_decoded`` adds the same column as ``decode`` without a second round trip to Python.
    The ids match the ``sentencepiece`` library for texts and words of any length. Null and empty
    texts produce no ids. Document ids may be null or duplicated. Empty input gives empty output.
    Other columns are ignored. Raises ``ValueError`` if the model has pieces that span words or
    normalises its input beyond marking spaces.
    """
    model = _load_model(model_path)
    _require_independent_chunks(model)
    schema = (
        _ENCODED_SCHEMA.append(pa.field("decoded", pa.string()))
        if with_decoded
        else _ENCODED_SCHEMA
    )
    texts = select_id_and_text(docs)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = text_bytes // min(TEXT_BYTES_PER_SHARD, block_bytes) + 1

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_blocks(batches, block_bytes), first_block_id
        ):
            yield from _split_block(block, ~block_id, n_shards)
            pa.default_memory_pool().release_unused()

    def segment_shard(messages: pa.Table) -> pa.Table:
        return _segment_shard(messages, model)

    def assemble_block(messages: pa.Table, responses: pa.Table) -> pa.Table:
        # Workers are reused, so Arrow would otherwise retain buffers from earlier blocks.
        pa.default_memory_pool().release_unused()
        batches = _join_by_position(messages, responses, _id_type(model))
        if with_decoded:
            batches = (
                batch.append_column("decoded", _decode(batch["ids"], model))
                for batch in batches
            )
        return pa.Table.from_batches(batches, schema)

    # Sorting keeps block boundaries deterministic across task retries. The shard and block stages
    # reuse the same shuffle output, so the texts are split only once.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    messages = sorted_texts.mapInArrow(
        split_partition, from_arrow_schema(_MESSAGE_SCHEMA)
    ).groupBy("address")
    responses = messages.applyInArrow(
        segment_shard, from_arrow_schema(_RESPONSE_SCHEMA)
    ).groupBy("recipient")
    return messages.cogroup(responses).applyInArrow(
        assemble_block, from_arrow_schema(schema)
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the SentencePiece decoding of ``ids``.

    Null or empty arrays decode to an empty string, and null elements are skipped.
    """
    model = _load_model(model_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, model)

    ids = coalesce(col("ids").cast("array<int>"), array())
    return encoded.withColumn("decoded", arrow_udf(decode_batch, "string")(ids))


def _load_model(model_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=Path(model_path).read_bytes())


def _decode(id_lists: pa.Array, model: SentencePieceProcessor) -> pa.Array:
    texts = (
        model.decode(ids.values.drop_null().to_numpy().tolist()) for ids in id_lists
    )
    return pa.array(texts, pa.string(), size=len(id_lists))


def _id_type(model: SentencePieceProcessor) -> np.dtype:
    return np.min_scalar_type(model.get_piece_size())


def _require_independent_chunks(model: SentencePieceProcessor) -> None:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
        raise ValueError("the model has pieces that span words")
    # Cover what normalisers typically change: spaces, case, tabs and compatibility characters.
    probe = " A  b\tﬁ① "
    if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError("the model normalises its input")


def _split_block(
    block: pa.Table, address: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    chunks, counts = zip(*map(_split_into_chunks, iter_slices(block["text"])))
    distinct_chunks, codes = dictionary_encode_by_frequency(pa.chunked_array(chunks))
    data, offsets = get_byte_buffers(distinct_chunks)
    shards = (hash_spans(data, offsets[:-1], offsets[1:]) % n_shards).astype(np.int64)
    yield _build_message_batch(
        address=[address],
        doc_ids=[block["doc_id"].to_pylist()],
        chunks_per_doc=[compress_codes(np.concatenate(counts))],
        chunk_at_position=[compress_codes(codes)],
        shard_of_chunk=[compress_codes(shards)],
    )
    order = np.argsort(shards, kind="stable")
    shard_offsets = run_offsets(shards[order])
    chunks_by_shard = pa.ListArray.from_arrays(
        shard_offsets, distinct_chunks.take(order)
    )
    yield _build_message_batch(
        address=shards[order[shard_offsets[:-1]]],
        block=np.full(len(chunks_by_shard), address),
        chunks=pc.binary_join(chunks_by_shard, _SEPARATOR),
    )


def _split_into_chunks(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks and the chunk count per text.

    Markers are represented as spaces, and one is prepended to each non-empty text.
    """
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
    )
    data, offsets = get_byte_buffers(pc.if_else(pc.equal(texts, ""), "", prefixed))
    is_start = np.append(data == ord(" "), True)
    is_start[1:] &= data != ord(" ")
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary(data, starts), np.diff(np.searchsorted(starts, offsets))


def _build_message_batch(**columns: object) -> pa.RecordBatch:
    nulls = [None] * len(columns["address"])
    return pa.record_batch(
        [columns.get(name, nulls) for name in _MESSAGE_SCHEMA.names],
        schema=_MESSAGE_SCHEMA,
    )


def _segment_shard(messages: pa.Table, model: SentencePieceProcessor) -> pa.Table:
    if messages["address"][0].as_py() < 0:
        return _RESPONSE_SCHEMA.empty_table()
    chunks_by_block = pc.split_pattern(messages["chunks"].combine_chunks(), _SEPARATOR)
    dict_encoded = chunks_by_block.flatten().dictionary_encode()
    id_lookup = pa.concat_arrays(
        _segment_chunks(
            dict_encoded.dictionary[start : start + _CHUNKS_PER_CALL], model
        )
        for start in range(0, len(dict_encoded.dictionary), _CHUNKS_PER_CALL)
    )
    ids_per_chunk = id_lookup.take(dict_encoded.indices)
    n_ids = pa.ListArray.from_arrays(
        chunks_by_block.offsets, ids_per_chunk.value_lengths()
    )
    block_offsets = ids_per_chunk.offsets.take(chunks_by_block.offsets).to_numpy()
    ids = to_binary(
        ids_per_chunk.values.to_numpy().astype(_id_type(model)), block_offsets
    )
    return pa.table(
        [messages["block"], messages["address"], n_ids, ids], schema=_RESPONSE_SCHEMA
    )


def _segment_chunks(chunks: pa.Array, model: SentencePieceProcessor) -> pa.Array:
    """Return the token ids for each chunk.

    The leading marker is stripped because the model adds it back. A marker-only chunk would
    encode to nothing, so it is mapped to the marker's id explicitly.
    """
    words = [chunk[1:].decode() for chunk in chunks.to_pylist()]
    marker_ids = [model.piece_to_id(SPACE_MARKER)]
    return pa.array(
        [ids or marker_ids for ids in model.encode(words, num_threads=1)], _IDS_TYPE
    )


def _join_by_position(
    messages: pa.Table, responses: pa.Table, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    if messages["address"][0].as_py() >= 0:
        return
    chunks_per_doc, chunk_at_position, shard_of_chunk = (
        decompress_codes(messages[name][0].as_py())
        for name in ("chunks_per_doc", "chunk_at_position", "shard_of_chunk")
    )
    responses = responses.sort_by("shard")
    n_ids = responses["n_ids"].combine_chunks().flatten().to_numpy()
    if len(n_ids) != len(shard_of_chunk):
        raise RuntimeError("the documents changed while they were being encoded")
    ids = get_byte_buffers(responses["ids"])[0].view(id_type).astype(np.int32)
    id_lookup = pa.ListArray.from_arrays(lengths_to_offsets(n_ids), ids)
    row_of_chunk = np.argsort(np.argsort(shard_of_chunk, kind="stable"))
    starts = lengths_to_offsets(chunks_per_doc)
    for first, end in pairwise(run_offsets(starts[:-1] // _CHUNKS_PER_BATCH)):
        ids_per_chunk = id_lookup.take(
            row_of_chunk[chunk_at_position[starts[first] : starts[end]]]
        )
        doc_offsets = ids_per_chunk.offsets.take(
            starts[first : end + 1] - starts[first]
        )
        ids_per_doc = pa.ListArray.from_arrays(doc_offsets, ids_per_chunk.values)
        yield pa.record_batch(
            [messages["doc_ids"][0].values[first:end], ids_per_doc],
            schema=_ENCODED_SCHEMA,
        )
