"""Detection and masking of personally identifiable information (PII).

Regular expressions detect fixed-format PII. A skip-chain conditional random field (CRF) detects
names, secrets and accounts, which can only be identified from context. Mentions of the same word
share evidence, so a name introduced once as "Dr. Example" is detected throughout the document.
Each document is labelled in full within a single task, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from chargemart.llm.arrays import run_start_mask, iter_slices
from chargemart.llm.frames import select_id_and_text, sanitize_text
from chargemart.llm.pii_examples import (
    Example,
    generate_examples,
    generate_cue_examples,
)
from chargemart.llm.pii_patterns import Span, find_pattern_spans
from chargemart.llm.pii_tokens import MentionFinder, TokenMentions
from chargemart.llm.skip_chain import SkipChainCrf, fit_crf

LABELS = ["other", "name", "secret", "account"]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def fit_tagger(examples: Sequence[Example]) -> SkipChainCrf:
    """Train a tagger on texts labelled with ``(kind, start, end)`` spans of kinds in ``LABELS``."""
    mentions = MentionFinder().find([text for text, _ in examples])
    doc_offsets = np.searchsorted(mentions.owners, np.arange(len(examples) + 1))
    labels = np.zeros(len(mentions.owners), np.int64)
    for (_, spans), first, last in zip(examples, doc_offsets, doc_offsets[1:]):
        starts = mentions.starts[first:last]
        for kind, start, end in spans:
            labels[first:last][(start <= starts) & (starts < end)] = LABELS.index(kind)
    return fit_crf(mentions.graph, labels, len(LABELS))


def bootstrap_tagger(
    docs: DataFrame,
    sample_documents: int = 600,
    sample_bytes: int = 2000,
    seed: int = 1,
) -> SkipChainCrf:
    """Train a tagger without labelled data by injecting synthetic PII into a corpus sample.

    The sample has at most ``sample_documents`` texts, of at most ``sample_bytes`` each.
    """
    texts = docs.select(sanitize_text().alias("text"))
    short_texts = texts.filter(octet_length("text") <= sample_bytes)
    sample_key = xxhash64("text", lit(seed)) / 2.0**64 + 0.5
    # Pre-filter with oversampling so that each partition does not return a full-size sample.
    fraction = (
        2
        * sample_documents
        / max(short_texts.agg(approx_count_distinct("text")).first()[0], 1)
    )
    sample = (
        short_texts.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key)
        .take(sample_documents)
    )
    examples = generate_examples([row.text for row in sample], sample_documents, seed)
    return fit_tagger([*examples, *generate_cue_examples(4 * sample_documents, seed)])


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, min_probability: float = 0.6
) -> DataFrame:
    """Detect PII and return ``doc_id``, ``text`` and ``spans`` for each input row.

    ``spans`` is an array of ``kind, start, end`` structs. Offsets are in code points, with the end
    exclusive. Spans are ordered by kind (email, ip, card, phone, name, secret, account) and then
    by start. Regex spans are always kept, and tagger spans never overlap them.

    Null text is treated as empty and has no spans. Texts of any length are searched in full. Ids
    may be null or duplicated. Empty input gives empty output. Other columns are ignored.
    """

    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = MentionFinder()
        for batch in batches:
            spans_per_doc = []
            for batch_slice in iter_slices(batch):
                texts = batch_slice.to_pylist()
                spans_per_doc += _detect_spans(
                    texts, finder.find(texts), tagger, min_probability
                )
            yield pa.array(spans_per_doc, _SPANS_TYPE)

    spans_udf = arrow_udf(find_spans, from_arrow_type(_SPANS_TYPE))
    return select_id_and_text(docs).withColumn("spans", spans_udf("text"))


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans merge and use the first span's kind."""

    def mask_batch(texts: pa.Array, spans_per_doc: pa.Array) -> pa.Array:
        return pa.array(
            [*map(_mask_text, texts.to_pylist(), spans_per_doc.to_pylist())],
            pa.string(),
        )

    return arrow_udf(mask_batch, "string")(sanitize_text(text), spans)


def _mask_text(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _detect_spans(
    texts: list[str],
    mentions: TokenMentions,
    tagger: SkipChainCrf,
    min_probability: float,
) -> list[list[Span]]:
    spans_per_doc = [find_pattern_spans(text) for text in texts]
    marginals = tagger.marginals(mentions.graph)
    labels = np.where(
        1 - marginals[0] >= min_probability, marginals[1:].argmax(axis=0) + 1, 0
    )
    doc_offsets = np.searchsorted(mentions.owners, np.arange(len(texts) + 1))
    for spans, first, last in zip(spans_per_doc, doc_offsets, doc_offsets[1:]):
        for _, start, end in spans:
            n_before = np.searchsorted(mentions.ends[first:last], start, "right")
            labels[
                first
                + n_before : first
                + np.searchsorted(mentions.starts[first:last], end)
            ] = 0
    first_nodes = np.flatnonzero(run_start_mask(labels) | ~mentions.adjoins)
    last_nodes = np.append(first_nodes, len(labels))[1:] - 1
    for label, kind in enumerate(LABELS[1:], 1):
        has_label = labels[first_nodes] == label
        for first, last in zip(first_nodes[has_label], last_nodes[has_label]):
            span = kind, mentions.starts[first], mentions.ends[last]
            spans_per_doc[mentions.owners[first]].append(span)
    return spans_per_doc
