"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored by slot, one bit
per language, so the bitwise AND of an n-gram's slots gives all languages that contain it. The
predicted language is the one with the highest hit rate over a text, after correcting for its
filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)

from chargemart.llm.arrays import (
    iter_blocks,
    lengths_to_offsets,
    run_offsets,
    iter_slices,
)
from chargemart.llm.frames import wrap_in_struct, sanitize_text

UNDETERMINED = "und"
MAX_ORDER = 5
SLOT_BITS = 22
NUM_PROBES = 2
# N-grams need a relative frequency of at least 1 / FILTER_CAPACITY within a language, which caps
# each filter at this many entries.
FILTER_CAPACITY = 1_000_000
# The filters are shipped to every executor and take 0.5 MB per language.
MAX_LANGUAGES = 512

_WINDOW_SIZE = 1 << 15
# Shorter n-grams are too common to discriminate between languages that share an alphabet.
_MIN_INFORMATIVE_ORDER = 3
# Pseudocount of hits added to the strict score, so a few rare words cannot get a text rejected.
_SCORE_SMOOTHING = 5
# First code point of the East Asian scripts, where one character is a syllable or a word.
_FIRST_IDEOGRAPH = 0x2E80
_TRAINING_BLOCK_BYTES = 1 << 20
# Odd 64-bit multiplier derived from the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    ``masks[p, slot]`` holds that slot's bits for languages ``8 * p`` to ``8 * p + 7``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column | str, strict: bool = False) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, the n-gram hit rate.

        Texts are never truncated. The result is ``und`` with score 0 if the text is null or has no
        letters, or if no languages were fitted. Ties go to the more frequent language.

        ``strict`` adds ``strict_score``, the best hit rate over informative n-grams: those with
        three or more characters, and all East Asian ones. A text that only shares an alphabet with
        a known language gets a low strict score.
        """

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_table = _build_letter_table()
            for texts in batches:
                chunks = iter_slices(texts)
                yield pa.concat_arrays(
                    [self._decide(chunk, letter_table, strict) for chunk in chunks]
                )

        schema = "lang string, score double" + (
            ", strict_score double" if strict else ""
        )
        predict_udf = arrow_udf(predict_batches, schema)
        # Mark as nondeterministic so the optimizer does not evaluate the UDF again for a filter.
        return predict_udf.asNondeterministic()(sanitize_text(text))

    def _decide(
        self, texts: pa.Array, letter_table: np.ndarray, strict: bool
    ) -> pa.Array:
        hit_rates, ngram_counts = self._shares(texts, letter_table, telling_only=False)
        scores = np.column_stack([hit_rates, np.where(ngram_counts == 0, 2, -1)])
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(
            scores.argmax(axis=1)
        )
        fields = {
            "lang": predicted_langs,
            "score": pa.array(hit_rates.max(axis=1, initial=0)),
        }
        if strict:
            strict_rates, strict_counts = self._shares(
                texts, letter_table, telling_only=True
            )
            smoothed_hits = (
                strict_rates.max(axis=1, initial=0) * strict_counts + _SCORE_SMOOTHING
            )
            fields["strict_score"] = pa.array(
                smoothed_hits / (strict_counts + _SCORE_SMOOTHING)
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _shares(
        self, texts: pa.Array, letter_table: np.ndarray, telling_only: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        hits, ngram_counts = self._popcounts(texts, letter_table, telling_only)
        fp_rates = self.false_positive_rates
        hit_rates = np.clip(
            (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (1 - fp_rates),
            0,
            1,
        )
        return hit_rates, ngram_counts

    def _popcounts(
        self, texts: pa.Array, letter_table: np.ndarray, telling_only: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hits per language and its total n-gram count."""
        bit_table = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.zeros((len(texts), len(self.masks), 8), np.int64)
        ngram_counts = np.zeros(len(texts), np.int64)
        for text_indices, grams in _iter_ngram_hashes(
            texts, letter_table, telling_only
        ):
            start, end = text_indices[0], text_indices[-1] + 1
            ngram_counts[start:end] += np.diff(
                np.searchsorted(text_indices, np.arange(start, end + 1))
            )
            bin_offsets, slots = (text_indices - start) << 8, _probe_slots(grams)
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce(
                    [masks.take(probe) for probe in slots]
                )
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=(end - start) << 8
                )
                hits[start:end, plane] += mask_counts.reshape(-1, 256) @ bit_table
        return hits.reshape(len(texts), -1)[:, : len(self.languages)], ngram_counts


def fit_language_filters(
    labelled: DataFrame, documents_per_language: int = 2000, min_ratio: float = 0.3
) -> LanguageFilters:
    """Fit a Bloom filter for each non-null ``lang`` from the ``text`` of its rows.

    Languages with more than ``documents_per_language`` distinct texts are downsampled by text hash
    to about that many. Duplicate texts count once and empty texts are dropped. An n-gram is added
    to a language's filter if its frequency in that language is at least ``min_ratio`` of its
    maximum across languages, which filters out noise from quotations and mislabelled documents.
    """
    docs = labelled.select(col("lang").cast("string"), sanitize_text().alias("text"))
    docs = docs.filter("lang IS NOT NULL AND text != ''").withColumn(
        "draw", xxhash64("text")
    )
    doc_counts = docs.groupBy("lang").agg(count_distinct("draw").alias("n"))
    doc_counts = doc_counts.orderBy(desc("n"), "lang").take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    masks = np.zeros((-(-len(doc_counts) // 8), 1 << SLOT_BITS), np.uint8)
    false_positive_rates = np.zeros(len(doc_counts))
    languages = [row.lang for row in doc_counts]
    if languages:
        language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
        sample_rate = get(
            lit([documents_per_language / row.n for row in doc_counts]), language_index
        )
        sample = docs.filter(pmod("draw", lit(2**40)) / 2**40 < sample_rate)
        sample = sample.select(language_index.alias("language"), "text").distinct()
        grouped_ngrams = _select_typical_ngrams(sample, min_ratio).groupBy("language")
        for language, packed_bits in grouped_ngrams.applyInArrow(
            _build_bloom_filter, "language int, bits binary"
        ).collect():
            bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
            masks[language // 8] |= bits << (language % 8)
            false_positive_rates[language] = bits.mean() ** NUM_PROBES
    return LanguageFilters(languages, masks, false_positive_rates)


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows that score at least ``min_score``, and set ``lang`` to the predicted language.

    Unless a row's existing label matches the prediction, its strict score must also reach
    ``min_score``. This drops texts that only share an alphabet with a known language. Texts with
    no letters are also dropped. All other columns are preserved, regardless of their names.
    """
    scored = wrap_in_struct(docs, filters.predict("text", strict=True).alias("found"))
    is_accepted = (col("found.lang") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    existing_label = (
        col("row.lang").cast("string") if "lang" in docs.columns else lit(None)
    )
    is_accepted &= col("found.lang").eqNullSafe(existing_label) | (
        col("found.strict_score") >= min_score
    )
    relabelled = col("row").withField("lang", col("found.lang"))
    return scored.filter(is_accepted).select(relabelled.alias("row")).select("row.*")


def _select_typical_ngrams(sample: DataFrame, min_ratio: float) -> DataFrame:
    partial_counts = sample.sortWithinPartitions("language").mapInArrow(
        _count_ngrams, "language int, gram long, n long"
    )
    counts = partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequencies = counts.join(totals, "language").withColumn(
        "share", col("n") / col("total")
    )
    frequent = frequencies.filter(col("share") >= 1 / FILTER_CAPACITY)
    with_max_frequency = frequent.withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    return with_max_frequency.filter(col("share") >= min_ratio * col("highest")).select(
        "language", "gram"
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for block in iter_blocks(batches, _TRAINING_BLOCK_BYTES):
        languages = block["language"].to_numpy()
        for start, end in pairwise(run_offsets(languages)):
            hash_chunks = [
                grams
                for _, grams in _iter_ngram_hashes(
                    block["text"][start:end], letter_table
                )
            ]
            if hash_chunks:
                grams, counts = np.unique(
                    np.concatenate(hash_chunks).view(np.int64), return_counts=True
                )
                language = np.full(len(grams), languages[start])
                yield pa.record_batch(
                    {"language": language, "gram": grams, "n": counts}
                )


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << SLOT_BITS, bool)
    bits[np.concatenate(_probe_slots(grams["gram"].to_numpy().view(np.uint64)))] = True
    return pa.table(
        {"language": grams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def _probe_slots(grams: np.ndarray) -> list[np.ndarray]:
    """Return the slot indices for each probe, taken from successive high bits of the hashes."""
    shifted = (grams << (probe * SLOT_BITS) for probe in range(NUM_PROBES))
    return [(bits >> (64 - SLOT_BITS)).view(np.int64) for bits in shifted]


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, ord(" "))


def _iter_ngram_hashes(
    texts: pa.Array, letter_table: np.ndarray, telling_only: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices (ascending) and n-gram hashes, one window at a time.

    N-grams come from lowercased words padded with a space on each side, and never span two words.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer(
        "".join([*padded, " " * MAX_ORDER]).encode("utf-32-le"), np.uint32
    )
    for start in range(0, offsets[-1], _WINDOW_SIZE):
        size = min(_WINDOW_SIZE, offsets[-1] - start)
        window = letter_table.take(
            code_points[start : start + size + MAX_ORDER]
        ).astype(np.uint64)
        is_letter = window != ord(" ")
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets, start, start + size))
        )
        grams = np.zeros(size, np.uint64)
        for last_pos in range(MAX_ORDER):
            grams = (
                grams ^ (grams >> 29) ^ window[last_pos : last_pos + size]
            ) * _HASH_MULTIPLIER
            if last_pos < 2:
                in_one_word = is_letter[:size] | is_letter[last_pos : last_pos + size]
            else:
                in_one_word &= is_letter[last_pos - 1 : last_pos - 1 + size]
            ngram_starts = np.flatnonzero(in_one_word)
            if telling_only and last_pos + 1 < _MIN_INFORMATIVE_ORDER:
                max_code_points = np.maximum(
                    window.take(ngram_starts), window.take(ngram_starts + last_pos)
                )
                ngram_starts = ngram_starts[max_code_points >= _FIRST_IDEOGRAPH]
            if len(ngram_starts):
                yield text_indices.take(ngram_starts), grams.take(ngram_starts)
