"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chargemart.llm import frames, jobs, near_dedup, sql
from chargemart.llm.minhash import MinHash, count_equal_minima
from chargemart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import samples
from tests.llm.samples import to_multiset, make_documents_df, generate_words


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = samples.split_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingled = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingled
        if shingles and doc_id is not None
    ]
    roots = samples.find_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * len(a | b)
    )
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in shingled
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["these", "three", "recur"])
    return words


def test_job_matches_reference_sql(spark, medium):
    expected = samples.query_row_counts(medium, "documents", sql.NEAR_COPY_GROUPS)
    assert to_multiset(jobs.minhash_near_dedup(spark, medium)) == expected


@pytest.mark.parametrize("width, pivots_tried", [(2, 2), (5, 2), (2, 0)])
def test_large_groups_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, width, pivots_tried
):
    limits = {"TILE_SIDE": 24, "BLOCK_SHINGLES": 900, "VISITORS_PER_MEETING": 10}
    for name, value in {**limits, "PIVOTS_TRIED": pivots_tried}.items():
        monkeypatch.setattr(near_dedup, name, value)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(width)
    original = generate_words(rng, 90)
    passage = generate_words(rng, 60)
    long_text = generate_words(rng, 400)
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 16 // width))
        for _ in range(200)
    ]
    texts += [passage + generate_words(rng, rng.randint(3, 25)) for _ in range(80)]
    texts += [long_text[start : start + 100] for start in range(0, 300, 9)]
    texts += [generate_words(rng, 30) for _ in range(50)]
    rng.shuffle(texts)
    rows = [(n - 100, " ".join(words)) for n, words in enumerate(texts)]
    expected = brute_force_dedup(rows, width)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 250
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows), MinHash(width))
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = samples.make_edge_case_rows() + [
        (200, "a b c d e"),
        (201, "A B C\nD E f"),
        (200, None),
        (201, " "),
        (210, "p q r s"),
        (211, "p q r s t"),
        (220, "X"),
        (221, "another"),
        (222, "without an id"),
        (223, "äöü straße İstanbul ǅ"),
    ]
    docs = samples.with_conflicting_columns(make_documents_df(spark, rows))
    expected = brute_force_dedup(rows, 2)
    assert [doc_id for doc_id, *_, is_kept in expected if not is_kept] == [
        201,
        201,
        220,
        221,
    ]
    assert to_multiset(find_near_duplicates(docs, MinHash(2))) == to_multiset(expected)
    deduped = drop_near_duplicates(docs, MinHash(2))
    assert deduped.columns == docs.columns and deduped.count() == len(rows) - 4


def test_signatures_estimate_jaccard_similarity_with_binomial_error():
    rng = random.Random(1)
    minhash = MinHash(shingle_words=1)
    word_lists = [[f"w{rng.random()}" for _ in range(100)] for _ in range(500)]

    def compute_signatures(start: int, end: int) -> pa.Array:
        texts = [" ".join(words[start:end]) for words in word_lists]
        [sketches] = minhash.sketch(
            [pa.record_batch({"doc_id": range(500), "text": texts})]
        )
        return sketches["signature"]

    agreement = np.array(
        count_equal_minima(compute_signatures(0, 90), compute_signatures(10, 100))
    )
    num_hashes = minhash.bands * minhash.band_rows
    assert agreement.mean() == pytest.approx(0.8 * num_hashes, rel=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 * num_hashes) ** 0.5, rel=0.15)
    assert agreement.min() > minhash.min_agreement


def test_cross_component_candidates_are_emitted_once_across_bands_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_SIDE", 8)
    minhash = MinHash()
    signature = bytes(minhash.bands * minhash.band_rows)
    component_rows = [(n, signature, 0, 100, n % 2) for n in range(100)]
    block_assignments = spark.createDataFrame(
        [*component_rows, (100, b"\x01" + signature[1:], 100, 1, 2)],
        "doc_id long, signature binary, component long, component_size long, block long",
    )
    members = block_assignments.selectExpr(
        "explode(sequence(0, 5)) AS bucket", "doc_id", "0 AS pivot"
    )
    members = members.filter("bucket > 0 OR doc_id < 100")
    monkeypatch.setattr(type(block_assignments), "distinct", lambda df: df)
    candidates = near_dedup._find_cross_component_candidates(
        members, block_assignments, minhash
    )
    assert to_multiset(candidates) == to_multiset([(100, 0), (100, 1)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
