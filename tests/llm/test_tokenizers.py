"""Test SentencePiece encoding and decoding and BPE token counts against the reference libraries."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chargemart.cli import discover_jobs, main
from chargemart.llm import jobs, pieces
from chargemart.llm.token_counts import BytePairCounter, token_counts
from chargemart.llm.vocabularies import (
    BYTE_PAIR_VOCABULARY,
    SENTENCEPIECE_MODEL,
    get_tokenizer_path,
)
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    sha256,
    read_texts,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\r\t▁aeT'1.-é漢😀 ࢏",
    "the",
    "ing",
    "'s",
    "<|endoftext|>",
    "    ",
    "\r\n",
]


@pytest.fixture(scope="module")
def piece_model() -> str:
    return get_tokenizer_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return get_tokenizer_path(BYTE_PAIR_VOCABULARY)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge cases, random texts, and sampled code points between letters and digits."""
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    chars = [chr(code) for code in range(0, 0x34000, 7) if not 0xD800 <= code < 0xE000]
    unicode_texts = [
        "".join(f"a{char}'s1{char}1 " for char in chars[n::100]) for n in range(100)
    ]
    return [*make_edge_case_rows(), *enumerate(random_texts + unicode_texts, 1000)]


def test_sentencepiece_job_matches_reference_tokenizer(spark, medium, piece_model):
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text in read_texts(medium)]
    assert to_multiset(jobs.sentencepiece_coding(spark, medium)) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    )


@pytest.mark.parametrize("block_bytes", [pieces.BLOCK_BYTES, 20_000])
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, rows, piece_model, block_bytes
):
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    encoded = pieces.encode(
        with_conflicting_columns(make_documents_df(spark, rows)),
        piece_model,
        block_bytes,
    )
    expected = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    assert to_multiset(pieces.decode(encoded, piece_model)) == to_multiset(
        (doc_id, ids, tokenizer.decode(ids)) for doc_id, ids in expected
    )


def test_texts_are_split_once_for_both_join_sides(spark, piece_model):
    encoded = pieces.encode(
        make_documents_df(spark, [(1, "a b"), (2, "b c")]), piece_model
    )
    encoded.collect()
    plan = (
        encoded._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("MapInArrow") == 1


def test_encode_and_decode_handle_empty_texts_and_null_ids(spark, piece_model):
    encoded = pieces.encode(
        make_documents_df(spark, [(None, None), (None, "")]), piece_model
    )
    assert to_multiset(encoded) == {(None, ()): 2}
    token_ids = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(1, NULL, 272, 2)) AS given(ids)"
    )
    assert to_multiset(
        pieces.decode(token_ids, piece_model).select("decoded")
    ) == to_multiset([("",), ("the",)])


def test_token_count_command_matches_reference_tokenizer(
    spark, medium, vocabulary, tmp_path
):
    main(["token_count", medium, "--output", f"{tmp_path}/counts"], discover_jobs(jobs))
    expected = expected_token_counts(read_texts(medium), vocabulary, 512)
    assert to_multiset(spark.read.parquet(f"{tmp_path}/counts")) == expected


def test_edge_case_token_counts_match_reference_tokenizer(spark, rows, vocabulary):
    counts = token_counts(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary, limit=10
    )
    assert to_multiset(counts) == expected_token_counts(rows, vocabulary, 10)


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCounter.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, piece_model, vocabulary):
    encoded = pieces.encode(make_documents_df(spark, []), piece_model)
    assert pieces.decode(encoded, piece_model).collect() == []
    assert token_counts(make_documents_df(spark, []), vocabulary, 512).collect() == []


def expected_token_counts(rows: list[tuple], vocabulary: str, limit: int):
    texts = [text or "" for _, text in rows]
    encoded = Tokenizer.from_file(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    return to_multiset(
        (doc_id, len(text.encode()), len(tokens), len(tokens) > limit)
        for (doc_id, _), text, tokens in zip(rows, texts, encoded)
    )
