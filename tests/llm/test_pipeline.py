"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from __future__ import annotations

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from chargemart.llm.frames import stored
from chargemart.llm.vocabularies import SENTENCEPIECE_MODEL, get_tokenizer_path
from tests.llm import samples
from tests.llm.samples import to_multiset, make_documents_df
from tests.llm.test_near_dedup import brute_force_dedup


def run_stages(spark, docs) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, ""))
        assert stage is corpus_pipeline.tokenize or result.dtypes == docs.dtypes
        results.append(result.collect())
        docs = result
    return results


def test_each_stage_produces_expected_output(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    lang_filtered, exact_deduped, near_deduped, mixed, encoded = run_stages(spark, docs)
    assert len(lang_filtered) > 0.99 * docs.count()

    first_id_by_text = {}
    for row in sorted(lang_filtered):
        first_id_by_text.setdefault(" ".join(f"^{row.text}$".split()), row.doc_id)
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        first_id_by_text.values()
    )

    groups = brute_force_dedup(
        [(row.doc_id, row.text) for row in exact_deduped], width=5
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        n for n, *_, is_kept in groups if is_kept
    )
    assert len(near_deduped) < len(exact_deduped) < len(lang_filtered)

    assert set(mixed) < set(near_deduped) and set(to_multiset(mixed).values()) == {1, 2}
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    expected = [
        (row.doc_id, ids := tokenizer.encode(row.text), len(ids), row.text)
        for row in mixed
    ]
    assert (
        to_multiset(encoded)
        == to_multiset(expected)
        == to_multiset(corpus_pipeline.run(spark, medium))
    )


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark):
    rows = [
        *samples.make_edge_case_rows(),
        (200, "a very long time", None, None),
        (201, "404 !!!"),
    ]
    lang_filtered, exact_deduped, *_, encoded = run_stages(
        spark, samples.with_conflicting_columns(make_documents_df(spark, rows))
    )
    ids = [row.doc_id for row in lang_filtered]
    assert not {0, 1, 2, 3, 201} & set(ids) and 200 in ids
    assert len(exact_deduped) == len(lang_filtered) - 1 and encoded


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
