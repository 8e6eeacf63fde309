"""Test language identification using held-out accuracy and synthetic languages."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from chargemart.llm import jobs
from chargemart.llm.language import (
    NUM_PROBES,
    fit_language_filters,
    filter_by_language_score,
)
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

# More synthetic languages than fit in a one-byte bitmask. Each alphabet overlaps with the next.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüßéèñ"[2 * n : 2 * n + 6] for n in range(11)
}


def corpus(spark, seed: int, n_words: int = 80):
    rng = random.Random(seed)
    labels = enumerate(list(ALPHABETS) * 20)
    return make_documents_df(
        spark,
        [
            (n, " ".join(generate_words(rng, n_words, ALPHABETS[lang])), lang)
            for n, lang in labels
        ],
    )


@pytest.fixture(scope="module")
def filters(spark):
    return fit_language_filters(
        corpus(spark, seed=1, n_words=400), documents_per_language=10
    )


def test_identifies_language_of_held_out_documents(spark, large):
    docs = spark.read.parquet(f"{large}/documents.parquet")
    rows = (
        jobs.language_id(spark, large)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = corpus(spark, seed=2).withColumn(
        "lang", when(is_held_out, "leak").otherwise(col("lang"))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    predicted = {
        row.lang_pred for row in jobs.language_id(spark, str(tmp_path)).collect()
    }
    assert predicted == set(ALPHABETS)


def test_distinguishes_many_languages(spark, filters):
    predictions_df = corpus(spark, seed=3).select(
        "lang", filters.predict("text").alias("found")
    )
    assert all(row.found.lang == row.lang for row in predictions_df.collect())


def test_prediction_uses_full_text(spark, filters):
    rng = random.Random(4)
    text = " ".join(
        generate_words(rng, 30_000, ALPHABETS["l0"])
        + generate_words(rng, 40_000, ALPHABETS["l9"])
    )
    assert (
        make_documents_df(spark, [(1, text)])
        .select(filters.predict("text"))
        .first()[0]
        .lang
        == "l9"
    )


def test_scores_correct_for_false_positives_in_saturated_filter(spark, filters):
    noise = (np.random.default_rng(1).random(filters.masks.shape[1]) < 0.99).astype(
        np.uint8
    )
    masks = filters.masks.copy()
    rates = filters.false_positive_rates.copy()
    masks[0] |= noise
    rates[0] = (masks[0] & 1).mean() ** NUM_PROBES

    def compute_accuracy(model) -> float:
        is_correct_df = corpus(spark, seed=5).select(
            model.predict("text")["lang"] == col("lang")
        )
        return np.mean(is_correct_df.collect())

    assert compute_accuracy(replace(filters, masks=masks)) < 0.2
    assert (
        compute_accuracy(replace(filters, masks=masks, false_positive_rates=rates)) == 1
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (200, "12 + 34 = 46 …")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (201, "twice", None), (202, "ጽሑፍ", None)])
    )
    filters = fit_language_filters(docs)
    for text, prediction in docs.select("text", filters.predict("text")).collect():
        has_letter = any(char.isalpha() for char in text or "")
        assert prediction.lang == ("en" if has_letter else "und")
        assert 0 <= prediction.score <= has_letter
    filtered_df = filter_by_language_score(docs, filters, min_score=0.1)
    assert filtered_df.columns == docs.columns
    expected = [(100, "en"), (100, "en"), (101, "en"), (101, "en"), (201, "en")]
    assert to_multiset(
        filtered_df.filter("doc_id >= 100").select("doc_id", "lang")
    ) == to_multiset(expected)


def test_drops_unseen_languages_in_known_script_and_keeps_clean_documents(
    spark, medium
):
    # Synthetic Italian, Dutch and Portuguese sentences.
    unseen_texts = [
        "Ieri sera siamo andati al mercato della città vecchia per comprare frutta e verdura.",
        "Gisteravond zijn we naar de markt in de oude stad gegaan om groente en fruit te kopen.",
        "Ontem à noite fomos ao mercado da cidade velha para comprar frutas e legumes.",
    ]
    unlabelled_df = make_documents_df(
        spark, [(-n, text, None) for n, text in enumerate(unseen_texts, 1)]
    )
    clean_df = spark.read.parquet(f"{medium}/documents.parquet").select(
        *unlabelled_df.columns
    )
    docs = clean_df.union(unlabelled_df)
    filtered_df = filter_by_language_score(docs, fit_language_filters(docs))
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        clean_df.select("doc_id")
    )


def test_keeps_unseen_text_with_known_ideographs(spark):
    docs = make_documents_df(
        spark, [(1, "我们今天喜欢学习", "zh"), (2, "今天我们学习", None)]
    )
    assert to_multiset(
        filter_by_language_score(docs, fit_language_filters(docs)).select("lang")
    ) == {("zh",): 2}


def test_breaks_ties_by_language_frequency(spark):
    docs = make_documents_df(
        spark, [(1, "same", "a"), (2, "same", "b"), (3, "same same", "b")]
    )
    assert to_multiset(
        filter_by_language_score(docs, fit_language_filters(docs)).select("lang")
    ) == {("b",): 3}


def test_predicts_undetermined_without_training_labels(spark):
    filters = fit_language_filters(make_documents_df(spark, []))
    assert make_documents_df(spark, [(1, "text")]).select(
        filters.predict("text")
    ).first()[0] == ("und", 0)
    assert filter_by_language_score(make_documents_df(spark, []), filters).count() == 0
