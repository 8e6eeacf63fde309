"""Jobs that run the corpus operators with production settings on a directory of tables.

``source`` contains ``documents.parquet`` (``doc_id, text, lang, source``), ``pages.parquet``
(``page_id, url, html``) and ``embeddings.parquet`` (``vec_id, embedding``). Each job reads its
entire table. See the operators' docstrings for how nulls, duplicates and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from chargemart.llm import pieces, pii, warc
from chargemart.llm.embedding_dedup import find_embedding_duplicates
from chargemart.llm.exact_dedup import find_exact_duplicates
from chargemart.llm.language import fit_language_filters
from chargemart.llm.lm_scoring import score_documents
from chargemart.llm.minhash import MinHash
from chargemart.llm.mixing import Recipe, draw_mixture
from chargemart.llm.near_dedup import find_near_duplicates
from chargemart.llm.pii_patterns import KINDS
from chargemart.llm.token_counts import token_counts
from chargemart.llm.vocabularies import (
    BYTE_PAIR_VOCABULARY,
    SENTENCEPIECE_MODEL,
    get_tokenizer_path,
)
from chargemart.sources.scratch import new_scratch_path

# Standard data mixture: the source ids in each domain, and the target weights.
_DOMAIN_SOURCES = {
    "web": range(0, 10),
    "books": range(10, 16),
    "science": range(16, 20),
}
_DOMAIN_WEIGHTS = {"web": 5, "books": 3, "science": 2}
_LANGUAGE_WEIGHTS = {"en": 10, "de": 4, "fr": 3, "es": 3}
STANDARD_RECIPE = Recipe(
    domains={
        f"src{n}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for n in source_ids
    },
    weights={
        **{(domain,): weight for domain, weight in _DOMAIN_WEIGHTS.items()},
        **{
            (domain, lang): weight
            for domain in _DOMAIN_WEIGHTS
            for lang, weight in _LANGUAGE_WEIGHTS.items()
        },
    },
    corpus_share=0.8,
    max_epochs=2,
)


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = _read(spark, source, "documents")
    is_held_out = _is_in_fold(0, of=5)
    prediction = fit_language_filters(docs.filter(~is_held_out)).predict("text")
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def minhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 80% word bigram similarity."""
    return find_near_duplicates(
        _read(spark, source, "documents"), MinHash(shingle_words=2)
    )


def warc_archive(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory ``target``, then read back and index them."""
    archive_dir = target or new_scratch_path(spark, "archives")
    warc.write_archives(_read(spark, source, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Sample the standard mixture, returning each document occurrence and the tokens it adds."""
    return draw_mixture(_read(spark, source, "documents"), STANDARD_RECIPE)


def sentencepiece_coding(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests for comparing runs."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    tokenized = pieces.encode(
        _read(spark, source, "documents"), model_path, with_decoded=True
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Compute trigram log-probability and perplexity per document, with a one-seventh holdout."""
    scores = score_documents(
        _read(spark, source, "documents"), is_training=~_is_in_fold(2, of=7)
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -col("deleted_score") / col("n_tokens"))
    )


def embedding_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(
        _read(spark, source, "embeddings"), min_cosine=0.95
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of the pattern matches."""
    docs = _read(spark, source, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii.find_personal_data(docs, pii.bootstrap_tagger(docs)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the smallest id with the same text after collapsing whitespace."""
    report = find_exact_duplicates(_read(spark, source, "documents"))
    return report.withColumn("text_sha256", lower(F.hex("text_digest"))).drop(
        "text_digest"
    )


def token_count(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and BPE tokens in each document, and flag those over 512 tokens."""
    vocabulary_path = get_tokenizer_path(BYTE_PAIR_VOCABULARY, tokenizer_dir)
    return token_counts(_read(spark, source, "documents"), vocabulary_path, limit=512)


def _read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds.

    Assignment depends only on the id, so it is stable across runs. Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
