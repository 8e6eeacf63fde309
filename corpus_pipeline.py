"""Convert raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained documents with their input
columns; the final stage returns their token ids. Intermediate results are written to Parquet, so
losing an executor only recomputes part of one stage. The input may contain nulls in any column,
empty or very long texts, duplicate rows and extra columns with arbitrary names. Empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from chargemart import build_session
from chargemart.llm import pieces
from chargemart.llm.exact_dedup import drop_exact_duplicates
from chargemart.llm.frames import stored
from chargemart.llm.jobs import STANDARD_RECIPE
from chargemart.llm.language import fit_language_filters, filter_by_language_score
from chargemart.llm.minhash import MinHash
from chargemart.llm.mixing import mix_documents
from chargemart.llm.near_dedup import drop_near_duplicates
from chargemart.llm.vocabularies import SENTENCEPIECE_MODEL, get_tokenizer_path
from chargemart.sources.scratch import scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop texts that match no labelled language.

    Null texts and texts without letters are dropped. A null ``lang`` is filled in. If the input
    has no labels, no language is learned and all rows are dropped. Duplicates get the same result.
    """
    return filter_by_language_score(docs, fit_language_filters(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold_percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the standard recipe's mixture weights.

    A null language or source is treated as ``unknown``. Duplicate rows are sampled together.
    """
    return mix_documents(docs, STANDARD_RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row, returning ``doc_id, ids, n_tokens`` and the decoded text.

    Null and empty texts produce no token ids.
    """
    encoded_df = pieces.encode(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL), with_decoded=True
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_coding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in a folder. Only the last result is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_scope(spark):
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = stored(
                stage(spark, docs, sf_dir), outlive_scope=stage_number == len(STAGES)
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new Parquet folder")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)
