"""Corpus preprocessing pipeline: filtering, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, including extra ones, and every stage returns an empty DataFrame for empty input. The
language and quality models are fitted on the labelled tables in `sf_dir`. This module belongs to
`demoyard.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demoyard.llm.inputs import read_corpus_table
from demoyard.llm.minhash import drop_near_duplicates
from demoyard.llm.mixing import apply_mix, compute_document_sizes
from demoyard.llm.queries import (
    QUALITY_THRESHOLD,
    load_byte_pair_codec,
    build_language_model,
    build_mix_plan,
    build_quality_model,
)
from demoyard.operators.sizing import spread
from demoyard.plans.stages import stage
from demoyard.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have an uncertain language prediction or contain no letters."""
    model = build_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return docs.where(~model.identify(col("text"))["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, blank or mostly low-quality lines."""
    return docs.where(
        build_quality_model(spark, sf_dir).assess(col("text"))["score"]
        >= QUALITY_THRESHOLD
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate group (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Repeated rows keep their doc_id."""
    return apply_mix(docs, build_mix_plan(compute_document_sizes(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips, treating null text as empty."""
    encoded = load_byte_pair_codec(spark).round_trip(col("text")).alias("coded")
    return docs.select("doc_id", "lang", "source", "text", encoded).selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.ids AS token_ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        with stage(name):
            docs = materialize(apply_stage(spark, spread(docs, "doc_id"), sf_dir))
    return docs
