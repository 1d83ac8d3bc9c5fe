"""Queries that run each operator with its production settings on a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, sha2, size

from demoyard.llm import mixing
from demoyard.llm.bpe import BytePairCodec
from demoyard.llm.embedding_dedup import find_embedding_duplicates
from demoyard.llm.inputs import read_corpus_table, tokenizer_path
from demoyard.llm.language import LanguageModel, fit_language_model
from demoyard.llm.minhash import find_near_duplicates
from demoyard.llm.neighbours import nearest_neighbours
from demoyard.llm.quality import QualityModel, fit_quality_model
from demoyard.llm.token_counts import UnigramCounter
from demoyard.llm.toxicity import fit_toxicity_model
from demoyard.llm.url_rules import classify_urls, create_rule_table
from demoyard.operators.sizing import spread

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Predicates for the holdout sets, which are excluded from training to measure model accuracy.
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
LABEL_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a calibrated score and a rejection flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = build_language_model(docs).identify(col("text"))
    return _compute_per_document(docs, prediction).selectExpr(
        "doc_id",
        f"{LANGUAGE_HELD_OUT} held_out",
        "it.lang lang_pred",
        "it.score",
        "it.rejected",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its lines and count the low-quality lines."""
    docs = read_corpus_table(spark, data_dir, "documents")
    assessment = build_quality_model(spark, data_dir).assess(col("text"))
    return _compute_per_document(docs, assessment).select(
        *_prediction_columns(col("it.score"), QUALITY_THRESHOLD),
        F.expr("size(filter(it.line_scores, good -> good < 0.5)) AS bad_lines"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9 and keep the first vector of each."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (4-word shingles, Jaccard >= 0.8) and keep the first per cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(spread(docs, "doc_id"), shingle_words=4, threshold=0.8)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    sizes = mixing.compute_document_sizes(
        spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")
    )
    return mixing.with_plan(sizes, build_mix_plan(sizes)).selectExpr(
        "row.doc_id",
        "row.size",
        "plan.source_size",
        "plan.target",
        "row.size * plan.copies taken",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    scored = _compute_per_document(docs, model.score(col("text")))
    return scored.select(*_prediction_columns(col("it"), TOXICITY_THRESHOLD))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    codec = load_byte_pair_codec(spark, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    token_ids = col("it.ids")
    return _compute_per_document(docs, codec.round_trip(col("text"))).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("it.decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens and the tokens in its most likely segmentation."""
    counter = UnigramCounter.from_file(
        spark, tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return _compute_per_document(docs, counter.count(col("text"))).select(
        "doc_id", "it.*"
    )


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding the holdout set."""
    return fit_language_model(docs.where(~F.expr(LANGUAGE_HELD_OUT)))


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Plan a mix of `MIX_BUDGET` times the corpus size, allocated to sources by `MIX_WEIGHTS`."""
    weights = mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS)
    return mixing.plan_mix(
        sizes, mixing.compute_source_targets(sizes, weights, MIX_BUDGET, MIX_MAX_COPIES)
    )


def load_byte_pair_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the codec for the 50k byte-level BPE vocabulary."""
    return BytePairCodec.from_file(spark, tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir))


def _compute_per_document(docs: DataFrame, expr: Column) -> DataFrame:
    return spread(docs, "doc_id").select("doc_id", expr.alias("it"))


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").where(~F.expr(LABEL_HELD_OUT))
    return labels.select("doc_id", col(column).alias("label"))


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    return [
        col("doc_id"),
        F.expr(LABEL_HELD_OUT).alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]
