"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model (based on Joulin et al., 2017) is trained by stochastic gradient descent on a bounded
sample. It has a fixed size and is shipped in the task closure, so labelling a corpus takes a
single scan with no shuffle.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from demoyard.llm import ragged
from demoyard.llm.samples import draw_sample
from demoyard.llm.texts import (
    MARK,
    UPPER,
    Words,
    to_code_points,
    classify_code_points,
    apply_text_udf,
)

UNDETERMINED = "und"

BUCKET_BITS = 16
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4

# Train and calibrate on random spans of 1 to this many words so the model handles short texts.
MAX_SPAN_LENGTH = 64
STEPS_PER_LANGUAGE = 4000
LEARNING_RATE = 2.0

# Hold out every Nth sampled text for calibration.
CALIBRATION_EVERY = 5
CALIBRATION_SPANS = 3000
# Subword count at which confidence stops increasing, roughly that of the longest span.
FULL_EVIDENCE = 1500
MIN_THRESHOLD = 0.6
# Quantile of the held-out texts' word-level confidence used as the word-level threshold.
UNCERTAIN_FRACTION = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with logits scaled by `sharpness * evidence ** growth` and a score `threshold`."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = MIN_THRESHOLD
    least_clarity: float = MIN_THRESHOLD

    def identify(self, text: Column) -> Column:
        """Return a struct of lang, score (calibrated probability) and rejected for each full text.

        Texts that are null or have no letters are labelled `und`, scored 0 and rejected. All others
        get the most probable trained language. A low-scoring text is rejected unless its word-level
        confidence reaches `least_clarity`, which indicates a mix of known languages. A model with
        no trained languages labels every text `und` but rejects only those without letters.
        """
        return apply_text_udf(
            text, self._identify, "lang string, score double, rejected boolean"
        )

    def probabilities(
        self, means: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Compute calibrated probabilities from the averaged output of `_sum_embeddings`.

        Logits are scaled by the fraction of subwords in trained buckets, so an unknown script,
        which hits those buckets only through hash collisions, is rejected.
        """
        logits = means[:, :-1] @ self.output
        trained_fraction = means[:, -1:]
        evidence = np.minimum(subword_counts / FULL_EVIDENCE, 1.0)[:, None]
        return _softmax(
            logits * trained_fraction * self.sharpness * evidence**self.growth
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        buckets, bounds = _hash_subwords(words.distinct)
        has_letters = words.total(np.diff(bounds)) > 0
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = ~has_letters
        if self.languages:
            probs, word_confidence = self.weigh(words, buckets, bounds)
            predictions[has_letters] = np.array(self.languages, object)[
                probs[has_letters].argmax(axis=1)
            ]
            scores[has_letters] = probs[has_letters].max(axis=1)
            rejected |= (scores < self.threshold) & (
                word_confidence < self.least_clarity
            )
        columns = [pa.array(predictions, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    def weigh(
        self, words: Words, buckets: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probabilities and mean word confidence, weighted by subword count."""
        sizes = np.diff(bounds)
        sums = _sum_embeddings(self.embeddings, buckets, bounds)
        counts = np.maximum(words.total(sizes), 1)
        word_probs = self.probabilities(
            (np.array(sums) / np.maximum(sizes, 1)).T, sizes
        )
        text_probs = self.probabilities(
            (np.array([*map(words.total, sums)]) / counts).T, counts
        )
        return text_probs, words.total(word_probs.max(axis=1) * sizes) / counts


def fit_language_model(
    docs_df: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 12 << 20,
    error_cost: float = 2.0,
    seed: int = 0,
) -> LanguageModel:
    """Train on the text and non-null lang of a sample of `docs_df`, bounded as in `draw_sample`.

    The temperature and rejection thresholds are calibrated on held-out texts. `error_cost` is the
    cost of accepting a wrong prediction relative to rejecting a correct one.
    """
    sample = draw_sample(
        docs_df, docs_df.selectExpr("doc_id", "lang AS label"), max_rows, max_bytes
    )
    rng = np.random.default_rng(seed)
    sampler = _SpanSampler(Words.split(sample.texts), sample.labels, rng)
    is_holdout = np.zeros(len(sample.labels), bool)
    for label in range(len(sample.classes)):
        text_indices = np.flatnonzero(sample.labels == label)
        is_holdout[text_indices[CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY]] = True

    model = LanguageModel(
        sample.classes, *_train_sgd(sampler, ~is_holdout, len(sample.classes), rng)
    )
    buckets, bounds, labels = sampler.draw(is_holdout, CALIBRATION_SPANS)
    if not len(labels):
        return model
    model = _calibrate(model, buckets, bounds, labels, error_cost)
    word_confidence = model.weigh(sampler.words, sampler.buckets, sampler.bounds)[1][
        is_holdout
    ]
    return replace(
        model,
        least_clarity=max(
            MIN_THRESHOLD, np.quantile(word_confidence, UNCERTAIN_FRACTION)
        ),
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams that contain a letter, returning buckets and per-word bounds."""
    code_points, bounds = to_code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    )
    categories = classify_code_points(code_points)
    code_points = np.where(categories <= MARK, code_points, np.uint32(ord(" ")))
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
        len(code_points)
    )

    buckets = np.empty((len(code_points), MAX_SUBWORD_LENGTH), np.uint16)
    is_valid = np.empty(buckets.shape, bool)
    hashes = np.zeros(len(code_points), np.uint32)
    has_letter = np.zeros(len(code_points), bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, -offset)
        ) * np.uint32(0x9E3779B1)
        has_letter |= np.roll(categories, -offset) <= UPPER
        buckets[:, offset] = hashes >> (32 - BUCKET_BITS)
        is_valid[:, offset] = has_letter & (remaining_chars > offset)
    counts = ragged.segment_sums(
        is_valid.ravel(), bounds * MAX_SUBWORD_LENGTH, np.int64
    )
    return buckets[is_valid], ragged.lengths_to_bounds(counts)


def _sum_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Return each bucket list's embedding sum per dimension, then its count of trained buckets."""
    buckets = buckets.astype(np.intp)
    columns = [*np.ascontiguousarray(embeddings.T), embeddings.any(axis=1)]
    return [
        ragged.segment_sums(column.take(buckets), bounds, np.float32)
        for column in columns
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class _SpanSampler:
    """Samples contiguous word spans from random positions in the texts."""

    def __init__(self, words: Words, labels: np.ndarray, rng: np.random.Generator):
        self.words = words
        self.labels = labels
        self.random = rng
        self.buckets, self.bounds = _hash_subwords(words.distinct)

    def draw(
        self, text_mask: np.ndarray, num_spans: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample up to `num_spans` spans containing a letter; return buckets, bounds and labels."""
        text_indices = np.flatnonzero(text_mask & (self.words.counts > 0))
        text_indices = self.random.choice(
            text_indices, num_spans if len(text_indices) else 0
        )
        word_counts = self.words.counts[text_indices]
        lengths = np.minimum(
            word_counts,
            (MAX_SPAN_LENGTH ** self.random.random(len(text_indices))).astype(int),
        )
        starts = self.words.bounds[text_indices] + self.random.integers(
            0, word_counts - lengths + 1
        )
        codes = self.words.codes[ragged.concat_ranges(starts, lengths)]
        word_sizes = np.diff(self.bounds)[codes]
        span_sizes = ragged.segment_sums(
            word_sizes, ragged.lengths_to_bounds(lengths), np.int64
        )
        buckets = self.buckets[ragged.concat_ranges(self.bounds[codes], word_sizes)]
        return (
            buckets,
            ragged.lengths_to_bounds(span_sizes[span_sizes > 0]),
            self.labels[text_indices][span_sizes > 0],
        )


def _train_sgd(
    sampler: _SpanSampler,
    train_mask: np.ndarray,
    num_classes: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one SGD step per span. Embeddings start at 0, so unseen subwords favour no language."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output_weights = rng.normal(size=(DIMENSIONS, num_classes)).astype(np.float32)
    for epoch in range(num_classes):
        buckets, bounds, labels = sampler.draw(train_mask, STEPS_PER_LANGUAGE)
        for step, label in enumerate(labels):
            learning_rate = LEARNING_RATE * (
                1 - (epoch + step / len(labels)) / num_classes
            )
            rows, counts = np.unique(
                buckets[bounds[step] : bounds[step + 1]], return_counts=True
            )
            frequencies = (counts / counts.sum()).astype(np.float32)
            mean = frequencies @ embeddings[rows]
            error = _softmax(mean @ output_weights)
            error[label] -= 1
            embeddings[rows] -= np.outer(
                frequencies, learning_rate * (output_weights @ error)
            )
            output_weights -= np.outer(mean, learning_rate * error)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel,
    buckets: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    error_cost: float,
) -> LanguageModel:
    """Grid-search the temperature to minimise log loss, then the threshold to minimise cost."""
    counts = np.diff(bounds)
    means = (
        np.column_stack(_sum_embeddings(model.embeddings, buckets, bounds))
        / counts[:, None]
    )

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(means, counts)[np.arange(len(labels)), labels]
        # The epsilon keeps a few mislabelled examples from flattening all scores.
        return -np.log(probs + 1e-3).mean()

    grid = product(np.geomspace(0.25, 8, 16), (0.0, 0.125, 0.25, 0.375, 0.5))
    model = min((replace(model, sharpness=s, growth=g) for s, g in grid), key=log_loss)

    probs = model.probabilities(means, counts)
    scores = probs.max(axis=1)
    rejection_cost = np.where(probs.argmax(axis=1) == labels, 1, -error_cost)
    thresholds = np.linspace(MIN_THRESHOLD, 0.99, 40)
    return replace(
        model,
        threshold=min(
            thresholds, key=lambda cutoff: rejection_cost[scores < cutoff].sum()
        ),
    )
