"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is scored from its own surface features and those of the previous and next lines. The
document score is the length-weighted mean of its lines' probabilities of being good. The features
are vocabulary-independent, so one model works for all languages that separate words with spaces.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from demoyard.llm import ragged
from demoyard.llm.chain_crf import ChainCrf, chain_starts, fit_chain_crf
from demoyard.llm.samples import draw_sample
from demoyard.llm.texts import (
    LOWER,
    UPPER,
    Words,
    to_numpy_mask,
    count_char_classes,
    apply_text_udf,
)

# Training splits documents into chains of at most this many lines and appends this fraction of the
# chains to the preceding one. Otherwise the model would never see a label change within a chain.
TRAINING_CHAIN_LENGTH = 8
SPLICED_FRACTION = 0.2

FIRST_LINE_FEATURE = 0

SENTENCE_TERMINATORS = [".", "?", "!", '"', "”", "。"]


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean (`centre`) and scale (`spread`) that standardise line features."""

    crf: ChainCrf
    centre: np.ndarray
    spread: np.ndarray

    def assess(self, text: Column) -> Column:
        """Return a struct of score and line_scores (each line's probability of being good).

        Text is split on line feeds. Blank lines have a null score and no weight, and a null or
        entirely blank text scores 0. A model fitted without labels scores every line 0.5.
        """
        return apply_text_udf(
            text, self._assess, "score double, line_scores array<double>"
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        lines = _Lines(texts)
        features = _add_neighbour_features(
            (lines.features() - self.centre) / self.spread, lines.bounds
        )
        line_scores = self.crf.marginals(features, lines.bounds)
        doc_lengths = np.maximum(ragged.segment_sums(lines.lengths, lines.bounds), 1)
        scores = np.minimum(
            ragged.segment_sums(line_scores * lines.lengths, lines.bounds)
            / doc_lengths,
            1.0,
        )
        return pa.StructArray.from_arrays(
            [scores, lines.per_text(line_scores)], ["score", "line_scores"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2500,
    max_bytes: int = 10 << 20,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a sample of documents labelled 1 (good) or 0 (bad).

    Each line inherits its document's label. See `draw_sample` for the sample size limits.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes)
    lines = _Lines(sample.texts)
    features = lines.features()
    mean = np.zeros(features.shape[1])
    scale = np.ones(features.shape[1])
    if len(features):
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.05

    is_good = (np.array(sample.classes) == 1)[sample.labels]
    order, bounds = _build_training_chains(lines.bounds, np.random.default_rng(seed))
    chain_features = _add_neighbour_features((features[order] - mean) / scale, bounds)
    crf = fit_chain_crf(
        chain_features,
        is_good[ragged.segment_ids(lines.bounds)][order].astype(int),
        bounds,
    )
    if is_good.any() and not is_good.all():
        # The sample is class-balanced, so restore the true prior odds at each text's first line.
        prior_odds = sample.weights[is_good].mean() / sample.weights[~is_good].mean()
        crf.weights[FIRST_LINE_FEATURE] += np.log(prior_odds)
    return QualityModel(crf, mean, scale)


class _Lines:
    """The trimmed, non-blank lines of a batch of texts."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, "\n")
        trimmed = pc.utf8_trim_whitespace(split.flatten())
        self._offsets = split.offsets
        self._filled = pc.binary_length(trimmed).to_numpy() > 0
        self.lines = trimmed.filter(self._filled)
        self.lengths = pc.utf8_length(self.lines).to_numpy()
        self.bounds = ragged.lengths_to_bounds(self._filled)[self._offsets.to_numpy()]

    def per_text(self, values: np.ndarray) -> pa.Array:
        """Group per-line values into one list per text, with nulls for blank lines."""
        padded = np.zeros(len(self._filled))
        padded[self._filled] = values
        return pa.ListArray.from_arrays(
            self._offsets, pa.array(padded, mask=~self._filled)
        )

    def features(self) -> np.ndarray:
        """Return one feature row per line: length, character classes, word shapes and repetition."""
        words = Words.split(self.lines)
        class_counts = count_char_classes(words.distinct)
        word_lengths = class_counts.sum(axis=0)
        letter_counts = class_counts[LOWER] + class_counts[UPPER]
        word_counts = np.maximum(words.counts, 1)
        char_counts = np.maximum(words.total(word_lengths), 1)

        line_ids = ragged.segment_ids(words.bounds)
        vocab_size = max(1, len(words.distinct))
        line_word_keys = ragged.sorted_distinct(line_ids * vocab_size + words.codes)
        distinct_counts = np.bincount(
            line_word_keys // vocab_size, minlength=len(word_counts)
        )
        repeats_previous = (words.codes == np.roll(words.codes, 1)) & ~chain_starts(
            words.bounds
        )
        last_chars = pc.utf8_slice_codeunits(self.lines, -1)
        return np.column_stack(
            [
                np.log(word_counts),
                1 / word_counts,
                np.minimum(np.log(char_counts / word_counts), 4),
                *[
                    np.sqrt(words.total(counts) / char_counts)
                    for counts in class_counts
                ],
                words.total(letter_counts == 0) / word_counts,
                words.total((letter_counts > 0) & (word_lengths <= 3)) / word_counts,
                words.total(class_counts[UPPER] > class_counts[LOWER]) / word_counts,
                words.total(word_lengths - letter_counts > 1) / word_counts,
                distinct_counts / word_counts,
                ragged.segment_sums(repeats_previous, words.bounds) / word_counts,
                to_numpy_mask(
                    pc.utf8_is_upper(pc.utf8_slice_codeunits(self.lines, 0, 1))
                ),
                to_numpy_mask(pc.is_in(last_chars, pa.array(SENTENCE_TERMINATORS))),
                self._repetition(),
            ]
        )

    def _repetition(self) -> np.ndarray:
        """Return 1 - 1/n for each line, where n is the number of times it occurs in its text."""
        codes = self.lines.dictionary_encode().indices.to_numpy()
        keys = ragged.segment_ids(self.bounds) * len(codes) + codes
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return 1 - 1 / counts[inverse]


def _add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    is_first = chain_starts(bounds)[:, None]
    is_last = np.roll(is_first, -1)
    prev_features = np.roll(features, 1, axis=0) * ~is_first
    next_features = np.roll(features, -1, axis=0) * ~is_last
    return np.hstack(
        [
            is_first,
            is_last,
            np.ones_like(is_first),
            features,
            prev_features,
            next_features,
        ]
    )


def _build_training_chains(
    bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices in shuffled chunks, and the bounds of the chains those chunks form."""
    positions = np.arange(bounds[-1]) - bounds[ragged.segment_ids(bounds)]
    starts = np.flatnonzero(positions % TRAINING_CHAIN_LENGTH == 0)
    permutation = rng.permutation(len(starts))
    lengths = np.diff(starts, append=bounds[-1])[permutation]
    is_boundary = rng.random(len(starts) + 1) >= SPLICED_FRACTION
    is_boundary[[0, -1]] = True
    return (
        ragged.concat_ranges(starts[permutation], lengths),
        ragged.lengths_to_bounds(lengths)[is_boundary],
    )
