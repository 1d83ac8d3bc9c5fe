"""Toxicity scoring with gradient-boosted trees over a few dense document-level features.

The features are the match rates of three lexicons, the proximity of matches to a second-person
pronoun, and the rates of uppercase, punctuation and obfuscated spelling. One lexicon is predefined;
the word and stem lexicons are learned from the labels, so they cover the corpus's languages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from demoyard.llm import ragged
from demoyard.llm.boosting import Tree, fit_isotonic, fit_trees, predict_margins
from demoyard.llm.samples import draw_sample
from demoyard.llm.texts import (
    EXCLAMATION,
    LOWER,
    PROSE_PUNCTUATION,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    Words,
    to_numpy_mask,
    count_char_classes,
    apply_text_udf,
)

# Common English insults and profanity.
INSULTS = tuple(
    """asshole bastard bitch cretin disgusting dumb fuck fucking idiot idiots imbecile jerk loser
    losers moron morons pathetic scum shit stupid trash worthless""".split()
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = tuple(
    """you your yours yourself you're du dich dir dein deine euch tu toi vous votre tú usted
    ustedes vosotros""".split()
)

# Digits and symbols used as substitutes for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
STRIP_CHARS = PROSE_PUNCTUATION + "!?¡¿#%&*|[]{}<>_"

STYLE_CHAR_CLASSES = (UPPER, PUNCTUATION, EXCLAMATION, SYMBOL)
STEM_LENGTH = 4
PROXIMITY_WINDOW_WORDS = 4
NUM_FOLDS = 5
NUM_MINHASHES = 3

# Thresholds for adding a term to a learned lexicon: the ratio of its frequency in toxic texts to
# that in non-toxic texts, and the log-likelihood ratio of the difference.
MIN_LIFT = 8.0
MIN_EVIDENCE = 7.0


@dataclass(frozen=True)
class Lexicons:
    """Lists of lowercased, deobfuscated terms."""

    given: list[str]
    words: list[str]
    stems: list[str]


@dataclass(frozen=True)
class ToxicityModel:
    """Boosted trees and the calibration curve knots that map their margin to a probability."""

    lexicons: Lexicons
    trees: list[Tree]
    knots: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic, based on the full text.

        Texts that are null or have no words score 0. All texts score 0 if no training label was 1.
        """
        return apply_text_udf(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        extractor = _TextFeatures(texts)
        scores = np.interp(
            predict_margins(self.trees, extractor.features(self.lexicons)), *self.knots
        )
        return pa.array(
            np.where(extractor.words.counts > 0, np.clip(scores, 0, 1), 0.0)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Sequence[str] = INSULTS,
    max_rows: int = 4000,
    max_bytes: int = 14 << 20,
) -> ToxicityModel:
    """Fit a model on a bounded sample (see `draw_sample`) of documents labelled 1 (toxic) or 0.

    Each text's features use lexicons learned on the other folds. Calibration uses only
    out-of-fold margins, reweighted to the original class distribution.
    """
    sample = draw_sample(docs, labels, max_rows, max_bytes)
    is_toxic = (np.array(sample.classes) == 1)[sample.labels]
    seed_terms = _normalize_words(pa.array(lexicon, pa.string()))[0].to_pylist()
    if not is_toxic.any():
        return ToxicityModel(
            Lexicons(seed_terms, [], []), [], (np.zeros(1), np.zeros(1))
        )

    extractor = _TextFeatures(sample.texts)
    matrices = [
        _DocumentTermMatrix(extractor.words, terms)
        for terms in (extractor.forms, extractor.stems)
    ]
    doc_weights = 1 / _estimate_duplicate_counts(extractor.words, is_toxic)

    def fit_lexicons(train_mask: np.ndarray) -> Lexicons:
        weights = (
            np.array([train_mask & is_toxic, train_mask & ~is_toxic]) * doc_weights
        )
        return Lexicons(
            seed_terms, *[matrix.typical_of_first(weights) for matrix in matrices]
        )

    fold_ids = np.argsort(np.argsort(is_toxic, kind="stable")) % NUM_FOLDS
    folds = [fold_ids == fold for fold in range(NUM_FOLDS)]
    features = sum(
        extractor.features(fit_lexicons(~fold)) * fold[:, None] for fold in folds
    )
    oof_margins = sum(
        predict_margins(fit_trees(features[~f], is_toxic[~f]), features) * f
        for f in folds
    )
    return ToxicityModel(
        fit_lexicons(np.ones(len(is_toxic), bool)),
        fit_trees(features, is_toxic),
        fit_isotonic(oof_margins, is_toxic, sample.weights),
    )


def _normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Trim punctuation, lowercase and deobfuscate words; also return a mask of obfuscated words."""
    forms = pc.utf8_lower(
        pc.utf8_rtrim(pc.utf8_ltrim(words, STRIP_CHARS), STRIP_CHARS + "$")
    )
    is_obfuscated = ~to_numpy_mask(pc.utf8_is_alpha(forms))
    is_mixed = pc.match_substring_regex(
        forms.filter(is_obfuscated), r"[\d@$*._]\pL|\pL[\d@]"
    )
    is_obfuscated[is_obfuscated] = to_numpy_mask(is_mixed)
    deobfuscated = pc.replace_substring_regex(forms.filter(is_obfuscated), r"[*._]", "")
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return (
        pc.replace_with_mask(forms, pa.array(is_obfuscated), deobfuscated),
        is_obfuscated,
    )


def _is_in_lexicon(terms: pa.Array, lexicon: Sequence[str]) -> np.ndarray:
    return to_numpy_mask(pc.is_in(terms, pa.array(lexicon, pa.string())))


class _TextFeatures:
    """Feature extractor that precomputes lexicon-independent statistics for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.split(texts)
        self.forms, self.disguised = _normalize_words(words.distinct)
        self.stems = pc.utf8_slice_codeunits(self.forms, 0, STEM_LENGTH)
        self.count = np.maximum(words.counts, 1)
        is_pronoun = _is_in_lexicon(self.forms, SECOND_PERSON)
        self.addressed = self._near(np.flatnonzero(is_pronoun[words.codes]))

        char_counts = count_char_classes(words.distinct)
        n_chars = np.maximum(words.total(char_counts.sum(axis=0)), 1)
        is_all_caps = (char_counts[UPPER] > 1) & (char_counts[LOWER] == 0)
        self.style = [
            *[
                words.total(char_counts[char_class]) / n_chars
                for char_class in STYLE_CHAR_CLASSES
            ],
            *[
                words.total(mask) / self.count
                for mask in (is_all_caps, self.disguised, is_pronoun)
            ],
        ]

    def features(self, lexicons: Lexicons) -> np.ndarray:
        """Return one row per text, with both hit counts and rates since long texts dilute rates."""
        words = self.words
        in_seed = _is_in_lexicon(self.forms, lexicons.given)
        in_learned = _is_in_lexicon(self.forms, lexicons.words)
        in_stems = _is_in_lexicon(self.stems, lexicons.stems)
        in_any = in_seed | in_learned | in_stems
        masks = (
            in_seed,
            in_learned,
            in_stems,
            in_seed | in_learned,
            in_any,
            in_any & self.disguised,
        )
        hits = [words.total(mask) for mask in masks]
        hits.append(
            ragged.segment_sums(in_any[words.codes] & self.addressed, words.bounds)
        )
        return np.column_stack(
            [*hits, *[total / self.count for total in hits], *self.style]
        )

    def _near(self, positions: np.ndarray) -> np.ndarray:
        """Flag words within `PROXIMITY_WINDOW_WORDS` of any of `positions` in the same text."""
        bounds = self.words.bounds
        text_ids = np.searchsorted(bounds, positions, "right") - 1
        in_window = np.zeros(len(self.words.codes), bool)
        for shift in range(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1):
            in_window[
                np.clip(positions + shift, bounds[text_ids], bounds[text_ids + 1] - 1)
            ] = True
        return in_window


def _estimate_duplicate_counts(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Estimate each text's duplicate count within its class, using MinHash over word trigrams.

    Without downweighting, every rare word in a heavily duplicated text would enter the lexicon.
    """
    duplicate_counts = np.ones(len(is_toxic))
    non_empty = words.counts > 0
    for multiplier in (
        np.random.default_rng(0).integers(0, 1 << 32, NUM_MINHASHES, np.uint32) | 1
    ):
        hashes = np.ones(len(words.codes), np.uint32)
        for offset in range(3):
            hashes = (
                hashes + np.roll(words.codes, -offset).view(np.uint32)
            ) * multiplier
        minhashes = np.minimum.reduceat(hashes, words.bounds[:-1][non_empty]).astype(
            np.int64
        )
        keys = 2 * minhashes + is_toxic[non_empty]
        _, bucket_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        duplicate_counts[non_empty] = np.maximum(
            duplicate_counts[non_empty], counts[bucket_ids]
        )
    return duplicate_counts


class _DocumentTermMatrix:
    """A sparse binary matrix recording which terms occur in each sampled text."""

    def __init__(self, words: Words, word_terms: pa.Array):
        encoded = word_terms.dictionary_encode()
        self.terms = encoded.dictionary
        keys = (
            ragged.segment_ids(words.bounds) << 32
            | encoded.indices.to_numpy()[words.codes]
        )
        entries = ragged.sorted_distinct(keys)
        self.text = (entries >> 32).astype(np.int32)
        self.term = entries.astype(np.int32)

    def typical_of_first(self, weights: np.ndarray) -> list[str]:
        """Return terms overrepresented in the first of two classes, given text weights for each."""
        class_sizes = np.maximum(weights.sum(axis=1, keepdims=True), 1)
        observed = np.array(
            [np.bincount(self.term, w[self.text], len(self.terms)) for w in weights]
        )
        expected = observed.sum(axis=0) * class_sizes / class_sizes.sum()
        log_likelihood_ratio = (
            observed * np.log((observed + 1e-9) / (expected + 1e-9))
        ).sum(axis=0)
        rates = observed / class_sizes
        selected = (rates[0] >= MIN_LIFT * rates[1]) & (
            log_likelihood_ratio >= MIN_EVIDENCE
        )
        return [term for term in self.terms.filter(selected).to_pylist() if term]
