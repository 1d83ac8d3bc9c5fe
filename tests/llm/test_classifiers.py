"""Tests for the language, quality and toxicity classifiers: accuracy, algorithms and edge cases."""

import os
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from demoyard.llm import queries
from demoyard.llm.boosting import fit_isotonic, fit_trees, predict_margins
from demoyard.llm.chain_crf import ChainCrf, fit_chain_crf
from demoyard.llm.inputs import read_corpus_table
from demoyard.llm.language import fit_language_model
from demoyard.llm.quality import fit_quality_model
from demoyard.llm.samples import draw_sample
from demoyard.llm.toxicity import fit_toxicity_model
from tests.llm.support import make_df, make_labels_df, generate_sentence
from tests.support import evaluate_column_function, read_rows

OTHER_SYLLABLES = ("xy", "qu", "wz", "ögh", "vic", "djé")


def held_out_pairs(rows, prediction_col, labels_by_id):
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    return [(row[prediction_col], labels_by_id[row.doc_id]) for row in held_out_rows]


def recall(pairs, label):
    return np.mean(
        [predicted == label for predicted, expected in pairs if expected == label]
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = make_df(
        spark, [(n, f"text {n:04}") for n in (0, *range(1000))] + [(None, "x")]
    )
    labels = make_labels_df(
        spark, [(n, int(n < 100)) for n in range(1000)] + [(5, None), (None, 1)]
    )
    sample = draw_sample(docs, labels, max_rows=120, max_bytes=10_000)
    assert len(sample.texts) == 120 and 40 < sample.labels.sum() < 80
    assert sample.weights.sum() == pytest.approx(1000)
    small_sample = draw_sample(
        docs.repartition(5), labels.repartition(3), max_rows=120, max_bytes=95
    )
    assert small_sample.texts.to_pylist() == sample.texts.to_pylist()[:10]


def test_language_recall_on_held_out_documents(spark, data_dir):
    rows = queries.document_languages(spark, data_dir).collect()
    labels_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(data_dir, "documents")
    }
    assert len(rows) == len(labels_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    pairs = held_out_pairs(rows, "lang_pred", labels_by_id)
    assert (
        min(recall(pairs, language) for language in set(labels_by_id.values())) > 0.95
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_language_model_handles_edge_case_texts(spark):
    docs = [(n, generate_sentence(n, 60), "aa") for n in range(30)] + [
        (30, None, "cc"),
        (31, "Tari", None),
    ]
    docs += [
        (n, generate_sentence(n, 60, OTHER_SYLLABLES), "bb") for n in range(40, 70)
    ]
    model = fit_language_model(make_df(spark, docs))
    mostly_bb_text = (
        generate_sentence(1, 50_000)
        + " "
        + generate_sentence(2, 400_000, OTHER_SYLLABLES)
    )
    texts = [
        None,
        "",
        " 12 + 3 \n",
        generate_sentence(99, 5),
        mostly_bb_text,
        "Съешь ещё этих мягких булок",
    ]
    predictions = evaluate_column_function(spark, model.identify, texts)
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0, True)] * 3
    assert [(row.lang, row.rejected) for row in predictions[3:5]] == [
        ("aa", False),
        ("bb", False),
    ]
    assert predictions[5].lang in ("aa", "bb") and predictions[5].rejected


def test_language_model_accepts_mixed_known_languages_and_rejects_gibberish(
    spark, data_dir
):
    docs = read_rows(data_dir, "documents")
    english, french = (
        " ".join(d["text"] for d in docs if d["lang"] == lang) for lang in ("en", "fr")
    )
    mixed_texts = [
        f"{english[:3000]} {french[:size]}" for size in range(500, 6000, 100)
    ]
    model = queries.build_language_model(
        read_corpus_table(spark, data_dir, "documents")
    )
    *mixed, gibberish = evaluate_column_function(
        spark, model.identify, [*mixed_texts, generate_sentence(0, 200, "жыщ")]
    )
    assert min(row.score for row in mixed) < model.threshold
    assert gibberish.rejected and not any(row.rejected for row in mixed)


def test_language_scores_are_calibrated_on_single_words(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out_df = docs.where(queries.LANGUAGE_HELD_OUT)
    words_df = held_out_df.selectExpr(
        "lang", "explode(slice(split(text, ' '), 1, 20)) AS word"
    )
    prediction = queries.build_language_model(docs).identify(col("word"))
    is_correct = (prediction["lang"] == col("lang")).cast("int")
    accepted, rejected = sorted(
        words_df.groupBy(prediction["rejected"])
        .agg(avg(is_correct), avg(prediction["score"]))
        .collect()
    )
    assert accepted[1] == pytest.approx(accepted[2], abs=0.05)
    assert rejected[1] < accepted[1] - 0.2


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 3))
    offsets = np.array([0, 0, 1, 8, 8, 13])
    expected, transition_counts = [], np.zeros((2, 2))
    for emissions in filter(len, np.split(features @ crf.weights, offsets)):
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        potentials = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected.extend(potentials @ paths / potentials.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            potentials[:, None] / potentials.sum(),
        )
    assert crf.marginals(features, offsets) == pytest.approx(expected)
    assert crf.expectations(features, offsets)[1] == pytest.approx(transition_counts)


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 200), 10)
    features = 2 * labels - 1 + rng.normal(size=2000)
    offsets = np.arange(0, 2001, 50)
    marginals = fit_chain_crf(features[:, None], labels, offsets).marginals(
        features[:, None], offsets
    )
    assert (
        np.mean((marginals > 0.5) == labels) > np.mean((features > 0) == labels) + 0.08
    )


def test_quality_recall_on_held_out_documents(spark, data_dir):
    rows = queries.document_quality(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    pairs = held_out_pairs(rows, "predicted", labels_by_id)
    assert recall(pairs, 1) > 0.97 and recall(pairs, 0) > 0.9


def test_quality_is_scored_per_line_and_weighted_by_length(spark):
    def make_good_line(seed):
        return generate_sentence(seed, 20)

    def make_spam_line(seed):
        return generate_sentence(seed, 20).upper().replace(" ", "$$$ ")

    docs = [
        (
            n,
            "\n".join(
                map(make_good_line if n % 2 else make_spam_line, range(n, n + 5))
            ),
        )
        for n in range(120)
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(120)])
    model = fit_quality_model(make_df(spark, docs), labels)
    lines = [
        make_good_line(1),
        make_good_line(2),
        make_good_line(3),
        " ",
        make_spam_line(4),
        make_spam_line(5),
    ]
    long_text = (
        "\n".join(map(make_spam_line, range(100)))
        + "\n"
        + "\n".join(map(make_good_line, range(30_000)))
    )
    texts = ["\n".join(lines), None, "\n ", long_text]
    mixed, null, blank, long = evaluate_column_function(spark, model.assess, texts)
    assert [score and round(score) for score in mixed.line_scores] == [
        1,
        1,
        1,
        None,
        0,
        0,
    ]
    weighted_sum = sum(
        len(line) * (score or 0) for line, score in zip(lines, mixed.line_scores)
    )
    assert mixed.score == pytest.approx(weighted_sum / (sum(map(len, lines)) - 1))
    assert (null.score, blank.score, blank.line_scores) == (0, 0, [None, None])
    assert len(long.line_scores) == 30_100 and long.score > 0.9


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_trees(features[:2000], labels[:2000])
    assert (
        np.mean((predict_margins(trees, features[2000:]) > 0) == labels[2000:]) > 0.95
    )


def test_isotonic_fit_pools_violators_and_ties_by_weight():
    values = np.array([1.0, 2, 3, 3, 4])
    labels = np.array([0, 1, 0, 0, 1])
    knots, probabilities = fit_isotonic(values, labels, np.array([1.0, 1, 1, 2, 1]))
    assert (knots.tolist(), probabilities.tolist()) == ([1, 2.75, 4], [0, 0.25, 1])


def test_toxicity_recall_on_held_out_documents(spark):
    # Use sf0.1 because the smaller datasets have too few held-out toxic documents.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = queries.document_toxicity(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    pairs = held_out_pairs(rows, "predicted", labels_by_id)
    assert recall(pairs, 0) > 0.99 and recall(pairs, 1) > 0.9


def test_toxicity_model_learns_new_insults_and_detects_obfuscation(spark):
    # "grobnik" is an insult made up for this test.
    docs = [
        (
            n,
            f"{generate_sentence(n, 30 + n)} {'grobnik' * (n % 4 < 1)} {generate_sentence(-n, 9)}",
        )
        for n in range(200)
    ]
    docs += [
        (n, f"{generate_sentence(500, 80)} grobnik copy{n}") for n in range(200, 280, 4)
    ]
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n, _ in docs])
    model = fit_toxicity_model(make_df(spark, docs), labels)
    assert model.lexicons.words == ["grobnik"]
    clean_text = generate_sentence(999, 60)
    long_text = generate_sentence(998, 500_000)
    texts = [
        f"{clean_text} GROBNIK!",
        f"gr0bn1k {clean_text}",
        f"{long_text} grobnik",
        clean_text,
        long_text,
        "",
        None,
    ]
    scores = evaluate_column_function(spark, model.score, texts)
    assert min(scores[:3]) > 0.5 > max(scores[3:5]) and scores[5:] == [0, 0]


def test_toxicity_model_detects_second_person_insults(spark):
    # In this synthetic data, "trash" is an insult only when it appears near "you".
    def make_text(seed, is_targeted):
        ending = (
            "you are trash"
            if is_targeted
            else f"you {generate_sentence(seed, 9)} trash"
        )
        return f"{generate_sentence(seed, 40 if is_targeted else 32)} {ending}"

    docs = make_df(spark, [(n, make_text(n, n % 2)) for n in range(200)])
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(200)])
    )
    targeted_score, benign_score = evaluate_column_function(
        spark, model.score, [make_text(900, True), make_text(901, False)]
    )
    assert targeted_score > 0.5 > benign_score


def test_models_fitted_without_labels_accept_all_texts(spark):
    docs = make_df(spark, [(1, "Some words.")])
    labels = make_labels_df(spark, [])
    texts = ["Some words."]
    assert evaluate_column_function(
        spark, fit_language_model(docs).identify, texts
    ) == [("und", 0.0, False)]
    assert evaluate_column_function(
        spark, fit_quality_model(docs, labels).assess, texts
    ) == [(0.5, [0.5])]
    assert evaluate_column_function(
        spark, fit_toxicity_model(docs, labels).score, texts
    ) == [0.0]


def test_models_handle_labels_with_blank_or_missing_text(spark):
    docs = make_df(spark, [(1, "", "aa"), (2, "  ", "bb"), (3, None, "cc")])
    for labels in ([(1, 1), (2, 0)], [(3, 1), (4, 0)]):
        labels = make_labels_df(spark, labels)
        assert (
            evaluate_column_function(
                spark, fit_quality_model(docs, labels).assess, ["Word"]
            )[0].score
            == 0.5
        )
        assert (
            0
            <= evaluate_column_function(
                spark, fit_toxicity_model(docs, labels).score, ["Word"]
            )[0]
            <= 1
        )
    assert evaluate_column_function(
        spark, fit_language_model(docs).identify, ["Word"]
    ) == [("aa", 0.5, True)]
