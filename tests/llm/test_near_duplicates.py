"""Tests for MinHash deduplication and its helpers, validated against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from demoyard.llm import linking, queries
from demoyard.llm.components import connected_components
from demoyard.llm.linking import link_within_groups
from demoyard.llm.minhash import drop_near_duplicates, find_near_duplicates
from demoyard.llm.rare_shingles import find_candidate_links
from tests.llm.support import (
    assert_matches_statement,
    make_df,
    min_reachable_ids,
    expected_near_duplicates,
    generate_sentence,
)
from tests.support import assert_same_rows, to_sorted_tuples


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1999, n) for n in range(1000, 1999)],
        (5000, 5001),
    ] * 2
    edges_df = spark.createDataFrame(
        [*edges, (7000, 7000), (None, 7001)], "a long, b long"
    )
    roots = min_reachable_ids({node for edge in edges for node in edge}, edges)
    assert dict(to_sorted_tuples(connected_components(edges_df))) == {
        k: v for k, v in roots.items() if k != v
    }


def test_large_groups_are_linked_in_small_blocks_without_emitting_all_pairs(spark):
    def build_matcher(payloads):
        assert len(payloads) < 100
        values = np.array([int(payload) for payload in payloads])
        return lambda probes: abs(values[probes, None] - values) <= 1

    values = (
        [0] * 400
        + list(range(1, 30))
        + list(range(100, 160))
        + list(range(200, 300, 2))
    )
    members = spark.range(len(values)).selectExpr("7L AS `group`", "id", "1L AS load")
    rows = [(n, b"%d" % value) for n, value in enumerate(values)]
    payloads = spark.createDataFrame(rows, "id long, payload binary")
    edges_df, overflow_df = link_within_groups(
        members, payloads, build_matcher, block_load=25
    )
    edges = to_sorted_tuples(edges_df)
    ids = range(len(values))
    assert overflow_df is None
    expected = [(a, b) for a in ids for b in ids if abs(values[a] - values[b]) <= 1]
    assert min_reachable_ids(ids, edges) == min_reachable_ids(ids, expected)
    assert len(edges) < len(expected) / 10


def test_document_components_match_reference_on_sample_data(spark, data_dir):
    result = queries.document_components(spark, data_dir)
    assert_matches_statement(result, "document_components", data_dir)


@pytest.mark.parametrize(("shingle_words", "block_docs"), [(4, 16), (5, 1024)])
def test_skewed_groups_and_edge_case_texts_match_brute_force(
    spark, shingle_words, block_docs
):
    original = generate_sentence(1, 90)
    passage = generate_sentence(2, 60)
    long_text = generate_sentence(3, 400_000)
    texts = [
        *[apply_random_edits(original, n, 1 + n % 3) for n in range(150)],
        *[generate_sentence(4, 30)] * 150,
        *[f"{passage} {generate_sentence(n, 3 + n % 12)}" for n in range(10, 110)],
        *[numbered_words(n, n + 60) for n in range(0, 200, 5)],
        *[None, "", " \t\n", "", "One two", "one  TWO", "one two three"],
        *["É", "é", "a\u00a0b", "a b"],
        # Pairs with Jaccard similarity exactly at the threshold and just below it.
        *[numbered_words(1000, 999 + shingle_words + n) for n in (40, 50)],
        *[numbered_words(2000, 1999 + shingle_words + n) for n in (399, 500)],
        long_text,
        apply_random_edits(long_text, 0, 100),
    ]
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    result = find_near_duplicates(
        make_df(spark, texts.items()), shingle_words, block_docs=block_docs
    )
    assert_same_rows(
        to_sorted_tuples(result), expected_near_duplicates(texts, shingle_words)
    )


def test_rare_shingles_connect_every_similar_pair(spark):
    rng = random.Random(0)
    shingle_sets = [
        set(rng.sample(range(n // 6 * 9, n // 6 * 9 + 12), 8 + n % 5))
        for n in range(240)
    ]
    # Two pairs exactly at the threshold: a subset with its superset, and two equal-sized sets.
    shingle_sets += [
        set(range(*bounds))
        for bounds in [(900, 940), (900, 950), (1000, 1009), (1001, 1010)]
    ]
    below_threshold_ids = range(len(shingle_sets), len(shingle_sets) + 50)
    shingle_sets += [
        {*range(-85, 0), *range(100 * n, 100 * n + 15)} for n in below_threshold_ids
    ]
    rows = [
        (n, np.array([*shingles], np.int64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(
        [*rows, *rows[:9], (-1, b"")], "id long, payload binary"
    )
    roots = min_reachable_ids(
        range(len(shingle_sets)),
        to_sorted_tuples(find_candidate_links(shingles_df, Fraction(4, 5))),
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        roots[a] == roots[b] for a, b in similar_pairs
    )
    assert all(roots[n] == n for n in below_threshold_ids)


def test_shared_boilerplate_does_not_trigger_pairwise_block_comparison(
    spark, monkeypatch
):
    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    row_counts = []
    original_map_groups = linking.map_groups
    monkeypatch.setattr(linking, "map_groups", map_groups_spy)
    unique_suffixes = [numbered_words(100 * n, 100 * n + 14) for n in range(1, 801)]
    texts = [f"{numbered_words(0, 80)} {suffix}" for suffix in unique_suffixes]
    texts = dict(enumerate([*texts, *[f"{text} again" for text in texts[::40]]]))
    result = find_near_duplicates(make_df(spark, texts.items()), bands=8, block_docs=8)
    assert_same_rows(to_sorted_tuples(result), expected_near_duplicates(texts, 5))
    assert sum(row_counts) < 20 * len(texts)


def test_other_columns_break_ties_for_duplicate_ids(spark):
    rows = [(1, "same words", "en", f"source{n % 7}") for n in range(3, 3000)]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows))
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "source")) == [
        (1, "source0")
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_sentence(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 0, 1)),
        (None, text),
        (None, text),
        (4, None),
    ]
    docs = make_df(spark, [*rows, (5, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(2, text), (None, text), (None, text), (4, None), (5, None)]
    assert_same_rows(
        to_sorted_tuples(deduplicated_df.select("doc_id", "text")), expected
    )
