"""Tests for per-source mixing targets and the rounding of copy counts to meet them."""

import random
from collections import Counter, defaultdict

import pytest

from demoyard.llm import mixing, queries
from tests.llm.support import make_df, split_words
from tests.support import assert_same_rows, read_rows, to_sorted_tuples


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight double")


def make_sizes_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_rounding_preserves_total_word_count_and_expected_copies():
    rng = random.Random(0)
    sizes = [90, 40, 40, 7, 3, 1]
    expected_copies = [1.3, 0.5, 1.0, 0.2, 1.9, 0.6]
    mean_copies = Counter()
    for _ in range(4000):
        documents = [
            {"doc_id": n, "size": size, "copies": copies, "draw": rng.random()}
            for n, (size, copies) in enumerate(zip(sizes, expected_copies))
        ]
        rounded = list(mixing.round_in_pairs(iter(documents)))
        assert sum(doc["copies"] * doc["size"] for doc in rounded) == pytest.approx(
            184.7
        )
        assert len(rounded) == 6 and sum(doc["copies"] % 1 > 0 for doc in rounded) <= 1
        mean_copies.update({doc["doc_id"]: doc["copies"] / 4000 for doc in rounded})
    assert [mean_copies[n] for n in range(6)] == pytest.approx(
        expected_copies, abs=0.03
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, as_if_large):
    sources = ["B", "a", "a1", "a10", "a2", "\uffff", "😀", None]
    sizes = make_sizes_df(
        spark, [(n, source, 1) for n, source in enumerate(sources * 2)]
    )
    weights = dict(to_sorted_tuples(mixing.assign_cyclic_weights(sizes, (5, 2, 1))))
    assert [weights[source] for source in sources] == [5, 2, 1, 5, 2, 1, 5, 2]


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = make_sizes_df(
        spark, [(1, "a", 10), (2, "b", 45), (3, None, 45), (4, "c", 0), (5, "d", 0)]
    )
    weights = make_weights_df(
        spark, [("a", 5.0), ("b", 3.0), (None, 1.0), ("c", 9.0), ("gone", 9.0)]
    )
    targets = mixing.compute_source_targets(sizes, weights, budget=1.5, max_copies=2)
    expected = [("a", 20.0), ("b", 90.0), (None, 40.0), ("c", 0.0), ("d", 0.0)]
    assert_same_rows(to_sorted_tuples(targets.select("source", "target")), expected)
    capped_targets = mixing.compute_source_targets(
        sizes, weights, budget=7, max_copies=2
    )
    assert all(row.target == 2 * row.source_size for row in capped_targets.collect())


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["a", "b", None]
    rows = [(n, rng.choice(sources), rng.randint(0, 60)) for n in range(900)]
    sizes = make_sizes_df(spark, rows)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (2, 1, 3)), 0.9, 2
    )
    plan = mixing.plan_mix(sizes, targets, fan_in=6).collect()
    assert set(plan) == set(
        mixing.plan_mix(sizes.repartition(7), targets, fan_in=6).collect()
    )
    residuals = {row.source: row.target for row in plan}
    for row in plan:
        size = rows[row.doc_id][2]
        residuals[row.source] -= row.copies * size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if size
            else row.copies == 0
        )
    assert len(plan) == 900 and max(map(abs, residuals.values())) <= 30


def test_apply_mix_replicates_edge_case_rows_and_preserves_schema(spark):
    long_row = (4, "word " * 500_000, "en", "s")
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, " "), long_row]
    docs = make_df(spark, rows)
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (1,)), 2, 2
    )
    mixed_df = mixing.apply_mix(docs, mixing.plan_mix(sizes, targets))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 4: 2}


def test_source_mix_meets_targets_on_sample_data(spark, data_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(data_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.size == len(split_words(docs[row.doc_id]["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[docs.pop(row.doc_id)["source"]].append(row)
    assert not docs

    allocations = []
    for index, (_, rows) in enumerate(sorted(rows_by_source.items())):
        source_size, target = rows[0].source_size, rows[0].target
        assert source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        allocations.append((target, source_size, (5, 2, 1)[index % 3]))
    target_per_weight = max(target / weight for target, _, weight in allocations)
    capped_targets = [
        min(weight * target_per_weight, 2 * size) for _, size, weight in allocations
    ]
    assert [allocation[0] for allocation in allocations] == pytest.approx(
        capped_targets
    )
    assert sum(allocation[0] for allocation in allocations) == pytest.approx(
        1.5 * sum(a[1] for a in allocations)
    )
