import random
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode_outer, spark_partition_id, udf

from demoyard.errors import InvalidSpec
from demoyard.operators import lookup
from demoyard.operators.closure import transitive_closure
from demoyard.operators.forecast import forecast, seasonal_forecast
from demoyard.operators.latest import keep_max_by_key
from demoyard.operators.lookup import many_to_many_join, lookup_join
from demoyard.operators.matching import prefix_join, substring_join
from demoyard.operators.rolling import BUCKET_DAYS, with_rolling_aggregates
from demoyard.operators.running import with_row_number, with_running_total
from demoyard.operators.sieve import apply_bloom_filter
from demoyard.operators.sizing import is_small
from demoyard.sources.tables import read_table
from tests.brute_force.common import group_by, reach
from tests.support import assert_same_rows, get_query_plan, settings, to_sorted_tuples


def largest_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def words(rng, count, max_length):
    return sorted(
        {
            "".join(rng.choices("ab/é", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.fixture
def hot_rows(spark):
    return spark.range(20_000).selectExpr(
        "id", "IF(id % 10 < 8, 1, nullif(id % 1000, 9)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("own", "looked_up"), [("id", "v"), ("html", "content")])
def test_lookup_join_matches_native_join(
    spark, hot_rows, as_if_large, how, own, looked_up
):
    df = hot_rows.withColumnRenamed("id", own)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (18, "c"), (None, "d")], f"key int, {looked_up} string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, rows_per_slice=500)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    filtered_df = apply_bloom_filter(df, keys_df, ["id"])
    assert (
        filtered_df.where("id % 10 = 0").count() == 10_000 > 0.99 * filtered_df.count()
    )
    assert (
        apply_bloom_filter(df, keys_df, ["id"], passing=False).count()
        == 100_000 - filtered_df.count()
    )


def test_expensive_input_is_computed_once_despite_sampling(spark, as_if_large):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda n: call_count.add(1) or [n], "array<bigint>")
    df = spark.range(100).select(explode_outer(counting_udf("id")).alias("key"))
    assert (
        lookup_join(df, spark.range(5).toDF("key"), ["key"]).count()
        == call_count.value
        == 100
    )


def test_many_to_many_join_salts_keys_with_most_output_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "MOST_HOT_KEYS", 1)
    left_df = spark.range(1300).selectExpr("id AS a", "IF(id < 300, 0, 1) AS key")
    right_df = spark.range(1300).selectExpr("id AS b", "IF(id < 300, 0, 2) AS key")
    assert (
        largest_partition_fraction(
            many_to_many_join(left_df, right_df, ["key"], rows_per_slice=50)
        )
        < 0.4
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_rows, as_if_large):
    counts_df = hot_rows.groupBy("key").count()
    assert (
        largest_partition_fraction(
            lookup_join(hot_rows, counts_df, ["key"], "inner", 500)
        )
        < 0.3
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 20_000, 1, 64).selectExpr(
        "1 + id div 20000 AS key", "'same' AS value"
    )
    assert (
        largest_partition_fraction(
            lookup_join(duplicates_df, spark.range(3).toDF("key"), ["key"], "left", 500)
        )
        < 0.4
    )


def test_many_to_many_join_handles_skew_on_either_side(spark, as_if_large):
    left_df = spark.range(700).selectExpr("id AS a", "IF(id < 300, 0, id) AS key")
    right_df = spark.range(60_000).selectExpr("id AS b", "IF(id < 200, 0, 500) AS key")
    joined_df = many_to_many_join(left_df, right_df, ["key"], rows_per_slice=50)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert largest_partition_fraction(joined_df) < 0.3


def test_is_small_requires_measured_size_below_broadcast_threshold(spark, tiny_dir):
    events_df = read_table(spark, tiny_dir, "mail_events")
    assert is_small(events_df)
    assert not is_small(spark.range(1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert not is_small(events_df)


@pytest.mark.parametrize("costly", [False, True])
def test_large_compressible_text_is_not_broadcast(spark, tmp_path, capsys, costly):
    def get_join_plan(note_length):
        notes_df = spark.range(0, 40, 1, 1).selectExpr(
            "id", f"array(repeat('x', {note_length})) AS notes"
        )
        notes_df.write.parquet(str(tmp_path / str(note_length)))
        lookup_df = spark.read.parquet(str(tmp_path / str(note_length)))
        assert is_small(lookup_df)
        joined_df = lookup_join(
            spark.range(10**6), lookup_df.distinct() if costly else lookup_df, ["id"]
        )
        return get_query_plan(joined_df, capsys)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert "BroadcastExchange" in get_join_plan(10)
        assert "BroadcastExchange" not in get_join_plan(100_000)


def test_keep_max_by_key_treats_null_as_smallest(spark):
    rows = [(None, None, 1), (None, -5, 0), ("a", None, 1), ("a", None, 2)]
    result_df = keep_max_by_key(
        spark.createDataFrame(rows, "k string, x int, y int"), ["k"], ["x", "y"]
    )
    assert_same_rows(to_sorted_tuples(result_df), [(None, -5, 0), ("a", None, 2)])


def test_running_total_carries_across_range_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.randint(-2, 2))
        for n in range(3000)
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, n int, v int")
    expected = [
        (*row, total)
        for group in group_by(rows, lambda row: row[0]).values()
        for row, total in zip(group, accumulate(row[2] for row in group))
    ]
    assert_same_rows(
        to_sorted_tuples(with_running_total(df, ["k"], ["n"], col("v"), "total")),
        expected,
    )


def test_row_number_spreads_single_large_group_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(spark.range(20_000), [], [desc("id")], "place")
        correct_df = numbered_df.where("place = 20000 - id")
        assert correct_df.count() == 20_000
        assert largest_partition_fraction(correct_df) < 0.3


def test_prefix_join_finds_all_matches(spark):
    rng = random.Random(1)
    texts = [(rng.randint(0, 1), word) for word in words(rng, 200, 6)]
    prefixes = [(rng.randint(0, 1), word) for word in words(rng, 40, 4)]
    joined_df = prefix_join(
        spark.createDataFrame([*texts, (0, None)], "k int, text string"),
        "text",
        spark.createDataFrame([*prefixes, (0, None)], "k int, prefix string"),
        "prefix",
        ["k"],
    )
    expected = [
        (k, t, p)
        for k, t in texts
        for key, p in prefixes
        if k == key and t.startswith(p)
    ]
    assert_same_rows(
        to_sorted_tuples(joined_df.select("k", "text", "prefix")), expected
    )


def test_substring_join_finds_all_occurrences(spark):
    rng = random.Random(2)
    texts = words(rng, 100, 14)
    terms = sorted({*words(rng, 80, 9), *texts[::7]})
    joined_df = substring_join(
        spark.createDataFrame(zip(texts), "text string"),
        "text",
        spark.createDataFrame(zip(terms), "term string"),
        "term",
    )
    positions = [(text, offset) for text in texts for offset in range(len(text) + 1)]
    expected = [
        (text, term)
        for text, offset in positions
        for term in terms
        if text.startswith(term, offset)
    ]
    assert_same_rows(to_sorted_tuples(joined_df.select("text", "term")), expected)


def test_rolling_windows_span_buckets_and_date_gaps(spark):
    days = random.Random(3).sample(range(-BUCKET_DAYS, 2 * BUCKET_DAYS), 1500)
    epoch = date(1970, 1, 1)
    daily_df = spark.createDataFrame(
        [(epoch + timedelta(n), n) for n in days], "date date, v int"
    )
    rolling_df = with_rolling_aggregates(
        daily_df, {"short": (F.sum("v"), 7), "long": (F.sum("v"), 1500)}
    )
    expected = [
        (n, *(sum(m for m in days if 0 <= n - m < size) for size in (7, 1500)))
        for n in days
    ]
    assert_same_rows(to_sorted_tuples(rolling_df.drop("date")), expected)


def test_transitive_closure_handles_long_chain_with_cycles(spark):
    edges = [(n, n + 1) for n in range(70)] + [(30, 10), (5, 5), (0, 3), (0, 3)]
    edges_df = spark.createDataFrame(
        [("g", *edge) for edge in edges] + [("other", 70, 0)],
        "g string, source int, target int",
    )
    graph = {
        node: [t for _, t in out_edges]
        for node, out_edges in group_by(edges, lambda edge: edge[0]).items()
    }
    expected = [
        ("g", node, *reachable)
        for node in graph
        for reachable in reach(graph, node).items()
    ]
    assert_same_rows(
        to_sorted_tuples(transitive_closure(edges_df, "g")),
        [*expected, ("other", 70, 0, 1)],
    )


def test_linear_forecast_skips_missing_days(spark):
    rows = [
        ("a", date(2025, 1, 1), 6),
        ("a", date(2025, 1, 3), 2),
        ("b", date(2025, 1, 1), 1),
    ]
    df = spark.createDataFrame(rows, "k string, day date, v int")
    assert to_sorted_tuples(forecast(df, "v", "day", 2, ["k"])) == [
        ("a", 1, date(2025, 1, 4), 0.0),
        ("a", 2, date(2025, 1, 5), -2.0),
    ]
    with pytest.raises(InvalidSpec):
        forecast(df, "v", "day", 0)


def test_seasonal_forecast_recovers_trend_and_seasonality(spark):
    seasonality = [1.2, 1.4, 1.2, 1.1, 0.9, 0.0, 0.4]
    actuals = [
        (date(2025, 1, 1) + timedelta(n), (100 + n) * seasonality[n % 7], n)
        for n in range(238)
    ]
    series_df = spark.createDataFrame(
        actuals, "date date, actual double, n int"
    ).selectExpr("*", "'x' AS k", "IF(n < 210, actual, NULL) AS known")
    for row in (
        seasonal_forecast(series_df, "known", "date", ["k"]).where("n >= 210").collect()
    ):
        assert row.forecast == pytest.approx(row.actual, rel=0.03)
