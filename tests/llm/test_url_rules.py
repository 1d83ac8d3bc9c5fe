"""Tests for URL rules, validated against brute-force matching of every rule to every URL."""

import random
import re

from demoyard.llm import queries
from demoyard.llm.url_rules import classify_urls, create_rule_table
from tests.llm.support import (
    TABLE_FIELDS,
    assert_matches_statement,
    make_df,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, to_sorted_tuples

# Synthetic URLs covering edge cases in rule matching.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://net/",
    "http://a.net",
    "http://a.net?x=/",
    "http://planet/",
    "HTTP://WWW.Example.NET/en/x#/de/",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://my-example.net/en/",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://example.com.evil.test/de/",
    "http://a.test/x.net/",
    "http://a.test/?to=http://b.net/",
    "http://É\n.org/fr/\nx",
    "http://example.com/de/" + "long/" * 200_000,
]


def test_url_verdicts_use_native_plan_and_match_reference(spark, data_dir, capsys):
    result = queries.url_verdicts(spark, data_dir)
    plan = get_query_plan(result, capsys)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian", plan)
    assert_matches_statement(result, "url_verdicts", data_dir)


def test_edge_case_urls_match_reference(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=list(enumerate(EDGE_CASE_URLS)))
    assert_matches_statement(
        queries.url_verdicts(spark, corpus_dir), "url_verdicts", corpus_dir
    )


def test_indexed_rule_lookup_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def join_random_parts(parts, separator):
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    def rule_matches(rule, host, path):
        host_pattern, path_pattern = (
            re.escape(part).replace(r"\*", ".*") for part in rule[1:]
        )
        return re.fullmatch(rf"(.*\.)?{host_pattern}", host) and re.match(
            path_pattern, path
        )

    url_parts = ["a", "ab", "b-a", "c+", "é"]
    rule_parts = ["a", "ab", "b-a", "c+", "é", "a*", "*b"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(rule_parts, "."),
            "/" + join_random_parts([*rule_parts, ""], "/"),
        )
        for _ in range(150)
    ] + [("block", "é*", "")]
    host_path_pairs = [
        (join_random_parts(url_parts, "."), "/" + join_random_parts(url_parts, "/"))
        for _ in range(600)
    ]
    expected = []
    for n, (host, path) in enumerate(host_path_pairs):
        matches = [
            (len(r[1] + r[2]), r[0], r[1] + r[2])
            for r in rules
            if rule_matches(r, host, path)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        expected.append((n, host, path, rule, verdict))
    urls = [
        (n, f"http://{host}{path}") for n, (host, path) in enumerate(host_path_pairs)
    ]
    pages = make_df(spark, urls, TABLE_FIELDS["pages"])
    classified_df = classify_urls(pages, create_rule_table(spark, rules), "block")
    assert_same_rows(to_sorted_tuples(classified_df), expected)


def test_classify_urls_handles_duplicate_rows_ties_and_incomplete_rules(spark):
    pages = make_df(
        spark, [(1, "x://a.test/b")] * 2 + [(None, "x://c.test")], TABLE_FIELDS["pages"]
    )
    rules = [
        ("allow", "A.test", "/"),
        ("block", "a.test", "/"),
        ("block", "a.test", "/"),
    ]
    rules += [("block", "c.test", None), (None, "a.test", "/b"), ("allow", None, "/b")]
    duplicate_row = (1, "a.test", "/b", "a.test/", "block")
    expected = [duplicate_row, duplicate_row, (None, "c.test", "", "c.test", "block")]
    assert_same_rows(
        to_sorted_tuples(classify_urls(pages, create_rule_table(spark, rules))),
        expected,
    )
    no_rules_df = classify_urls(pages, create_rule_table(spark, []))
    assert [row.verdict for row in no_rules_df.collect()] == ["allow"] * 3
