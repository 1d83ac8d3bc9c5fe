import html
import json
from datetime import date
from urllib.parse import quote_plus, unquote, unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, to_json

from demoyard.errors import InvalidSpec
from demoyard.functions import json_values, paths, templates, text, times, urls
from demoyard.functions.settings import (
    flatten_settings,
    merge_settings,
    unflatten_settings,
)
from tests.brute_force.catalog import merged
from tests.brute_force.runs import format_duration
from tests.support import evaluate_column_function

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["a", "b", 'c/"']),
    st.recursive(
        st.sampled_from([None, 1, True, "x", "{}", "", [], [1, {"a": None}]]),
        lambda children: st.dictionaries(st.sampled_from("ab"), children),
        max_leaves=4,
    ),
)


def batches_of(strategy):
    return st.lists(strategy, min_size=60, max_size=60)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.user_name,
            {"a.b@x": "a_b", "nobody": "nobody", "a@b@c": "a_b", "é🚀@x": "__"},
        ),
        (text.trimmed, {" a ": "a", "  ": None, "\ta": "\ta", None: None}),
        (text.strip_colours, {"\x1b[1;31mred\x1b[m\x1b[K": "red\x1b[K"}),
        (lambda c: text.truncate(c, 2), {"ab": "ab", "🚀bc": "🚀b...", None: None}),
        (
            lambda c: text.after_prefix(c, ["a_", "b_"]),
            {"b_x": "x", "a_": "", "A_x": None},
        ),
        (
            lambda c: text.replace_first(c, "a+", "$1"),
            {"baaba": "b$1ba", "b": "b", "": ""},
        ),
        (
            paths.clean_path,
            {
                "a/b": "a/b",
                "../a": "a",
                "../../a/b/c": "b/c",
                "../..": "",
                "a..b/c": "a..b/c",
            },
        ),
        (paths.collapse_climbs, {"a/b/../c": "a/c", "../a": "a", "a/./../b": "a/b"}),
        (paths.parent_of, {"a/b/c": "a/b", "a": None, "/a": ""}),
        (paths.lineage, {"a/b/c": ["a", "a/b", "a/b/c"], "/a": ["", "/a"]}),
        (
            lambda c: paths.resolve_relative_path(lit("a/b/here"), c),
            {"./x": "a/b/x", "../x//y": "a/x/y", "../../../x": "x", "": "a/b"},
        ),
        (
            lambda c: paths.is_direct_child(c, "a/b"),
            {"a/b/c": True, "a/b/c/d": False, "a/b_old/c": False, "a/b": False},
        ),
        (
            times.iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-1-5": None,
                "2025": None,
            },
        ),
        (
            lambda c: to_json(json_values.parse_strict(c)),
            {
                ' {"a": 1} ': '{"a":1}',
                '{"a": 1, "a": 2}': '{"a":2}',
                **dict.fromkeys(
                    ['{"a": 1} x', "1, 2", "{}]", '{"a": 1,}', "{'a': 1}", "", None]
                ),
            },
        ),
        (
            lambda c: urls.decode_parameter(
                urls.extract_raw_parameter(urls.extract_query(c), "a")
            ),
            {
                "x?a=1&a=2": "1",
                "x?ba=1": None,
                "x?a=&a=2": None,
                "x?b=1#&a=2": None,
                "x?a=b+%": "b %",
            },
        ),
    ],
)
def test_column_functions_return_expected_values(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == list(cases.values())


@batch_settings
@given(batches_of(st.text()))
def test_encoders_match_python_stdlib(spark, values):
    assert evaluate_column_function(spark, urls.form_encode, values) == list(
        map(quote_plus, values)
    )
    assert evaluate_column_function(spark, text.escape_html, values) == list(
        map(html.escape, values)
    )
    assert (
        list(map(unquote, evaluate_column_function(spark, urls.percent_encode, values)))
        == values
    )


@batch_settings
@given(batches_of(st.lists(st.sampled_from([*"%%+-041zé ", "%C3%A9"])).map("".join)))
def test_decoders_preserve_invalid_percent_escapes(spark, values):
    values = [*values, "%-05d", "%+5"]
    assert evaluate_column_function(spark, urls.percent_decode, values) == list(
        map(unquote, values)
    )
    assert evaluate_column_function(spark, urls.form_decode, values) == list(
        map(unquote_plus, values)
    )


@batch_settings
@given(batches_of(st.tuples(JSON_OBJECTS, JSON_OBJECTS)))
def test_merge_settings_performs_deep_merge(spark, pairs):
    def merge_pair(pair_col):
        return unflatten_settings(
            merge_settings(
                flatten_settings(pair_col[0], "low"),
                flatten_settings(pair_col[1], "high"),
            )
        )

    json_pairs = [[json.dumps(layer, indent=1) for layer in pair] for pair in pairs]
    results = evaluate_column_function(spark, merge_pair, json_pairs, "array<string>")
    assert list(map(json.loads, results)) == [merged(*pair) for pair in pairs]


def test_format_duration_selects_unit_before_rounding_half_to_even(spark):
    durations_ms = [
        0,
        500,
        1500,
        2500,
        59_999,
        60_000,
        63_000,
        69_000,
        3_599_999,
        3_600_000,
        3_780_001,
    ]
    formatted = evaluate_column_function(
        spark, lambda ms: times.format_duration(lit(1), ms + 1), durations_ms, "bigint"
    )
    assert formatted == [format_duration(1, 1 + ms) for ms in durations_ms]
    assert formatted[3:7] == ["2s", "60s", "1.0m", "1.0m"]


def test_format_millis_handles_missing_and_extreme_timestamps(spark):
    formatted = evaluate_column_function(
        spark, times.format_millis, [1999, -1, 0, None, 2**63 - 1], "bigint"
    )
    assert formatted[:4] == ["1970-01-01 00:00:01", "1969-12-31 23:59:59", "N/A", "N/A"]
    assert formatted[4] == "292278994-08-17 07:12:55"


def test_template_substitution_is_not_recursive(spark):
    values = expr("map('A', '{{B}}', 'B', '$1')")
    statement = "{{A}} {{B}} {{DYNAMIC_X}}"
    expected = "{{B}} $1 {{DYNAMIC_X}}"
    assert evaluate_column_function(
        spark, lambda c: templates.render_template(c, values), [statement]
    ) == [expected]
    assert templates.render_statement(statement, {"A": "{{B}}", "B": "$1"}) == expected
    with pytest.raises(InvalidSpec, match="' A '"):
        templates.render_statement("{{ A }}", {"A": "x"})
