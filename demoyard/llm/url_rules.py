"""URL allow and block rules, implemented with only built-in Spark expressions.

Evaluating every rule's regex on every URL would require a cross join. Instead, each rule is indexed
by one token that any matching URL must contain, choosing the least frequent among the URLs. An
equi-join on tokens finds each URL's few candidate rules, and only their regexes are evaluated.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    format_string,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    struct,
    transform,
    translate,
    zeroifnull,
)

from demoyard.operators.lookup import lookup_join
from demoyard.operators.sieve import apply_bloom_filter
from demoyard.sources.scratch import materialize

# Catch-all token added to every URL. It is the join key for rules that have no other token.
ANY_URL = "*"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    df = spark.range(1).select(explode(rule_array).alias("rule"))
    return df.selectExpr("rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for each row of `pages` (page_id, url).

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased; the path continues
    to `?` or `#`. Both are empty if the url is null or has no `://`. Duplicate rows and rows
    with a null id are classified like any other, and extra columns are ignored.

    A rule (verdict, host, path) matches its host and all subdomains, with its path as a prefix.
    `*` matches any characters within the host or path. The longest rule takes precedence, then
    `block` over `allow`. If none matches, rule is null and the verdict is `default`. A null rule
    path is treated as empty; rules with a null host or verdict are ignored.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    tokens = urls.withColumn(
        "token", explode(_tokens(col("host"), col("path"), r"\w+"))
    )

    index = _index(_compile_rules(rules), tokens)
    candidates = lookup_join(
        apply_bloom_filter(tokens, index, ["token"]), index, ["token"], "inner"
    )
    matches = candidates.where(regexp_like(concat("host", "path"), col("pattern")))
    priority = struct(length("rule"), "verdict", "rule").alias("fit")
    # Union URLs with their matches so partial aggregation reduces even hot keys before the shuffle.
    classified = (
        urls.unionByName(
            matches.select(*urls.columns, priority), allowMissingColumns=True
        )
        .groupBy(*urls.columns)
        .agg(F.max("fit").alias("best"), count_if(col("fit").isNull()).alias("rows"))
        .withColumn("row", explode(sequence(lit(1), "rows")))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return classified.select(*urls.columns, "best.rule", verdict)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct matches of `pattern` plus `ANY_URL`, prefixing path tokens with `/`."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(pattern), 0) for part in (host, path)
    )
    prefixed_tokens = transform(path_tokens, lambda token: concat(lit("/"), token))
    return array_distinct(concat(host_tokens, prefixed_tokens, array(lit(ANY_URL))))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return (rule, verdict, pattern, token), with one row per rule and candidate index token."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))

    def glob_to_regex(part: Column, wildcard: str) -> Column:
        escaped = regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")
        return replace(escaped, lit("*"), lit(wildcard))

    template = r"(?s)\A(?:[^/]*\.)?%s(?=/|\z)%s"
    pattern = format_string(
        template, glob_to_regex(host, "[^/]*"), glob_to_regex(path, ".*")
    )
    # Skip tokens next to a wildcard or at the end of the path prefix: they may be longer in a URL.
    complete_tokens = _tokens(host, concat(path, lit("*")), r"(?<![\w*])\w++(?!\*)")
    return rules.dropna(subset=["verdict", "host"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(complete_tokens).alias("token"),
    )


def _index(rule_tokens: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its token that occurs in the fewest URLs."""
    counts = (
        apply_bloom_filter(url_tokens, rule_tokens, ["token"]).groupBy("token").count()
    )
    sort_key = struct(col("token") == ANY_URL, zeroifnull("count"), "token")
    by_rule = rule_tokens.join(counts, "token", "left").groupBy(
        "rule", "verdict", "pattern"
    )
    return materialize(by_rule.agg(min_by("token", sort_key).alias("token")))
