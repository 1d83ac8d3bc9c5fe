"""Prefix and substring matching between two large tables, implemented as equi-joins.

As a join condition, `startswith` or `contains` compares every pair of rows. These joins instead
extract substrings as join keys, only at positions and lengths where a match is possible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    left,
    length,
    octet_length,
    substr,
    when,
    zeroifnull,
)

from demoyard.operators.lookup import lookup_join


def prefix_join(
    texts: DataFrame,
    text_col: str,
    prefixes: DataFrame,
    prefix_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join rows with equal `keys` where `text_col` starts with `prefix_col`.

    Each text yields one candidate per distinct prefix length for its key, regardless of the number
    of prefixes. Slicing is done in bytes to avoid counting characters.
    """
    binary_prefixes = prefixes.withColumn("_start", col(prefix_col).cast("binary"))
    lengths = binary_prefixes.groupBy(*keys).agg(
        collect_set(length("_start")).alias("_lengths")
    )
    candidates = (
        lookup_join(texts, lengths, keys, "inner")
        .withColumn("_length", explode("_lengths"))
        .where(col("_length") <= octet_length(text_col))
        .select(
            *texts.columns,
            left(col(text_col).cast("binary"), "_length").alias("_start"),
        )
    )
    return lookup_join(candidates, binary_prefixes, [*keys, "_start"], "inner").drop(
        "_start"
    )


def substring_join(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join rows where `text_col` contains `term_col`, returning one row per occurrence.

    A term's anchor is its longest prefix whose length is 0 or a power of two. Texts are split into
    n-grams of those few lengths; an n-gram that matches an anchor determines which term lengths to
    try at that position. Nearly all other n-grams are dropped in the task that generates them.
    """
    term_length = length(term_col)
    anchor_length = when(
        term_length > 0, expr(f"shiftleft(1, length(bin(length({term_col}))) - 1)")
    )
    anchors = terms.groupBy(
        left(term_col, zeroifnull(anchor_length)).alias("_anchor")
    ).agg(collect_set(term_length).alias("_lengths"))
    anchor_lengths = anchors.agg(collect_set(length("_anchor"))).scalar()

    def extract_ngram(length_col: str) -> Column:
        return substr(text_col, "_at", length_col)

    ngrams = (
        texts.withColumn("_sizes", anchor_lengths)
        .withColumn("_size", explode("_sizes"))
        .where(col("_size") <= length(text_col))
        .withColumn(
            "_at", expr(f"explode(sequence(1, length({text_col}) - _size + 1))")
        )
        .select(*texts.columns, "_at", extract_ngram("_size").alias("_anchor"))
    )
    candidates = (
        lookup_join(ngrams, anchors, ["_anchor"], "inner")
        .withColumn("_size", explode("_lengths"))
        .where(f"_at + _size - 1 <= length({text_col})")
        .select(*texts.columns, extract_ngram("_size").alias(term_col))
    )
    return lookup_join(candidates, terms, [term_col], "inner")
