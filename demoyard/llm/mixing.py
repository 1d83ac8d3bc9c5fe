"""Mix sources to target weights using dependent rounding (the pivotal method).

A source's target implies the same fractional number of copies for each of its documents. Rounding
them independently would add random error to the total. Instead, documents are paired, and word
budget is randomly transferred between them until one has an integer number of copies
(Deville and Tillé, 1998). Each step preserves the pair's total word count and each document's
expected copies. Each node of the reduction tree passes its one remaining fractional document to its
parent, so a source of any size is rounded in many small tasks.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from demoyard.errors import InvalidSpec
from demoyard.llm.groups import map_groups, uniform
from demoyard.operators.lookup import lookup_join
from demoyard.operators.running import with_row_number
from demoyard.sources.scratch import materialize

# Copy counts within this distance of an integer are treated as integers.
TOLERANCE = 1e-9


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return (doc_id, source, size) for each row, materialized so the texts are read only once."""
    return materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = materialize(sizes.select("source").distinct())
    numbered = with_row_number(sources, [], [asc_nulls_last("source")], "place")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return (source, documents, source_size, target), allocating `budget` * total size by weight.

    Each target is capped at `max_copies` times its source's size, and the excess is redistributed
    until no target exceeds its cap. A null source is treated like any other. A source with a
    missing, null or negative weight gets a target of 0; one listed twice uses the larger weight.
    """
    totals = sizes.groupBy("source").agg(
        expr("count(*) documents"), expr("sum(size) size")
    )
    sources = materialize(
        totals.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("documents").alias("documents"),
            zeroifnull(F.sum("size")).alias("source_size"),
            greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        .where("documents > 0")
    )
    cap = col("source_size").cast("double") * max_copies
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    return sources.withColumn("target", least(weight * scale, cap)).drop("weight")


def plan_mix(
    sizes: DataFrame, targets: DataFrame, fan_in: int = 512, seed: int = 0
) -> DataFrame:
    """Return each document's copy count as (doc_id, source, source_size, target, copies).

    `copies` is target / source_size rounded down or up, or 0 for a document with no words. Each
    source's total is within half a document of its target. Rows with the same doc_id and source,
    including nulls, are rounded together. The result depends on `seed` but not on partitioning.
    Each node of the reduction tree rounds about `fan_in` documents.
    """
    if fan_in < 2:
        raise InvalidSpec("a node must pair at least two documents")
    max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    doc_sizes = sizes.groupBy("doc_id", join_key).agg(
        zeroifnull(F.sum("size")).alias("size")
    )
    num_leaves = ceil(col("documents") / fan_in)
    pending = (
        lookup_join(doc_sizes, targets.select("*", join_key), ["key"], "inner")
        .withColumn("copies", expr("IF(size > 0, target / source_size, 0D)"))
        .withColumn("node", pmod(xxhash64("doc_id", lit(seed)), num_leaves))
        .drop("key", "documents")
    )

    # Process large documents first so that the remaining fractional one tends to be small.
    sort_order = [desc("size"), "doc_id"]
    is_integer = col("copies") == floor("copies")
    plan, level = pending.limit(0), 0
    while fan_in**level < max_source_docs:
        with_draws = pending.withColumn(
            "draw", uniform("doc_id", "source", lit(level), lit(seed))
        )
        schema = pending.schema.toNullable()
        rounded = materialize(
            map_groups(
                with_draws, ["source", "node"], sort_order, round_in_pairs, schema
            )
        )
        plan = plan.unionByName(rounded.where(is_integer))
        pending = rounded.where(~is_integer).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        level += 1
    copies = F.round("copies").cast("int").alias("copies")
    return plan.unionByName(pending).select(
        "doc_id", "source", "source_size", "target", copies
    )


def with_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join on doc_id and source, returning each original `row` and its `plan` as struct columns."""
    join_key = struct("doc_id", "source").alias("key")
    # Avoid a broadcast: the plan grows with the corpus and compresses so well that Spark
    # underestimates its size from the files.
    keyed_plan = plan.select(join_key, struct("*").alias("plan")).hint("shuffle_hash")
    return (
        df.select(join_key, struct("*").alias("row"))
        .join(keyed_plan, "key")
        .drop("key")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, unchanged, according to its copy count in the plan."""
    repeats = explode(array_repeat(lit(True), col("plan.copies")))
    return with_plan(docs, plan).select("row", repeats).select("row.*")


def round_in_pairs(documents: Iterator[dict]) -> Iterator[dict]:
    """Round `copies` for all but at most one document, preserving the sum of `copies * size`."""
    pending = None
    for document in documents:
        pair = [document]
        if pending and not _snap_to_integer(document):
            _round_pair(pending, document)
            pair, pending = [pending, document], None
        for member in pair:
            if _snap_to_integer(member):
                yield member
            else:
                pending = member
    if pending:
        yield pending


def _snap_to_integer(document: dict) -> bool:
    nearest = float(round(document["copies"]))
    if abs(document["copies"] - nearest) <= TOLERANCE:
        document["copies"] = nearest
    return document["copies"] == nearest


def _round_pair(first: dict, second: dict) -> None:
    """Transfer the maximum word budget in a random direction, with an expected transfer of zero."""

    def get_max_transfer(donor: dict, recipient: dict) -> float:
        surplus = (donor["copies"] - math.floor(donor["copies"])) * donor["size"]
        return min(
            surplus,
            (math.ceil(recipient["copies"]) - recipient["copies"]) * recipient["size"],
        )

    gain = get_max_transfer(second, first)
    loss = get_max_transfer(first, second)
    transfer = gain if second["draw"] * (gain + loss) < loss else -loss
    first["copies"] += transfer / first["size"]
    second["copies"] -= transfer / second["size"]
