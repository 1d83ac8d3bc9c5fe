"""Prefix filtering (Xiao et al., 2008) to separate sets that share only frequent shingles.

Shingles are ordered by ascending frequency. In two similar sets, the first shared shingle precedes
the rest of their intersection, so it must fall in a short prefix of both. Boilerplate sorts last,
so it only links documents that contain little else.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, dense_rank, desc, explode, expr, when

from demoyard.llm.groups import with_group_aggregates
from demoyard.llm.texts import to_raw_bytes
from demoyard.operators.lookup import lookup_join
from demoyard.sources.scratch import materialize


def find_candidate_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges (id, root) that connect any two sets with Jaccard similarity >= `threshold`.

    `sets` has columns id and payload (the distinct shingles, packed at 8 bytes each). False
    positives are possible. Pairs are never enumerated, so cost is linear in the number of shingles.
    """
    size = expr("length(payload) div 8")
    shingle = explode(_unpack_numbers(col("payload")))
    shingles = materialize(
        sets.select("id", size.alias("size"), shingle.alias("shingle"))
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().where("count > 1")
    )

    # With threshold t, the intersection is at least t of either set and 2t/(1+t) of the smaller.
    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            col("remaining") * min_overlap.denominator
            >= col("size") * min_overlap.numerator
        )

    frequency_window = Window.partitionBy("id", "size").orderBy(
        desc("count"), "shingle"
    )
    prefixes = materialize(
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("remaining", dense_rank().over(frequency_window).cast("long"))
        .where(is_in_prefix(threshold))
        .select(
            "id",
            "shingle",
            is_in_prefix(2 * threshold / (1 + threshold)).alias("leads"),
        )
    )
    root_id = F.min(when(col("leads"), col("id")))
    return (
        with_group_aggregates(prefixes, "shingle", "id", root=root_id)
        .select("id", "root")
        .dropna()
    )


def _unpack_numbers(payload: Column) -> Column:
    @arrow_udf("array<bigint>")
    def unpack_int64(payloads: pa.Array) -> pa.Array:
        data, bounds = to_raw_bytes(payloads.cast(pa.binary()))
        return pa.ListArray.from_arrays(bounds // 8, data.view(np.int64))

    return unpack_int64(payload)
