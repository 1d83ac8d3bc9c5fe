"""Near-duplicate detection by tiled cosine similarity, pruned along the principal components.

After rotating onto the principal axes, the leading terms account for most of a dot product, and
the remainder is bounded by the product of the two suffix norms. Tile comparisons accumulate the
leading dimensions first and prune vectors that can no longer reach the threshold. Pairs of tiles,
and pairs of blocks within them, are skipped when their bounding boxes are too far apart on the
leading axes. Both bounds are conservative, so no match is missed; how much they prune depends on
how unevenly the variance is distributed across the axes.

Identical vectors are compared once, and each tile pair emits only counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    size,
    to_json,
)

from demoyard.errors import InvalidSpec
from demoyard.llm import ragged
from demoyard.llm.components import union_components, with_components
from demoyard.llm.groups import with_group_aggregates
from demoyard.llm.kd_tree import KdTree, squared_box_distances
from demoyard.llm.vectors import (
    Regions,
    as_matrix,
    partition_into_tiles,
    lookup_by_region,
    get_rows_per_chunk,
    normalize_rows,
    filter_valid_vectors,
    get_target_task_count,
)
from demoyard.operators.sizing import get_shuffle_partitions
from demoyard.sources.scratch import materialize

BOUNDING_BOX_DIMS = 16
NUM_PRUNING_STAGES = 4

# Tiles are compared in square blocks that fit in the CPU cache.
LEAF_SIZE = 512

# Margin for bounds computed in single precision; matches are verified in double precision.
TOLERANCE = 1e-3

_LINK_COUNTS_SCHEMA = "first_id bigint, root bigint, links bigint"


def find_embedding_duplicates(
    df: DataFrame, threshold: float = 0.9, tile_rows: int | None = None
) -> DataFrame:
    """Find near-duplicate embeddings, returning (vec_id, n_links, component_id, kept) per row.

    Two vectors match if their cosine similarity is at least `threshold`. `df` must have vec_id and
    embedding; other columns are ignored. n_links is the number of other ids that match directly,
    and component_id is the minimum id in the connected component. Rows excluded by
    `filter_valid_vectors` match nothing and are kept, rows with the same id share one result, and
    shorter vectors are zero-padded.

    Each task holds two tiles of about `tile_rows` vectors. The default is derived from the table
    and cluster size, up to a fixed limit. The tile size does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise InvalidSpec("the cosine threshold must be above 0 and at most 1")
    hashed_df = filter_valid_vectors(df).withColumn(
        "digest", sha2(to_json("embedding"), 256)
    )
    aggregates = {"first_id": F.min("vec_id"), "copies": F.count("*")}
    vectors_df = materialize(
        with_group_aggregates(hashed_df, "digest", "vec_id", **aggregates).drop(
            "digest"
        )
    )
    link_counts_df = _count_links(
        vectors_df.where("vec_id = first_id"), threshold, tile_rows
    )

    # Aggregate exact duplicates with their representative's link counts in one salted group.
    members_df = vectors_df.selectExpr(
        "first_id", "vec_id", "bigint(vec_id <> first_id) AS links"
    )
    combined_df = members_df.unionByName(
        link_counts_df.drop("root"), allowMissingColumns=True
    )
    totals_df = with_group_aggregates(
        combined_df, "first_id", "vec_id", n_links=F.sum("links")
    )
    result_df = df.select("vec_id").join(
        totals_df.select("vec_id", "n_links"), "vec_id", "left"
    )
    edges_df = link_counts_df.select("first_id", "root").union(
        vectors_df.select("first_id", "vec_id")
    )
    return with_components(result_df.fillna(0, ["n_links"]), "vec_id", edges_df)


def principal_axes(vectors_df: DataFrame, dim: int) -> np.ndarray:
    """Return the unit vectors' principal axes as columns, ordered by decreasing second moment."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = normalize_rows(as_matrix(batch["embedding"], dim))
            total += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(total))
        yield pa.record_batch([cells, total.ravel()[cells]], ["cell", "moment"])

    partial_df = vectors_df.select("embedding").mapInArrow(
        compute_second_moments, "cell bigint, moment double"
    )
    totals = partial_df.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.bincount(
        totals["cell"].to_numpy(), totals["moment"].to_numpy(), dim * dim
    )
    return np.linalg.eigh(moments.reshape(dim, dim), UPLO="L")[1][:, ::-1].copy()


def _count_links(
    distinct_df: DataFrame, threshold: float, tile_rows: int | None
) -> DataFrame:
    """Return each matched vector's link count and local component root, per tile pair."""
    spark = distinct_df.sparkSession
    count, dim = distinct_df.agg(F.count("*"), F.max(size("embedding"))).first()
    if not count:
        return spark.createDataFrame([], _LINK_COUNTS_SCHEMA)
    comparator = _TileComparator(principal_axes(distinct_df, dim), threshold)
    tile_rows = tile_rows or get_rows_per_chunk(
        count, math.isqrt(2 * get_target_task_count(distinct_df)), dim
    )
    tiles_df, regions = partition_into_tiles(
        distinct_df, count, comparator.leading, tile_rows
    )

    def build_tile_id(region_column: str, tile_column: str):
        return col(tile_column).cast("long") * len(regions.tiles) + col(region_column)

    tile_id = build_tile_id("region", "tile")
    other_tile_id = build_tile_id("other_region", "other_tile")
    last_tile = lookup_by_region(regions.tiles, "other_region") - 1
    replicated_df = (
        tiles_df.join(
            broadcast(
                spark.createDataFrame(_find_candidate_regions(regions, threshold))
            ),
            "region",
        )
        .withColumn("other_region", explode("near"))
        .withColumn("other_tile", explode(sequence(lit(0), last_tile)))
        .withColumns(
            {
                "low": least(tile_id, other_tile_id),
                "high": greatest(tile_id, other_tile_id),
            }
        )
        .select(
            "low",
            "high",
            (tile_id > other_tile_id).alias("second"),
            "first_id",
            "copies",
            "embedding",
        )
    )
    tile_pairs = replicated_df.repartition(
        get_shuffle_partitions(spark), "low", "high"
    ).groupBy("low", "high")
    return materialize(
        tile_pairs.applyInArrow(
            lambda pair: comparator.tally(pair), _LINK_COUNTS_SCHEMA
        )
    )


def _max_squared_distance(threshold: float) -> float:
    """Return the squared distance beyond which two unit vectors cannot match."""
    return 2 - 2 * threshold + TOLERANCE


def _find_candidate_regions(regions: Regions, threshold: float) -> pa.Table:
    """List the regions close enough to match each region, at most `MAX_REGIONS` squared pairs."""
    non_empty = np.flatnonzero(regions.tiles)
    distances = (
        regions.gaps(regions.lows[region], regions.highs[region])
        for region in non_empty
    )
    candidates = [
        np.flatnonzero(dist <= _max_squared_distance(threshold)).astype(np.int32)
        for dist in distances
    ]
    return pa.table({"region": non_empty.astype(np.int32), "near": candidates})


@dataclass(frozen=True)
class _TileComparator:
    axes: np.ndarray
    threshold: float

    def leading(self, embeddings: pa.Array) -> np.ndarray:
        return (
            normalize_rows(as_matrix(embeddings, len(self.axes)))
            @ self.axes[:, :BOUNDING_BOX_DIMS]
        )

    def tally(self, pair: pa.Table) -> pa.Table:
        """Count matches between two tiles, or within a tile that is paired with itself."""
        pair = pair.sort_by([("second", "ascending"), ("first_id", "ascending")])
        points = self.leading(pair["embedding"])
        left_size = len(pair) - int(pair["second"].to_numpy().sum())
        left_blocks = _group_nearby_points(points, 0, left_size)
        blocks = left_blocks + _group_nearby_points(points, left_size, len(pair))
        order = np.concatenate(blocks)
        bounds = ragged.lengths_to_bounds([*map(len, blocks)])
        lows, highs = (
            ufunc.reduceat(points[order], bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        )

        pair, block_rows = pair.take(order), np.split(
            np.arange(len(pair)), bounds[1:-1]
        )
        ids = pair["first_id"].to_numpy()
        copies = pair["copies"].to_numpy()
        vectors = _SegmentedVectors(
            as_matrix(pair["embedding"], len(self.axes)), self.axes
        )
        is_self_pair = pair["low"][0] == pair["high"][0]
        roots = np.arange(len(pair))
        link_counts = np.zeros(len(pair), np.int64)
        for left in range(len(left_blocks)):
            is_candidate = squared_box_distances(
                lows, highs, lows[left], highs[left]
            ) <= _max_squared_distance(self.threshold)
            is_candidate[: left if is_self_pair else len(left_blocks)] = False
            for right in np.flatnonzero(is_candidate):
                src, dst = vectors.links(
                    block_rows[left], block_rows[right], self.threshold
                )
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                roots = union_components(roots, src, dst)
        return pa.table(
            {"first_id": ids, "root": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _group_nearby_points(points: np.ndarray, start: int, end: int) -> list[np.ndarray]:
    """Partition the indices from `start` to `end` into blocks of nearby points."""
    if start == end:
        return []
    tree = KdTree(points[start:end], math.ceil((end - start) / LEAF_SIZE))
    return [start + leaf for leaf in tree.leaves]


class _SegmentedVectors:
    """Rotated unit vectors split into segments of dimensions, each stored with its suffix norm."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.vectors = vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        rotated = (normalize_rows(vectors) @ axes).astype(np.float32)
        step = math.ceil(len(axes) / NUM_PRUNING_STAGES)
        self.stages = [
            (
                rotated[:, start : start + step].copy(),
                np.linalg.norm(rotated[:, start + step :], axis=1),
            )
            for start in range(0, len(axes), step)
        ]

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs with left < right whose cosine similarity meets `threshold`."""
        partial_dots = np.zeros((len(left), len(right)), np.float32)
        if left[-1] >= right[0]:
            partial_dots[left[:, None] >= right] = -np.inf
        for segment, suffix_norms in self.stages:
            partial_dots += segment[left] @ segment[right].T
            upper_bound = np.outer(suffix_norms[left], suffix_norms[right])
            upper_bound += partial_dots
            is_candidate = upper_bound >= threshold - TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            left, right = left[row_mask], right[column_mask]
            if not len(left):
                return left, right
            partial_dots = partial_dots.compress(row_mask, axis=0).compress(
                column_mask, axis=1
            )
        norm_products = np.sqrt(np.outer(self.squares[left], self.squares[right]))
        left_pos, right_pos = np.nonzero(
            self.vectors[left] @ self.vectors[right].T / norm_products >= threshold
        )
        is_ordered = left[left_pos] < right[right_pos]
        return left[left_pos][is_ordered], right[right_pos][is_ordered]
