"""Utilities for validating vectors and partitioning them into tiles of nearby vectors."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, pmod, struct

from demoyard.llm.groups import uniform
from demoyard.llm.kd_tree import KdTree, squared_box_distances
from demoyard.sources.scratch import materialize

# The maximum number of regions, and the vectors sampled per region to estimate the median splits.
# Each region is then hash-partitioned into as many tiles as it needs, so no rows are dropped.
MAX_REGIONS = 1024
SAMPLES_PER_REGION = 64

# A tile is replicated once per pairing, so tiles are as large as possible while giving each core
# this many tasks. Tile size is capped by element count, or by row count for wide vectors.
TASKS_PER_CORE = 4
MIN_TILE_ROWS = 1024
MAX_TILE_ELEMENTS = 1 << 22
WIDE_TILE_ROWS = 8192


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, embedding, norm) for rows with a non-null id and a finite, positive norm.

    This drops vectors that are null, empty or zero, or have a null or non-finite component.
    Duplicate ids are deduplicated, keeping the lexicographically largest valid vector.
    """
    norm = expr(
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    return (
        df.where(col("vec_id").isNotNull())
        .select(
            col("vec_id").cast("long"),
            struct("embedding", norm.alias("norm")).alias("it"),
        )
        .where((col("it.norm") > 0) & (col("it.norm") < math.inf))
        .groupBy("vec_id")
        .agg(F.max("it").alias("it"))
        .select("vec_id", "it.*")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding those shorter than `dim`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim))
    has_value = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def get_target_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    return TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism


def get_rows_per_chunk(n_rows: int, n_chunks: float, dim: int) -> int:
    """Return the chunk size that splits `n_rows` vectors into `n_chunks`, capped by task memory."""
    max_rows = max(MAX_TILE_ELEMENTS // dim, WIDE_TILE_ROWS)
    return min(max(math.ceil(n_rows / n_chunks), MIN_TILE_ROWS), max_rows)


def lookup_by_region(values: np.ndarray, region_col: str = "region") -> Column:
    """Look up each row's value in `values`, an array with one integer per region."""
    return expr(
        f"array({', '.join(str(int(value)) for value in values)})[{region_col}]"
    )


@dataclass(frozen=True)
class Regions:
    """The bounding box of the projected vectors and the tile count for each region."""

    lows: np.ndarray
    highs: np.ndarray
    tiles: np.ndarray

    def gaps(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each region's squared distance to a bounding box; infinity for empty regions."""
        return np.where(
            self.tiles > 0,
            squared_box_distances(self.lows, self.highs, low, high),
            np.inf,
        )


def partition_into_tiles(
    vectors: DataFrame,
    n_rows: int,
    project: Callable[[pa.Array], np.ndarray],
    tile_rows: int,
) -> tuple[DataFrame, Regions]:
    """Assign a region and a tile to each of the `n_rows` vectors.

    Regions are the leaves of a kd-tree over the embeddings transformed by `project`. Each is
    hash-partitioned by id into tiles of up to about `tile_rows`, which also spreads equal vectors.
    """
    n_regions = min(MAX_REGIONS, math.ceil(n_rows / tile_rows))
    sample_size = n_regions * SAMPLES_PER_REGION
    sample_key = uniform("vec_id")
    sample = (
        vectors.where(sample_key < 2 * sample_size / n_rows)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    points = project(sample.select("embedding").toArrow()["embedding"])
    tree = KdTree(points, n_regions)
    dim = points.shape[1]
    axes = tree.axes
    splits = tree.cuts
    depth = tree.depth

    @arrow_udf("region int, point array<double>")
    def assign_region(embeddings: pa.Array) -> pa.Array:
        points = project(embeddings)
        nodes = np.ones(len(points), np.int32)
        row_indices = np.arange(len(points))
        for _ in range(depth):
            nodes = 2 * nodes + (points[row_indices, axes[nodes]] >= splits[nodes])
        point_lists = pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * dim, points.ravel()
        )
        return pa.StructArray.from_arrays(
            [nodes - len(splits), point_lists], ["region", "point"]
        )

    with_region = vectors.withColumn("place", assign_region("embedding"))
    assigned = materialize(with_region.select(*vectors.columns, "place.*"))
    corners = [
        expr(
            "array("
            + ", ".join(f"{agg_func}(point[{axis}])" for axis in range(dim))
            + ")"
        )
        for agg_func in ("min", "max")
    ]
    regions = Regions(*np.zeros((2, len(splits), dim)), np.zeros(len(splits), np.int64))
    for region, size, low, high in (
        assigned.groupBy("region").agg(count("*"), *corners).collect()
    ):
        regions.lows[region], regions.highs[region] = low, high
        regions.tiles[region] = math.ceil(size / tile_rows)
    tile = pmod(F.hash("vec_id"), lookup_by_region(regions.tiles))
    return assigned.drop("point").withColumn("tile", tile), regions
