"""Approximate nearest neighbour search by inner product, using a few random projections.

Under m Gaussian (2-stable) projections, a squared distance is scaled by a chi-square variable with
m degrees of freedom (Sun et al., 2014). The search therefore visits kd-tree points in order of
projected distance and scores each on its original vector. It terminates early once, according to
the chi-square distribution, any vector better than the current k-th is likely to have been seen.

The top levels of the kd-tree partition the table into regions, and each tile of a region builds its
subtree within its task. A query searches its nearest region first, then only the regions that the
same test cannot prune. How much is pruned depends on how much closer the true neighbours are than
other vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    asc,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
)

from demoyard.errors import InvalidSpec
from demoyard.llm.kd_tree import KdTree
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
from demoyard.operators.latest import keep_top_n_by_key
from demoyard.operators.sizing import get_shuffle_partitions
from demoyard.sources.scratch import materialize

LEAF_SIZE = 256

# Allows for floating-point error so that vectors tied with the k-th result are still scored.
TOLERANCE = 1e-9

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 12,
    confidence: float = 0.97,
    tile_rows: int = 16_384,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k` by inner product.

    Both inputs have vec_id and embedding; other columns are ignored. Rows are filtered by
    `filter_valid_vectors`, and shorter vectors are zero-padded. A query never matches its own id.
    Scores are exact, ties go to the smaller vec_id, and all candidates are returned if there are
    fewer than `k`. Each true neighbour is found with probability at least `confidence`.
    A task holds one tile of `tile_rows` vectors and one block of `block_rows` queries. By default,
    the block size grows with the workload, up to a fixed limit, to reduce tile replication.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise InvalidSpec(
            "k and projections must be positive, and confidence between 0 and 1"
        )
    vectors = materialize(filter_valid_vectors(vectors))
    queries = materialize(filter_valid_vectors(queries))
    max_dim = F.max(size("embedding"))
    num_vectors, vector_dim, max_norm = vectors.agg(
        F.count("*"), max_dim, F.max("norm")
    ).first()
    query_dim = queries.agg(max_dim).first()[0]
    if not num_vectors or not query_dim:
        return _best(vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), k)

    shape = (max(vector_dim, query_dim) + 1, projections)
    projection_matrix = np.random.default_rng(seed).normal(size=shape)
    strategy = _SearchStrategy(
        projection_matrix, max_norm, chi_square_quantile(projections, confidence), k
    )
    tiles, regions = partition_into_tiles(
        vectors, num_vectors, strategy.project_vectors, tile_rows
    )

    initial_routes = materialize(_route_to_nearest_region(queries, strategy, regions))
    candidates = _search_tiles(tiles, regions, initial_routes, strategy, block_rows)
    if np.count_nonzero(regions.tiles) > 1:
        initial_top_k = materialize(_best(candidates, k))
        min_scores = initial_top_k.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_queries = (
            initial_routes.drop("floor")
            .join(min_scores, "vec_id", "left")
            .fillna(-math.inf, ["floor"])
        )
        remaining_routes = materialize(
            _route_to_remaining_regions(bounded_queries, strategy, regions)
        )
        extra_candidates = _search_tiles(
            tiles, regions, remaining_routes, strategy, block_rows
        )
        candidates = initial_top_k.drop("rank").unionByName(extra_candidates)
    return _best(candidates, k)


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square quantile (inverse CDF) for `dof` degrees of freedom."""

    def cdf(value: float) -> float:
        half, log_half = value / 2, math.log(value / 2)
        powers = (dof / 2 + n for n in range(int(value) + 100))
        return sum(math.exp(p * log_half - half - math.lgamma(p + 1)) for p in powers)

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


@dataclass(frozen=True)
class _SearchStrategy:
    """The random projection and early termination test used by a search.

    Vectors are divided by the maximum norm (`longest`) and mapped onto the unit sphere by adding
    one coordinate. The point nearest to a unit query then has the largest inner product.
    """

    gaussians: np.ndarray
    longest: float
    quantile: float
    k: int

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        return as_matrix(embeddings, len(self.gaussians) - 1)

    def project_vectors(self, embeddings: pa.Array) -> np.ndarray:
        scaled = self.matrix(embeddings) / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return scaled @ self.gaussians[:-1] + np.outer(extra_coord, self.gaussians[-1])

    def project_queries(self, embeddings: pa.Array) -> np.ndarray:
        return normalize_rows(self.matrix(embeddings)) @ self.gaussians[:-1]

    def reach(self, min_score: float, query_norm: float) -> float:
        """Return the squared projected distance beyond which reaching `min_score` is too unlikely."""
        return self.quantile * (
            2 - 2 * min_score / query_norm / self.longest + TOLERANCE
        )

    def search_tile(self, tile: pa.Table, block: pa.Table) -> pa.Table:
        """For each query in the block, return the tile's top k vectors scoring at least its `floor`."""
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(tile) and len(block):
            index = _TileIndex(self, tile)
            queries = zip(
                self.matrix(block["embedding"]),
                self.project_queries(block["embedding"]),
            )
            for row, (query, point) in zip(
                block.select(["vec_id", "floor"]).to_pylist(), queries
            ):
                top_k = index.search(row["vec_id"], query, point, row["floor"])
                results.append((np.full(len(top_k[0]), row["vec_id"]), *top_k))
        columns = [np.concatenate(column) for column in zip(*results)]
        return pa.table(columns, ["query_id", "vec_id", "score"])


class _TileIndex:
    """A tile's vectors, indexed by a kd-tree over their projections."""

    def __init__(self, strategy: _SearchStrategy, tile: pa.Table):
        self._search = strategy
        self._ids = tile["vec_id"].to_numpy()
        self._vectors = strategy.matrix(tile["embedding"])
        self._rough = (self._vectors / strategy.longest).astype(np.float32)
        num_leaves = math.ceil(len(tile) / LEAF_SIZE)
        self._tree = KdTree(strategy.project_vectors(tile["embedding"]), num_leaves)

    def search(
        self, query_id: int, query: np.ndarray, point: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score projected neighbours until the termination test passes; return top-k ids and scores.

        A single-precision product first filters out candidates that are certainly below `min_score`.
        """
        strategy = self._search
        norm = np.linalg.norm(query)
        query_f32 = (query / norm).astype(np.float32)
        error_bound = (len(query) + 2) * 2.0**-23
        ids, scores = self._ids[:0], np.zeros(0)
        for candidates in self._tree.nearest_first(
            point, lambda: strategy.reach(min_score, norm)
        ):
            approx_scores = self._rough.take(candidates, axis=0) @ query_f32
            candidates = candidates[
                approx_scores >= min_score / norm / strategy.longest - error_bound
            ]
            candidates = candidates[self._ids[candidates] != query_id]
            # Unlike a matrix product, einsum gives equal vectors equal scores regardless of position.
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self._vectors[candidates], query)]
            )
            ids = np.concatenate([ids, self._ids[candidates]])
            order = np.lexsort([ids, -scores])[: strategy.k]
            order = order[scores[order] >= min_score]
            ids, scores = ids[order], scores[order]
            if len(order) == strategy.k:
                min_score = scores[-1]
        return ids, scores


def _route_to_nearest_region(
    queries: DataFrame, strategy: _SearchStrategy, regions: Regions
) -> DataFrame:
    """Assign each query its nearest region and an initial minimum score (`floor`) of -inf."""

    @arrow_udf("int")
    def find_nearest_region(embeddings: pa.Array) -> pa.Array:
        points = strategy.project_queries(embeddings)
        return pa.array(
            [regions.gaps(point, point).argmin() for point in points], pa.int32()
        )

    initial_regions = array(find_nearest_region("embedding"))
    return queries.withColumns({"regions": initial_regions, "floor": lit(-math.inf)})


def _route_to_remaining_regions(
    queries: DataFrame, strategy: _SearchStrategy, regions: Regions
) -> DataFrame:
    """Replace each query's searched regions with the remaining ones that cannot be pruned."""

    @arrow_udf("array<int>")
    def find_candidate_regions(
        embeddings: pa.Array, min_scores: pa.Array, norms: pa.Array
    ) -> pa.Array:
        squared_radii = strategy.reach(min_scores.to_numpy(), norms.to_numpy())
        routes = [
            np.flatnonzero(
                (regions.gaps(point, point) <= squared_radius) & (regions.tiles > 0)
            ).tolist()
            for point, squared_radius in zip(
                strategy.project_queries(embeddings), squared_radii
            )
        ]
        return pa.array(routes, pa.list_(pa.int32()))

    candidate_regions = find_candidate_regions("embedding", "floor", "norm")
    return queries.withColumn("regions", array_except(candidate_regions, "regions"))


def _search_tiles(
    tiles: DataFrame,
    regions: Regions,
    routes: DataFrame,
    strategy: _SearchStrategy,
    block_rows: int | None,
) -> DataFrame:
    """Search every tile of each region with every block of the queries routed to that region."""
    region_queries = routes.withColumn("region", explode("regions")).drop("regions")
    query_counts = np.zeros(len(regions.tiles), np.int64)
    for region, count in region_queries.groupBy("region").count().collect():
        query_counts[region] = count
    num_searches = int(query_counts @ regions.tiles)
    block_rows = block_rows or get_rows_per_chunk(
        num_searches, get_target_task_count(tiles), len(strategy.gaussians)
    )
    block_counts = -(-query_counts // block_rows)

    group_keys = ["region", "tile", "block"]
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    tiles = tiles.where(lookup_by_region(block_counts) > 0).withColumn(
        "block", explode(sequence(lit(0), lookup_by_region(block_counts) - 1))
    )
    region_queries = region_queries.withColumn(
        "block", pmod(F.hash("vec_id"), lookup_by_region(block_counts))
    ).withColumn("tile", explode(sequence(lit(0), lookup_by_region(regions.tiles) - 1)))
    left, right = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (tiles, region_queries)
    )
    return left.cogroup(right).applyInArrow(
        lambda tile, block: strategy.search_tile(tile, block), _RESULT_SCHEMA
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    ranked = keep_top_n_by_key(
        candidates, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
