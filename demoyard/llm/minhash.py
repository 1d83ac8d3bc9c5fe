"""Near-duplicate detection with MinHash LSH, using the Jaccard similarity of word shingles.

1. A single scan computes each text's MinHash signature: the minima of many universal hash functions.
   Documents with identical shingle sets are linked immediately, and only the smallest id continues.
2. Documents that agree on an entire signature band share an LSH bucket. Full signatures are compared
   within each bucket, and documents that may meet the threshold form candidate clusters.
3. Only clustered documents are read again, to verify links against their full shingle sets.
4. Large-star and small-star steps turn the verified links into connected components.

Buckets and clusters can be any size; `linking` processes them in blocks. Boilerplate can inflate
them with documents that are similar but not duplicates. An oversized bucket is treated as a single
cluster, and `rare_shingles` splits an oversized cluster without losing links, so neither needs an
all-pairs comparison. Shingles are represented by their 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, first, row_number, struct, to_json

from demoyard.errors import InvalidSpec
from demoyard.llm import ragged
from demoyard.llm.components import connected_components, with_components
from demoyard.llm.groups import with_group_aggregates
from demoyard.llm.linking import link_within_groups
from demoyard.llm.rare_shingles import find_candidate_links
from demoyard.llm.texts import Words, apply_text_udf
from demoyard.operators.sieve import apply_bloom_filter
from demoyard.sources.scratch import materialize

# Maximum probability that signature verification rejects a pair exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# Shingles hashed per batch, sized to fit in the CPU cache.
SHINGLE_BATCH_SIZE = 32_768

# Shingles per unit of document load when sizing blocks of full shingle sets.
SHINGLES_PER_LOAD = 512

# A bucket or cluster is oversized if its unresolved members need more blocks than this.
MAX_UNRESOLVED_BLOCKS = 8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_rows: int = 5,
    block_docs: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Rows with null text, no words or a null doc_id are never linked.
    Rows with the same id share their links. Other columns are ignored.

    Every link has a similarity of at least `threshold`. A pair with similarity s shares no bucket
    with probability (1 - s ** band_rows) ** bands: by default, 3 in a million at 0.8.
    """
    if min(shingle_words, bands, band_rows) < 1 or not 0 < threshold <= 1:
        raise InvalidSpec(
            "sizes must be positive, and the threshold above 0 and at most 1"
        )
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    hash_params = np.random.default_rng(seed).integers(
        0, 1 << 64, (2, bands * band_rows), np.uint64
    )
    sketcher = _Sketcher(shingle_words, *hash_params)
    schema_ddl = "n_shingles bigint, digest binary, signature binary"
    sketch = apply_text_udf(col("text"), sketcher.sketches, schema_ddl)
    sketches = materialize(texts.select("id", sketch.alias("it")).select("id", "it.*"))

    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    with_roots = with_group_aggregates(
        valid_sketches.select("id", "digest"), "digest", "id", root=F.min("id")
    )
    exact_links = materialize(with_roots.where("id <> root").select("id", "root"))
    unique_sketches = materialize(
        valid_sketches.groupBy("digest", "n_shingles")
        .agg(F.min("id").alias("id"), first("signature").alias("payload"))
        .drop("digest")
    )
    clusters = _find_candidate_clusters(
        unique_sketches, threshold, bands, band_rows, block_docs
    )
    links = _verify_links(clusters, texts, sketcher, threshold, block_docs)
    shingle_counts = sketches.select(col("id").alias("doc_id"), "n_shingles")
    return with_components(shingle_counts, "doc_id", links.union(exact_links))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` keeps, with all their columns.

    Rows that share a kept id are deduplicated to the one whose text sorts first, with the other
    columns breaking ties. All rows with a null id are kept. They bypass the shuffle, as do rows
    that a Bloom filter shows to be neither dropped nor repeated.
    """
    id_counts = (
        find_near_duplicates(docs, **options).dropna().groupBy("doc_id", "kept").count()
    )
    affected_ids = materialize(id_counts.where("count > 1 OR NOT kept"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows_with_id = rows.where("doc_id IS NOT NULL")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        "row.text", to_json(col("row").dropFields("text"))
    )
    # Rank before the join so that each task shuffles only one row for a heavily duplicated id.
    deduplicated = (
        apply_bloom_filter(rows_with_id, affected_ids, ["doc_id"])
        .withColumn("place", row_number().over(dedup_window))
        .where("place = 1")
        .join(affected_ids.where("NOT kept"), "doc_id", "left_anti")
    )
    unaffected = apply_bloom_filter(
        rows_with_id, affected_ids, ["doc_id"], passing=False
    ).union(rows.where("doc_id IS NULL"))
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def min_signature_matches(num_hashes: int, threshold: float) -> int:
    """Return how many MinHash values must match, given `MAX_FALSE_NEGATIVE_RATE` at `threshold`."""
    binomial_pmf = np.ones(1)
    for _ in range(num_hashes):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
    return int(np.searchsorted(binomial_pmf.cumsum(), MAX_FALSE_NEGATIVE_RATE))


def _find_candidate_clusters(
    sketches: DataFrame, threshold: float, bands: int, band_rows: int, block_docs: int
) -> DataFrame:
    """Return (group, id, load) for documents connected by signature matches."""
    band_bytes = 2 * band_rows
    band_keys = [
        f"xxhash64({n}, substring(payload, {n * band_bytes + 1}, {band_bytes}))"
        for n in range(bands)
    ]
    buckets = sketches.selectExpr(
        f"explode(array({', '.join(band_keys)})) `group`", "id", "1L load"
    )
    shared_buckets = buckets.groupBy("group").count().where("count > 1")
    members = materialize(apply_bloom_filter(buckets, shared_buckets, ["group"]))
    matcher = partial(
        _signature_matcher, min_signature_matches(bands * band_rows, threshold)
    )
    payloads = sketches.select("id", "payload")
    candidate_links, oversized = link_within_groups(
        members, payloads, matcher, block_docs, MAX_UNRESOLVED_BLOCKS
    )
    if oversized is not None:
        bucket_links = with_group_aggregates(oversized, "group", "id", root=F.min("id"))
        candidate_links = candidate_links.union(bucket_links.select("id", "root"))
    loads = sketches.select(
        "id", ceil(col("n_shingles") / SHINGLES_PER_LOAD).alias("load")
    )
    return _group_by_component(candidate_links, loads)


def _group_by_component(links: DataFrame, loads: DataFrame) -> DataFrame:
    member_exprs = ["component_id AS `group`", "explode(array(id, component_id)) AS id"]
    return materialize(
        connected_components(links)
        .selectExpr(*member_exprs)
        .distinct()
        .join(loads, "id")
    )


def _verify_links(
    clusters: DataFrame,
    texts: DataFrame,
    sketcher: "_Sketcher",
    threshold: float,
    block_docs: int,
) -> DataFrame:
    shingles = apply_text_udf(col("text"), sketcher.packed_sets, "binary")
    shingle_sets = materialize(
        apply_bloom_filter(texts, clusters, ["id"]).select(
            "id", shingles.alias("payload")
        )
    )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    matcher = partial(_set_matcher, min_similarity)
    links, oversized = link_within_groups(
        clusters, shingle_sets, matcher, block_docs, MAX_UNRESOLVED_BLOCKS
    )
    if oversized is None:
        return links
    candidate_links = find_candidate_links(
        shingle_sets.join(oversized, "id", "left_semi"), min_similarity
    )
    subclusters = _group_by_component(candidate_links, oversized.drop("group"))
    return links.union(
        link_within_groups(subclusters, shingle_sets, matcher, block_docs)[0]
    )


@dataclass(frozen=True)
class _Sketcher:
    """Computes shingle sets and MinHash signatures.

    Hash function n takes the upper 32 bits of `multipliers[n] * x + addends[n]`, modulo 2^64.
    """

    shingle_words: int
    multipliers: np.ndarray
    addends: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(pc.ascii_lower(texts), pc.ascii_split_whitespace)
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]

        # Pad short texts with a sentinel that matches no real word, so each forms one shingle.
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        bounds = ragged.lengths_to_bounds(lengths)
        padded_hashes = np.zeros(bounds[-1] + self.shingle_words, np.uint64)
        padded_hashes[ragged.concat_ranges(bounds[:-1], words.counts)] = word_hashes
        shingles = np.zeros(bounds[-1], np.uint64)
        for offset in range(self.shingle_words):
            shingles += padded_hashes[offset : offset + len(shingles)]
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(32)
        ends = np.maximum(bounds[:-1], bounds[1:] - self.shingle_words + 1)
        return [
            ragged.sorted_distinct(shingles[start:end])
            for start, end in zip(bounds, ends)
        ]

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in self.sets(texts)], pa.binary()
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = np.zeros((len(shingle_sets), len(self.addends)), np.uint16)
        bounds = ragged.lengths_to_bounds(sizes[sizes > 0])
        signatures[sizes > 0] = self._minima(np.concatenate(shingle_sets), bounds)
        columns = [
            sizes,
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            pa.array([signature.tobytes() for signature in signatures], pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of each non-empty set's minimum under each hash function."""
        min_hashes = np.empty((len(self.addends), len(bounds) - 1), np.uint64)
        for start, end in ragged.runs(bounds, SHINGLE_BATCH_SIZE):
            keys = shingles[bounds[start] : bounds[end]] >> np.uint64(32)
            offsets = bounds[start:end] - bounds[start]
            hashed = np.empty_like(keys)
            for row, multiplier, addend in zip(
                min_hashes, self.multipliers, self.addends
            ):
                np.multiply(keys, multiplier, out=hashed)
                hashed += addend
                row[start:end] = np.minimum.reduceat(hashed, offsets)
        return (min_hashes.T >> np.uint64(32)).astype(np.uint16)


def _signature_matcher(
    least: int, payloads: list[bytes]
) -> Callable[[np.ndarray], np.ndarray]:
    min_hashes = (
        np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), -1).T.copy()
    )

    def match_probes(probes: np.ndarray) -> np.ndarray:
        is_equal = min_hashes.take(probes, axis=1)[:, :, None] == min_hashes[:, None, :]
        return is_equal.sum(axis=0, dtype=np.uint16) >= least

    return match_probes


def _set_matcher(
    threshold: Fraction, payloads: list[bytes]
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an exact Jaccard matcher: a matrix product for common shingles, a mask for rare ones."""
    sizes = np.array([len(payload) // 8 for payload in payloads])
    doc_indices = ragged.segment_ids(ragged.lengths_to_bounds(sizes))
    shingles = np.frombuffer(b"".join(payloads), np.uint64)
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)

    is_common = doc_freqs > max(8, len(sizes) // 8)
    common_mask = is_common[codes]
    rare_mask = (~is_common & (doc_freqs > 1))[codes]
    incidence = np.zeros((len(sizes), is_common.sum()), np.float32)
    incidence[
        doc_indices[common_mask], (np.cumsum(is_common) - 1)[codes[common_mask]]
    ] = 1
    rare_codes = codes[rare_mask]
    rare_bounds = ragged.lengths_to_bounds(
        np.bincount(doc_indices[rare_mask], minlength=len(sizes))
    )

    def match_probes(probes: np.ndarray) -> np.ndarray:
        intersection_sizes = (incidence[probes] @ incidence.T).astype(np.int64)
        for row, probe in zip(intersection_sizes, probes):
            in_probe = np.zeros(len(doc_freqs), bool)
            in_probe[rare_codes[rare_bounds[probe] : rare_bounds[probe + 1]]] = True
            row += ragged.segment_sums(in_probe[rare_codes], rare_bounds, np.int64)
        union_sizes = sizes[probes, None] + sizes - intersection_sizes
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    return match_probes
