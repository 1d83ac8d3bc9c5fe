"""Synthetic corpus builders and reference implementations of the corpus operators."""

import math
import os
import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from demoyard.plain_sql import statement
from tests.support import assert_matches_sql

DOCUMENT_FIELDS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
}
VECTOR_FIELDS = {"vec_id": "int64", "embedding": pa.list_(pa.float32())}
TABLE_FIELDS = {
    "documents": DOCUMENT_FIELDS,
    "embeddings": VECTOR_FIELDS,
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string"},
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = """it id key row plan size score label group load payload rank kept component_id copies
    host path rule token norm region tile place turn target _salt _word""".split()

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def make_arrow_table(rows, fields, clashing=False):
    """Build an Arrow table from tuples, filling omitted trailing fields with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    for name in COLLIDING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def make_df(spark, rows, fields=DOCUMENT_FIELDS):
    """Build a DataFrame from tuples, appending every column in COLLIDING_COLUMNS."""
    return spark.createDataFrame(
        make_arrow_table(rows, fields, clashing=True)
    ).coalesce(2)


def make_labels_df(spark, pairs):
    return spark.createDataFrame(
        make_arrow_table(pairs, {"doc_id": "int64", "label": "int32"})
    )


def write_corpus(folder, **tables):
    for name, fields in TABLE_FIELDS.items():
        table = make_arrow_table(tables.get(name, []), fields, clashing=True)
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def assert_matches_statement(result, name, folder):
    assert_matches_sql(result, statement(name), folder)


def generate_sentence(
    seed, num_words, syllables=("ta", "ri", "mo", "ne", "su", "la", "ko", "be")
):
    """Generate a synthetic sentence that is deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def min_reachable_ids(ids, edges):
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text, shingle_size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def expected_near_duplicates(texts, shingle_size):
    """Compute the expected near-deduplication result for a dict of texts by comparing all pairs."""
    shingles = {
        doc_id: make_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(filter(shingles.get, shingles), 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    component_ids = min_reachable_ids(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def build_valid_matrix(rows):
    """Return sorted IDs and a zero-padded matrix of the (id, vector) pairs valid for comparison."""
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector and any(vector)
        if all(map(math.isfinite, vector))
    }
    matrix = np.zeros((len(valid_vectors), max(map(len, valid_vectors.values()))))
    for row, vec_id in zip(matrix, sorted(valid_vectors)):
        row[: len(valid_vectors[vec_id])] = np.float32(valid_vectors[vec_id])
    return np.array(sorted(valid_vectors)), matrix
