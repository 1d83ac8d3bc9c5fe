"""Tests for each corpus pipeline stage, and for every query on empty and edge-case tables."""

import inspect
from collections import Counter

import pytest

import corpus_pipeline
from demoyard.llm import queries
from demoyard.sources.scratch import materialize
from tests.llm.support import (
    INVALID_VECTORS,
    make_df,
    expected_near_duplicates,
    generate_sentence,
    write_corpus,
)
from tests.support import read_rows

# Maps each query to the input table whose rows it returns one-to-one, or None if there is none.
QUERIES = {
    queries.document_languages: "documents",
    queries.document_quality: "documents",
    queries.embedding_neighbours: None,
    queries.embedding_components: "embeddings",
    queries.document_components: "documents",
    queries.source_mix: "documents",
    queries.url_verdicts: "pages",
    queries.document_toxicity: "documents",
    queries.byte_pair_round_trip: "documents",
    queries.document_token_counts: "documents",
    corpus_pipeline.run: None,
}

EDGE_CASE_TABLES = {
    "documents": [(n, generate_sentence(n, 40), "aa", "s") for n in (1, 1, 2, 3)]
    + [(None, generate_sentence(4, 9), "aa"), (None,), (5,), (6, ""), (7, "\x00\n")],
    "labels": [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3,),
        (5, 0, 1),
        (None, 0, 0),
        (99, 0, 0),
    ],
    "embeddings": [
        *enumerate(INVALID_VECTORS),
        *[(20, [1.0])] * 2,
        (None, [1.0]),
        (21, [2.0]),
    ],
    "pages": [(1, "http://a.net/"), (1, "http://a.net/"), (None, "x"), (2,)],
}


def test_each_stage_processes_full_output_of_previous_stage(spark, tiny_dir):
    rows = [tuple(doc.values())[:4] for doc in read_rows(tiny_dir, "documents")]
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(tiny_dir, "labels")
    }
    high_quality_rows = [
        row for row in rows if quality_by_id.get(row[0]) == 1 and len(row[1]) > 200
    ]
    docs = make_df(
        spark, [*rows, high_quality_rows[0], (900, None), (901, ""), (902, "12 345")]
    )
    results = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert list(inspect.signature(apply_stage).parameters) == [
            "spark",
            "docs",
            "sf_dir",
        ]
        results.append(
            materialize(apply_stage(spark, results[-1] if results else docs, tiny_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    language_filtered, quality_filtered, deduplicated, mixed, encoded = (
        result.collect() for result in results
    )

    def count_ids(records):
        return Counter(row[0] for row in records)

    assert (
        set(count_ids(high_quality_rows))
        <= set(count_ids(quality_filtered))
        <= set(count_ids(language_filtered))
        <= set(count_ids(rows))
    )
    assert (
        sum(quality_by_id.get(doc_id) == 0 for doc_id in count_ids(quality_filtered))
        <= 1
    )
    component_rows = expected_near_duplicates(
        {row.doc_id: row.text for row in quality_filtered}, 5
    )
    assert count_ids(deduplicated) == count_ids(
        row for row in component_rows if row[3]
    ) and len(deduplicated) < len(component_rows)
    assert set(mixed) <= set(deduplicated) and set(count_ids(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(row.text.split()) for row in records)
        for records in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
    assert count_ids(encoded) == count_ids(mixed)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_and_edge_case_tables(spark, tmp_path_factory, query):
    empty_df = query(spark, write_corpus(tmp_path_factory.mktemp("empty")))
    edge_case_df = query(
        spark, write_corpus(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)
    )
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes
    id_counts = Counter(row[0] for row in edge_case_df.collect())
    assert id_counts
    if table := QUERIES[query]:
        assert id_counts == Counter(row[0] for row in EDGE_CASE_TABLES[table])
