"""Tests for byte-pair encoding and token counts, validated against tiktoken and SentencePiece."""

import base64
import hashlib
import math
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from demoyard.errors import InvalidSpec
from demoyard.llm import queries
from demoyard.llm.bpe import SPLIT_PATTERN, BytePairCodec
from demoyard.llm.token_counts import UnigramCounter
from tests.llm.support import generate_sentence, tokenizer_file
from tests.support import evaluate_column_function, read_rows, to_sorted_tuples

# Synthetic input chosen to cover every branch of the split pattern.
CHARACTERS = "aeT19 \n\t\r'.!é中😀\u00a0\u3000\u0085\x1c\x00\u0301"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", " the", "ing"]
REPETITIVE_TEXTS = ["a" * 200_001, "-" * 9999, " " * 5000 + "x", "ab" * 9999]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "<|endoftext|>",
    *REPETITIVE_TEXTS,
    generate_sentence(1, 500_000),
]

# Appending these bytes to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    lines = tokenizer_file(queries.BYTE_PAIR_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_document_encoding_matches_tiktoken_and_round_trips(spark, data_dir, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        hash_inputs = (" ".join(map(str, ids)), doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            *[hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs],
        )

    expected = set(map(build_expected_row, read_rows(data_dir, "documents")))
    assert (
        set(to_sorted_tuples(queries.byte_pair_round_trip(spark, data_dir))) == expected
    )


def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, codec, library):
    texts = [None, *EDGE_CASE_TEXTS, *generate_random_texts(3000)]
    assert evaluate_column_function(spark, codec.encode, texts) == [
        library.encode_ordinary(t or "") for t in texts
    ]
    decoded = evaluate_column_function(
        spark, lambda text: codec.decode(codec.encode(text)), texts
    )
    assert decoded == [(text or "").encode() for text in texts]


def test_invalid_token_ids_decode_to_null(spark, codec):
    id_lists = [None, [], [64], [64, None], [-1], [64] * 9000 + [50_256]]
    assert evaluate_column_function(spark, codec.decode, id_lists, "array<int>") == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=60),
)
def test_tree_encoding_matches_naive_bpe_for_any_vocabulary(tokens, text):
    vocabulary = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}

    def concat_pairs(parts):
        return map(b"".join, pairwise(parts))

    def encode_naive(word):
        parts = [bytes([value]) for value in word.encode()]
        while candidates := [
            (ranks[p], i) for i, p in enumerate(concat_pairs(parts)) if p in ranks
        ]:
            rank, i = min(candidates)
            parts[i : i + 2] = [vocabulary[rank]]
        return [ranks[part] for part in parts]

    # Vary the length so that segment boundaries fall at different offsets.
    words = [text[:length] for length in (6, 9, 17, 33, 59, len(text))]
    encoded = BytePairCodec(ranks).encode_chunk(pa.array(words))
    assert encoded.to_pylist() == list(map(encode_naive, words))


def test_vocabulary_loads_via_spark_and_requires_all_byte_tokens(spark):
    codec = BytePairCodec.from_file(
        spark, tokenizer_file(queries.BYTE_PAIR_FILE).as_uri()
    )
    assert codec.encode_chunk(pa.array([" the"])).to_pylist() == [[262]]
    with pytest.raises(InvalidSpec):
        BytePairCodec({b"a": 0})


def test_token_counts_match_sentencepiece_unigram(spark, data_dir):
    proto = (
        tokenizer_file(queries.SENTENCEPIECE_FILE).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    # SentencePiece sums scores in single precision, so keep their magnitude small and texts short.
    proto = proto.replace(struct.pack("<f", -1e9), struct.pack("<f", -9999))
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=proto)
    reserved_checks = (tokenizer.is_byte, tokenizer.is_control, tokenizer.is_unknown)
    ids = [
        n
        for n in range(len(tokenizer))
        if not any(check(n) for check in reserved_checks)
    ]
    counter = UnigramCounter(
        {tokenizer.id_to_piece(n): tokenizer.get_score(n) for n in ids}
    )
    texts = [
        " ".join(doc["text"].split()[:60]) for doc in read_rows(data_dir, "documents")
    ]
    texts += ["line\nfeed", "中文 😀 ꙮ", texts[0].replace(" ", "")]
    counts = [
        row.n_tokens for row in evaluate_column_function(spark, counter.count, texts)
    ]
    assert counts == [len(ids) for ids in tokenizer.encode(texts)]


def test_token_counts_match_best_brute_force_segmentation(spark):
    rng = random.Random(0)
    piece_scores = {
        p: -9 * rng.random()
        for p in [" ", "a", "b", " a", "ab", "bab", "aaa", " ba", "  "]
    }

    def score_segmentations(text):
        if not text:
            yield 0.0, 0
        for piece in filter(text.startswith, piece_scores):
            yield from (
                (s + piece_scores[piece], n + 1)
                for s, n in score_segmentations(text[len(piece) :])
            )

    texts = ["".join(rng.choices("aab ", k=rng.randint(1, 12))) for _ in range(300)]
    for text, row in zip(
        texts,
        evaluate_column_function(spark, UnigramCounter(piece_scores).count, texts),
    ):
        score, count = max(score_segmentations(" " + text))
        assert (row.log_probability, row.n_tokens) == (pytest.approx(score), count)


def test_token_counts_for_edge_case_texts(spark):
    counter = UnigramCounter({"▁": -1.0, "a": -2.0, "aa": -3.0})
    actual = evaluate_column_function(
        spark, counter.count, [None, "", "a▁a", "é", "a" * 1_000_001]
    )
    assert actual == [
        (0, 0, 0),
        (0, 0, 0),
        (2, 4, -6),
        (1, 3, -14),
        (1, 500_002, -1_500_003),
    ]


def test_document_token_counts_approximate_sentencepiece_bpe(spark, data_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(tokenizer_file(queries.SENTENCEPIECE_FILE))
    )
    texts = [doc["text"] for doc in read_rows(data_dir, "documents")]
    rows = queries.document_token_counts(spark, data_dir).collect()
    assert len(rows) == len(texts)
    bpe_token_count = sum(map(len, tokenizer.encode(texts)))
    assert math.isclose(
        sum(row.n_tokens for row in rows), bpe_token_count, rel_tol=0.04
    )
