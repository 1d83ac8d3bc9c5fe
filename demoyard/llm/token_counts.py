"""Token counting under a unigram model, without materializing token lists.

A unigram tokenizer selects the most likely segmentation of a text into vocabulary pieces. The best
score of a prefix doesn't depend on what follows, so each task builds a trie of a chunk's distinct
pre-tokens and computes the Viterbi score once per node. A pre-token's terminal node stores its
token count. Counting a corpus takes one scan and no shuffle.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession

from demoyard.llm import ragged
from demoyard.llm.inputs import read_file
from demoyard.llm.texts import Words, to_code_points, apply_text_udf

# SentencePiece's space symbol, and its penalty for unknown pieces relative to the lowest score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# The trie is processed level by level up to this depth. Beyond it, each word has its own path.
SHARED_LEVELS = 64

# The smallest code points that encode to one, two, three and four UTF-8 bytes.
UTF8_LENGTH_STARTS = (0, 0x80, 0x800, 0x10000)


class UnigramCounter:
    """Counts tokens using a vocabulary of pieces and their log-probabilities.

    A space is prepended to each text. A pre-token is a run of spaces plus the characters up to
    the next space. An out-of-vocabulary character falls back to one token per UTF-8 byte. Ties
    between segmentations are broken in favour of the longer last piece. Texts are not normalised.
    """

    def __init__(self, log_probabilities: Mapping[str, float]):
        scores = {
            key.replace(SPACE_MARKER, " "): value
            for key, value in log_probabilities.items()
        }
        self._pieces = _SuffixTrie(scores)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "UnigramCounter":
        """Load the vocabulary from a SentencePiece model file.

        A BPE model stores merge ranks instead of log-probabilities, so its probabilities are
        estimated from piece order using Zipf's law. The resulting counts approximate those of
        BPE tokenization but may not match them exactly.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=read_file(spark, path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        return cls(dict(zip(model.id_to_piece(ids), scores.tolist())))

    def count(self, text: Column) -> Column:
        """Return a struct (n_pre_tokens, n_tokens, log_probability), all 0 for null/empty text."""
        schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
        return apply_text_udf(text, self._count, schema)

    def _count(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, SPACE_MARKER, " "), ""
        )
        words = Words.cut(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), _space_run_start_mask
        )
        trie = _Trie(words.distinct)
        node_results = _viterbi_forward(trie, self._pieces.steps(trie))
        scores, counts = (values[trie.terminals] for values in node_results)
        columns = [words.counts, words.total(counts, np.int64), words.total(scores)]
        return pa.StructArray.from_arrays(
            columns, ["n_pre_tokens", "n_tokens", "log_probability"]
        )


def _space_run_start_mask(data: np.ndarray) -> np.ndarray:
    is_space = data == 0x20
    return is_space & ~np.roll(is_space, 1)


class _Trie:
    """A prefix trie of words, with nodes numbered in level order from the root (0)."""

    def __init__(self, words: pa.Array):
        self.points, bounds = to_code_points(words)
        self.node_at = np.zeros(len(self.points), np.int64)
        self.level_ends = [1]
        positions = bounds[:-1]
        ends = bounds[1:]
        parents = np.zeros(len(words), np.int64)
        while len(positions) and len(self.level_ends) <= SHARED_LEVELS:
            children, edges = pd.factorize(parents << 21 | self.points[positions])
            self.node_at[positions] = parents = children + self.level_ends[-1]
            self.level_ends.append(self.level_ends[-1] + len(edges))
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            parents = parents[active]
        tail_positions = ragged.concat_ranges(positions, ends - positions)
        self.node_at[tail_positions] = self.level_ends[-1] + np.arange(
            len(tail_positions)
        )
        self.terminals = self.node_at[bounds[1:] - 1]

        # Map each node to the position of its prefix's last character in one word that shares it.
        self.place_of = np.zeros(self.level_ends[-1] + len(tail_positions), np.int64)
        self.place_of[self.node_at] = np.arange(len(self.points))
        self.parent_at = np.roll(self.node_at, 1)
        self.parent_at[bounds[:-1]] = 0


class _SuffixTrie:
    """A trie of vocabulary suffixes, for matching pieces backwards from any character."""

    def __init__(self, scores: dict[str, float]):
        suffixes = sorted(
            {piece[start:] for piece in scores for start in range(len(piece))}
        )
        states = {suffix: state for state, suffix in enumerate(["", *suffixes])}
        self._edges = pd.Index(
            [states[s[1:]] << 21 | ord(s[0]) for s in suffixes], np.int64
        )
        self._scores = np.array(
            [-np.inf, *[scores.get(suffix, -np.inf) for suffix in suffixes]]
        )
        self._unknown_score = min(scores.values(), default=0) - UNKNOWN_PENALTY

    def steps(self, trie: _Trie) -> list[np.ndarray]:
        """Return the lattice edges as arrays of node, ancestor, score and token count.

        Each edge is a piece from ancestor to node. Edges are sorted by node, then by piece length.
        """
        nodes, positions = np.arange(1, len(trie.place_of)), trie.place_of[1:]
        states = np.zeros(len(nodes), np.int64)
        matches = []
        while len(nodes) or not matches:
            code_points, ancestors = trie.points[positions], trie.parent_at[positions]
            states = self._edges.get_indexer(states << 21 | code_points) + 1
            scores, n_tokens = self._scores[states], np.ones(len(nodes), np.int8)
            if not matches:
                unknown = scores == -np.inf
                scores[unknown] = self._unknown_score
                n_tokens[unknown] = np.searchsorted(
                    UTF8_LENGTH_STARTS, code_points[unknown], "right"
                )
            valid = np.flatnonzero(scores > -np.inf)
            matches.append(
                [column[valid] for column in (nodes, ancestors, scores, n_tokens)]
            )
            active = np.flatnonzero((states > 0) & (ancestors > 0))
            nodes, positions, states = (
                nodes[active],
                positions[active] - 1,
                states[active],
            )
        columns = [np.concatenate(column) for column in zip(*matches)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]


def _viterbi_forward(
    trie: _Trie, edges: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of the best segmentation ending at each node."""
    best = np.full(len(trie.place_of), -np.inf)
    counts = np.zeros(len(trie.place_of), np.int64)
    best[0] = 0
    level_bounds = np.searchsorted(edges[0], trie.level_ends)
    for start, end in pairwise(level_bounds):
        nodes, ancestors, scores, n_tokens = (column[start:end] for column in edges)
        candidate_scores = best[ancestors] + scores
        np.maximum.at(best, nodes, candidate_scores)
        best_edges = np.flatnonzero(candidate_scores == best[nodes])
        counts[nodes[best_edges]] = counts[ancestors[best_edges]] + n_tokens[best_edges]
    for node, ancestor, score, n_tokens in zip(
        *[column[level_bounds[-1] :] for column in edges]
    ):
        if (candidate_score := best[ancestor] + score) >= best[node]:
            best[node], counts[node] = candidate_score, counts[ancestor] + n_tokens
    return best, counts
