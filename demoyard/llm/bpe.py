"""Byte-level BPE as a monoid: a string is encoded by combining the encodings of its two halves.

Rank-based merging is local: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. Two encodings can therefore be combined by
re-encoding a window around the split point. Once the window's outermost tokens are unchanged, every
pair comes from a valid encoding, so nothing outside the window can change. Merges never cross a
pre-token boundary, so at those boundaries the encodings are simply concatenated.

Encoding and decoding are column functions and require no shuffle. Each task vectorises the work
over the distinct pre-tokens of a chunk, processing one tree level at a time.
"""

import base64
import heapq
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from demoyard.errors import InvalidSpec
from demoyard.llm import ragged
from demoyard.llm.inputs import read_file
from demoyard.llm.texts import Words, from_raw_bytes, to_raw_bytes, apply_text_udf

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Strings up to this length are tree leaves and are encoded directly from their bytes.
LEAF_BYTES = 8
IDS_PER_LEAF = 4096

# Windows up to this length are merged in a vectorised batch; longer ones individually with a heap.
SHORT_WINDOW = 24

# Sentinel above every token id. Marks positions where no token starts and pairs that can't merge.
NO_TOKEN = np.iinfo(np.int32).max


class BytePairCodec:
    """BPE encoder and decoder that uses merge ranks as token ids. Has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise InvalidSpec("a byte-level vocabulary must hold every single byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._merges = _Merges(ranks)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "BytePairCodec":
        """Load a rank file in which each line holds a base64-encoded token and its rank."""
        fields = read_file(spark, path).split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def encode(self, text: Column) -> Column:
        """Encode each full text as token ids. Null or empty text produces no ids."""
        return apply_text_udf(text, self.encode_chunk, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode each id array to bytes, or null if it is null or contains a null or unknown id."""
        tokens = self._tokens

        @arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode_lists(id_lists, tokens)

        return decode_batch(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of each text's token `ids` and their `decoded` bytes.

        Selecting both `encode` and its `decode` in one query would make Spark encode twice.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_chunk(texts)
            decoded = _decode_lists(ids, self._tokens)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return apply_text_udf(text, encode_and_decode, "ids array<int>, decoded binary")

    def encode_chunk(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts. This is the executor-side implementation of `encode`."""
        words = Words.cut(texts, _find_safe_boundaries)
        data, word_bounds = to_raw_bytes(words.distinct)
        bounds = _pre_token_bounds(words.distinct, word_bounds)
        # An in-vocabulary pre-token maps directly to its id, even if no merges would produce it.
        matches = pc.index_in(from_raw_bytes(data, bounds), self._tokens)
        vocab_ids = matches.fill_null(NO_TOKEN).to_numpy()
        tree = _EncodingTree(data, self._merges)
        tree.ids[bounds[:-1]] = vocab_ids
        tree.encode(
            bounds[:-1][vocab_ids == NO_TOKEN], bounds[1:][vocab_ids == NO_TOKEN]
        )

        is_start = tree.ids != NO_TOKEN
        token_counts = ragged.segment_sums(is_start, word_bounds, np.int32)
        ids_per_word = pa.ListArray.from_arrays(
            ragged.lengths_to_bounds(token_counts), tree.ids[is_start]
        )
        text_bounds = ragged.lengths_to_bounds(words.total(token_counts, np.int64))
        return pa.ListArray.from_arrays(
            text_bounds, ids_per_word.take(words.codes).flatten()
        )


class _EncodingTree:
    """Encodes byte ranges of `data`, storing each token id in `ids` at the token's start offset."""

    def __init__(self, data: np.ndarray, merges: "_Merges"):
        self.data, self.merges = data, merges
        self.ids = np.full(len(data), NO_TOKEN, np.int32)

    def encode(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode leaf ranges directly, and longer ranges by recursively combining their halves."""
        is_leaf = ends - starts <= LEAF_BYTES
        self._encode_windows(starts[is_leaf], ends[is_leaf])
        if not is_leaf.all():
            starts, ends = starts[~is_leaf], ends[~is_leaf]
            midpoints = (starts + ends) // 2
            self.encode(
                np.concatenate([starts, midpoints]), np.concatenate([midpoints, ends])
            )
            self._join(starts, midpoints, ends)

    def _join(
        self, starts: np.ndarray, midpoints: np.ndarray, ends: np.ndarray
    ) -> None:
        """Re-encode a window around each midpoint, doubling each side until its edge is stable."""
        offsets = np.flatnonzero(np.append(self.ids != NO_TOKEN, True))
        original_ids = self.ids[offsets[:-1]]
        token_indices = np.zeros(len(self.ids) + 1, np.int64)
        token_indices[offsets] = np.arange(len(offsets))
        # The positions below are token indices into the encoded halves, not byte offsets.
        start, mid, end = (
            token_indices[starts],
            token_indices[midpoints],
            token_indices[ends],
        )
        low, high = mid - 1, mid + 1
        while len(mid):
            self._encode_windows(offsets[low], offsets[high])
            expand_left = (low > start) & (self.ids[offsets[low]] != original_ids[low])
            expand_right = (high < end) & (
                self.ids[offsets[high - 1]] != original_ids[high - 1]
            )
            low = np.where(expand_left, np.maximum(start, 2 * low - mid), low)
            high = np.where(expand_right, np.minimum(end, 2 * high - mid), high)
            active = np.flatnonzero(expand_left | expand_right)
            start, low, mid, high, end = (
                arr[active] for arr in (start, low, mid, high, end)
            )

    def _encode_windows(self, starts: np.ndarray, ends: np.ndarray) -> None:
        lengths = ends - starts
        positions = ragged.concat_ranges(starts, lengths)
        windows = from_raw_bytes(
            self.data[positions], ragged.lengths_to_bounds(lengths)
        ).dictionary_encode()
        data, bounds = to_raw_bytes(windows.dictionary)
        merged = self.merges.apply(data, bounds)
        self.ids[positions] = merged[
            ragged.concat_ranges(bounds[windows.indices.to_numpy()], lengths)
        ]


class _Merges:
    """Applies BPE merges: merge the leftmost lowest-ranked pair until no mergeable pair remains."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )
        self._pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._index = pd.Index(self._pairs, np.int64)
        self._merged = np.array([*self._pairs.values(), NO_TOKEN], np.int32)

    def apply(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode byte windows, returning an array with each token id at its start offset."""
        ids = self._byte_ids[data]
        lengths = np.diff(bounds)
        is_short = lengths <= SHORT_WINDOW
        in_short_window = np.repeat(is_short, lengths)
        ids[in_short_window] = self._side_by_side(
            ids[in_short_window], lengths[is_short]
        )
        for start, end in zip(bounds[:-1][~is_short], bounds[1:][~is_short]):
            ids[start:end] = _merge_by_heap(ids[start:end].tolist(), self._pairs.get)
        return ids

    def _side_by_side(self, byte_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge windows as a batch of rows padded at both ends, one merge per row per step."""
        width, rows = lengths.max(initial=0) + 2, np.arange(len(lengths))
        byte_positions = ragged.concat_ranges(rows * width + 1, lengths)
        ids, ranks = (
            np.full(len(rows) * width, NO_TOKEN, dtype)
            for dtype in (np.int64, np.int32)
        )
        prev_pos, next_pos = (
            np.arange(step, len(ids) + step, dtype=np.int32) for step in (-1, 1)
        )

        def update_ranks(pos: np.ndarray) -> None:
            ranks[pos] = self._merged[
                self._index.get_indexer(ids[pos] << 32 | ids[next_pos[pos]])
            ]

        ids[byte_positions] = byte_ids
        update_ranks(byte_positions)
        while len(rows):
            pos = rows * width + ranks.reshape(-1, width).take(rows, axis=0).argmin(
                axis=1
            )
            can_merge = ranks[pos] != NO_TOKEN
            rows, pos = rows[can_merge], pos[can_merge]
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = ranks[pos], NO_TOKEN, NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            update_ranks(np.concatenate([prev_pos[pos], pos]))
        return ids[byte_positions]


def _merge_by_heap(
    byte_ids: list[int], get_rank: Callable[[int], int | None]
) -> list[int]:
    ids, heap = [NO_TOKEN, *byte_ids, NO_TOKEN], []
    prev_pos, next_pos = (list(range(step, len(ids) + step)) for step in (-1, 1))

    def get_pair_rank(pos: int) -> int | None:
        return get_rank(ids[pos] << 32 | ids[next_pos[pos]])

    def push_pairs(*positions: int) -> None:
        for pos in positions:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

    push_pairs(*range(1, len(byte_ids)))
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_pair_rank(pos) == rank:
            right = next_pos[pos]
            ids[pos], ids[right] = rank, NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_pairs(prev_pos[pos], pos)
    return ids[1:-1]


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which `SPLIT_PATTERN` splits regardless of context.

    These occur at whitespace next to a visible ASCII character and after a run of ASCII letters.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    at_whitespace = (is_space | (data == 0x0A)) & np.roll(
        is_visible, 1
    ) | is_space & np.roll(is_visible, -1)
    return at_whitespace | np.roll(is_letter, 1) & ~is_letter & (data < 0x80)


def _pre_token_bounds(words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the words, plus any `SPLIT_PATTERN` boundaries within them."""
    is_plain_word = pc.and_(
        pc.utf8_is_alpha(pc.ascii_ltrim(words, " ")),
        pc.invert(pc.starts_with(words, "  ")),
    )
    mixed_indices = pc.indices_nonzero(pc.invert(is_plain_word))
    split = regex.compile(SPLIT_PATTERN).findall
    pre_tokens = pa.array(
        map(split, words.take(mixed_indices).to_numpy(False)), pa.list_(pa.string())
    )
    starts = to_raw_bytes(pre_tokens.values)[1]
    list_offsets = pre_tokens.offsets.to_numpy()
    shifts = np.repeat(
        bounds[mixed_indices.to_numpy()] - starts[list_offsets[:-1]],
        np.diff(list_offsets),
    )
    return ragged.sorted_distinct(np.concatenate([bounds, starts[:-1] + shifts]))


def _decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    return pa.array((_decode(ids.values, tokens) for ids in id_lists), pa.binary())


def _decode(ids: pa.Array | None, tokens: pa.Array) -> bytes | None:
    """Decode ids by recursively splitting them into short runs and concatenating the bytes."""
    if ids is None:
        return None
    if len(ids) > IDS_PER_LEAF:
        halves = [
            _decode(ids[: len(ids) // 2], tokens),
            _decode(ids[len(ids) // 2 :], tokens),
        ]
        return None if None in halves else b"".join(halves)
    try:
        token_bytes = tokens.take(ids)
    except pa.ArrowIndexError:
        return None
    return None if token_bytes.null_count else to_raw_bytes(token_bytes)[0].tobytes()
