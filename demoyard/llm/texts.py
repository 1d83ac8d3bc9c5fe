"""Utilities for processing a text column on executors, one Arrow chunk at a time."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from demoyard.llm import ragged

# Texts never span chunks, so task memory is a small multiple of this or of the longest text.
CHUNK_BYTES = 2 << 20

# Character classes. The first two are letters.
LOWER, UPPER, MARK, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL = range(7)

# Punctuation used in ordinary prose; other special characters are classified as symbols.
PROSE_PUNCTUATION = ".,;:'\"()-–—‘’“”„«»…。、，"


def apply_text_udf(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to chunks of complete texts in an Arrow UDF.

    Nulls are replaced with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts))
        # Python workers are reused across tasks and would otherwise retain this memory while idle.
        pa.default_memory_pool().release_unused()

    return process_batches(make_valid_utf8(coalesce(text, lit(""))))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of complete texts of up to `CHUNK_BYTES`; a longer text gets its own chunk."""
    bounds = ragged.lengths_to_bounds(pc.binary_length(texts).to_numpy())
    for start, end in ragged.runs(bounds, CHUNK_BYTES):
        yield texts[start:end].cast(pa.string())


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return booleans.to_numpy(zero_copy_only=False)


def to_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of an Arrow string or binary array, and its offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_raw_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of Unicode code points and the offsets of each string."""
    utf32 = to_raw_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), ragged.lengths_to_bounds(
        pc.utf8_length(strings).to_numpy()
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint8)
    lookup[counts > 0] = [
        _classify_char(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup[code_points]


def count_char_classes(strings: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per string."""
    code_points, bounds = to_code_points(strings)
    bins = classify_code_points(code_points).astype(np.int64) * len(
        strings
    ) + ragged.segment_ids(bounds)
    shape = (SYMBOL + 1, len(strings))
    return np.bincount(bins, minlength=shape[0] * shape[1]).reshape(shape)


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    if character in PROSE_PUNCTUATION:
        return PUNCTUATION
    if character in "!?¡¿！？":
        return EXCLAMATION
    return {"L": LOWER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Run expensive operations on `distinct`, then index by `codes`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, splitter: Callable = pc.utf8_split_whitespace
    ) -> "Words":
        """Split texts into non-empty words, on whitespace by default."""
        word_lists = splitter(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        counts = ragged.segment_sums(non_empty, word_lists.offsets.to_numpy(), np.int64)
        words = words if non_empty.all() else words.filter(non_empty)
        return cls._encoded(words, ragged.lengths_to_bounds(counts))

    @classmethod
    def cut(
        cls, texts: pa.Array, is_word_start: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split texts losslessly, starting a new word at each byte flagged by `is_word_start`."""
        data, bounds = to_raw_bytes(texts)
        start_mask = np.append(is_word_start(data), True)
        start_mask[bounds] = True
        starts = np.flatnonzero(start_mask)
        words = from_raw_bytes(data, starts).view(pa.string())
        return cls._encoded(words, np.searchsorted(starts, bounds))

    @classmethod
    def _encoded(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, word_values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum `word_values` (one value per distinct word) over the words in each text."""
        return ragged.segment_sums(word_values.take(self.codes), self.bounds, dtype)
