"""Ragged arrays: n variable-length segments stored as a flat array and n + 1 offsets (`bounds`)."""

from collections.abc import Iterator

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def runs(bounds: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) segment ranges of up to `max_elements`, or of one oversized segment."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_elements, "right")) - 1,
        )
        yield start, end
        start = end


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than `np.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
