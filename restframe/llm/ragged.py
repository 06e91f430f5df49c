"""Variable-length texts stored as flat NumPy arrays, so per-byte and per-word operations can be vectorized."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Spans(NamedTuple):
    """Sorted byte ranges. The spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_segment_ids(np.diff(self.offsets))


@dataclass
class Texts:
    """Byte strings in a contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | list) -> "Texts":
        """Build from strings or byte strings, treating nulls as empty."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def words(self) -> Spans:
        """Spans of words delimited by ASCII whitespace."""
        return find_true_runs(~is_space(self.data), self.offsets)

    @cached_property
    def lines(self) -> Spans:
        """Spans of non-blank lines, excluding the trailing newline."""
        newlines = np.flatnonzero(self.data == ord("\n"))
        starts = np.sort(np.concatenate([self.offsets[:-1], newlines + 1]))
        ends = np.sort(np.concatenate([self.offsets[1:], newlines]))
        non_blank = np.searchsorted(self.words.starts, ends) > np.searchsorted(
            self.words.starts, starts
        )
        return Spans(
            starts[non_blank],
            ends[non_blank],
            np.searchsorted(starts[non_blank], self.offsets),
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which must be sorted and non-overlapping."""
        with_gaps = Texts(
            self.data, np.append(np.column_stack([starts, ends]), len(self.data))
        )
        return with_gaps.to_arrow().take(np.arange(0, len(with_gaps), 2))

    def filter(self, mask: np.ndarray) -> "Texts":
        return Texts.of(self.to_arrow().filter(mask))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the True values in each segment delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and each one where any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def position_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(np.where(is_run_start, index, 0))


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of True values within each segment delimited by `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode each distinct value as a zero-based integer code, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def to_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=is_null)


def to_blobs(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a byte string."""
    data = np.ascontiguousarray(matrix).reshape(-1).view(np.uint8)
    return Texts(
        data, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    ).to_arrow()


def from_blobs(blobs: pa.Array, dtype: type) -> np.ndarray:
    return Texts.of(blobs).data.view(dtype).reshape(len(blobs), -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset, including `len(data)`, as a zero-padded little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()


def hash_ranges(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, given the `uint64_windows` of the data."""
    chunk_counts = (ends - starts + 7) // 8
    offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    values = windows[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    values[offsets[1:] - 1] <<= (8 * (starts - ends & 7)).astype(np.uint64)
    sums = np.add.reduceat(
        mix64(values + (chunk_indices + 1).astype(np.uint64) * GOLDEN_GAMMA),
        offsets[:-1],
    )
    return sums + (ends - starts).astype(np.uint64)
