"""Shingle sets, their MinHash sketches, and Jaccard similarity checks for near-duplicate detection."""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from restframe.llm.ragged import (
    GOLDEN_GAMMA,
    Texts,
    run_start_mask,
    hash_ranges,
    is_between,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    lengths_to_segment_ids,
)


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    A text is represented by its set of `shingle_words`-word shingles, with ASCII letters lowercased. A shorter
    text forms a single shingle. Near duplicates have a Jaccard similarity of at least `percent` / 100.
    Signatures have `coordinates` entries, and the false negative rate at the threshold is at most `miss_chance`.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 < self.coordinates <= 256
        ):
            raise ValueError(
                "shingle_words must be positive, percent from 1 to 100 and coordinates from 1 to 256"
            )
        if self.min_matches == 0:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for this percent and miss_chance"
            )

    @property
    def min_matches(self) -> int:
        """The highest required number of matching coordinates that keeps false negatives within `miss_chance`."""
        n = self.coordinates
        p = self.percent / 100
        cdf = 0.0
        for matches in range(n):
            cdf += math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            if cdf > self.miss_chance:
                return matches
        return n

    def shingles(self, text: bytes | None) -> set[tuple[bytes, ...]]:
        words = (text or b"").lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def allows(
        self, total_size: np.ndarray | int, diff_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given the sum of two sets' sizes and the size of their symmetric difference."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)


class Sketches(NamedTuple):
    """Sketches for a batch of non-empty sets.

    `digests` are 128-bit fingerprints, identical for equal sets. Each `signatures` entry is a set's minimum hash
    under one permutation, with the coordinate index in its low byte. `parities` are bitmaps sized at two to four
    bits per element, in which each element toggles one bit.
    """

    digests: np.ndarray
    signatures: np.ndarray
    parities: Texts

    @property
    def probes(self) -> np.ndarray:
        """One byte per coordinate. Equal signature entries always match; others collide with probability 1/256."""
        return (self.signatures >> np.uint64(24)).astype(np.uint8)


def hashed_shingles(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the shingle count per text."""
    words = texts.words
    lowercased = texts.data | is_between(texts.data, "A", "Z") * np.uint8(0x20)
    text_ids = words.owners
    word_indices = np.arange(len(words.starts))
    remaining = words.offsets[text_ids + 1] - word_indices
    word_hashes = np.append(
        hash_ranges(uint64_windows(lowercased), words.starts, words.ends),
        np.zeros(shingle_words, np.uint64),
    )
    hashes = np.zeros(len(word_indices), np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[
            offset : offset + len(word_indices)
        ] * (remaining > offset)
    is_shingle = (remaining >= shingle_words) | (
        word_indices == words.offsets[text_ids]
    )
    hashes = mix64(hashes[is_shingle])
    text_ids = text_ids[is_shingle]
    for start, end in pairwise(
        np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:end].sort()
    distinct = run_start_mask(hashes, text_ids)
    return hashes[distinct], np.bincount(text_ids[distinct], minlength=len(texts))


def sketch_sets(hashes: np.ndarray, sizes: np.ndarray, config: Similarity) -> Sketches:
    """Build sketches for non-empty sets, given as a flat array of hashes and the size of each set."""
    starts = lengths_to_offsets(sizes)[:-1]
    digests = np.column_stack(
        [np.add.reduceat(hashes, starts), np.add.reduceat(mix64(hashes), starts)]
    )
    coordinates = np.arange(config.coordinates, dtype=np.uint64)
    multipliers = mix64(
        (coordinates + np.uint64(256 * config.seed + 1)) * GOLDEN_GAMMA
    ) | np.uint64(1)
    min_hashes = np.column_stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )

    widths = 1 << np.ceil(np.log2(np.maximum(2 * sizes, 128))).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    set_ids = lengths_to_segment_ids(sizes)
    flip_counts = np.bincount(
        offsets[set_ids] + (hashes.view(np.int64) & widths[set_ids] - 1),
        minlength=offsets[-1],
    )
    parities = Texts(np.packbits(flip_counts.astype(np.uint8) & 1), offsets // 8)
    return Sketches(digests, min_hashes << np.uint64(8) | coordinates, parities)


def symmetric_difference_lower_bound(
    parities: Texts, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's symmetric difference: each differing bit implies an unshared element."""
    words = parities.data.view(np.uint64)
    starts = parities.offsets // 8
    widths = parities.lengths // 8

    def xor_fold(rows: np.ndarray, width: int) -> np.ndarray:
        bitmaps = words[starts[rows, None] + np.arange(widths[rows[0]])]
        return np.bitwise_xor.reduce(bitmaps.reshape(len(rows), -1, width), axis=1)

    bounds = np.zeros(len(left), np.int64)
    width_keys = widths[left] << 32 | widths[right]
    for width_key in np.unique(width_keys).tolist():
        pairs, width = np.flatnonzero(width_keys == width_key), min(
            width_key >> 32, width_key & 0xFFFFFFFF
        )
        bounds[pairs] = np.bitwise_count(
            xor_fold(left[pairs], width) ^ xor_fold(right[pairs], width)
        ).sum(axis=1)
    return bounds
