"""Exact text statistics. Each function returns one count per text.

A word is a maximal run of characters other than ASCII whitespace. Lines are split on line feeds, and only
lines containing a word are counted.
"""

from collections.abc import Callable

import numpy as np
import pyarrow.compute as pc

from restframe.llm.ragged import (
    Spans,
    Texts,
    count_per_segment,
    factorize,
    is_between,
    is_continuation,
    is_space,
)

Measure = Callable[[Texts], np.ndarray]

# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"


def n_words(texts: Texts) -> np.ndarray:
    return np.diff(texts.words.offsets)


def n_lines(texts: Texts) -> np.ndarray:
    return np.diff(texts.lines.offsets)


def word_chars(texts: Texts) -> np.ndarray:
    """Count the code points inside words."""
    return texts.lengths - count_per_segment(
        is_space(texts.data) | is_continuation(texts.data), texts.offsets
    )


def n_symbols(texts: Texts) -> np.ndarray:
    return count_per_segment(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS]),
        texts.offsets,
    )


def n_capitals(texts: Texts) -> np.ndarray:
    return count_per_segment(is_between(texts.data, "A", "Z"), texts.offsets)


def n_letterless_words(texts: Texts) -> np.ndarray:
    """Count words that contain only ASCII digits and punctuation."""
    is_letter = is_between(texts.data | 0x20, "a", "z") | (texts.data >= 0x80)
    return count_per_segment(
        ~np.logical_or.reduceat(is_letter, texts.words.starts), texts.words.offsets
    )


def n_bullet_lines(texts: Texts) -> np.ndarray:
    return _count_matching_lines(texts, r"^\s*[-*•]\s")


def n_cut_lines(texts: Texts) -> np.ndarray:
    """Count lines that end in an ellipsis, which is typical of truncated previews."""
    return _count_matching_lines(texts, r"(\.\.\.|…)\s*$")


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count lines that duplicate an earlier line in the same text."""
    return _count_repeats(texts, texts.lines)


def n_dup_words(texts: Texts) -> np.ndarray:
    """Count words that duplicate an earlier word in the same text."""
    return _count_repeats(texts, texts.words)


def top_word_count(texts: Texts) -> np.ndarray:
    """Count occurrences of the most frequent word."""
    ids = _ids_within_texts(texts, texts.words)
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, texts.words.owners, np.bincount(ids)[ids])
    return max_counts


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Count words covered by a word trigram that occurs more than once in the text."""
    word_ids = _ids_within_texts(texts, texts.words)
    text_ids = texts.words.owners
    repeated = np.bincount(word_ids)[word_ids] > 1
    starts = np.flatnonzero(
        repeated[:-2] & repeated[1:-1] & repeated[2:] & (text_ids[:-2] == text_ids[2:])
    )
    ngram_ids = word_ids[starts]
    for offset in (1, 2):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return count_per_segment(covered, texts.words.offsets)


def _ids_within_texts(texts: Texts, spans: Spans) -> np.ndarray:
    """Assign ids in order of first appearance. Spans share an id only when they are equal and in the same text."""
    return factorize(
        factorize(texts.excerpts(spans.starts, spans.ends)) * len(texts) + spans.owners
    )


def _count_repeats(texts: Texts, spans: Spans) -> np.ndarray:
    running_max = np.maximum.accumulate(_ids_within_texts(texts, spans))
    return count_per_segment(np.diff(running_max, prepend=-1) == 0, spans.offsets)


def _count_matching_lines(texts: Texts, pattern: str) -> np.ndarray:
    lines = texts.excerpts(texts.lines.starts, texts.lines.ends).view("large_string")
    return count_per_segment(
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False),
        texts.lines.offsets,
    )
