"""An array-backed SentencePiece vocabulary, and sampling from a text's segmentation lattice.

See Kudo, "Subword Regularization" (2018). Uses forward filtering and backward sampling: the forward pass sums
the weights of all segmentations of each prefix, and the backward pass samples pieces from last to first given
those sums. Each full segmentation is therefore sampled with probability exactly proportional to its weight.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from restframe.llm.ragged import (
    GOLDEN_GAMMA,
    Texts,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)

_NO_PIECE = -1
_BYTES_PER_BATCH = 1024 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with a trie over their bytes.

    `spellings` holds each piece's decoded bytes, `log_chances` the unigram log probabilities, and `byte_ids`
    the ids of the byte fallback pieces. Trie node `n + 1` is reached by the arc `arcs[n]`, encoded as
    `parent * 256 + byte`, and completes the piece `piece_at[n + 1]`. `joined` flags the byte pairs that occur
    within any piece. `adds_space` controls whether a space (the dummy prefix) is prepended to each text.
    """

    spellings: Texts
    log_chances: np.ndarray
    byte_ids: np.ndarray
    is_character: np.ndarray
    arcs: pd.Index
    piece_at: np.ndarray
    joined: np.ndarray
    adds_space: bool

    @classmethod
    def of(
        cls,
        piece_bytes: list[bytes],
        log_probs: np.ndarray,
        byte_ids: list[int],
        add_dummy_prefix: bool,
    ) -> "Vocabulary":
        """Build a vocabulary and its trie. Pieces with no bytes, such as control symbols, are never produced."""
        nodes = {}
        piece_by_node = {}
        byte_pair_mask = np.zeros((256, 256), bool)
        is_character = np.zeros(len(piece_bytes), bool)
        for piece_id in sorted(set(range(len(piece_bytes))) - set(byte_ids)):
            node, piece = 0, piece_bytes[piece_id]
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            for pair in pairwise(piece):
                byte_pair_mask[pair] = True
            piece_by_node[node], is_character[piece_id] = (
                piece_id,
                len(piece.decode()) == 1,
            )
        node_pieces = np.array(
            [
                _NO_PIECE,
                *(piece_by_node.get(node, _NO_PIECE) for node in nodes.values()),
            ],
            np.int32,
        )
        arcs = pd.Index(list(nodes), dtype=np.int64)
        byte_ids = np.array(byte_ids, np.int32)
        return cls(
            Texts.of(piece_bytes),
            log_probs,
            byte_ids,
            is_character,
            arcs,
            node_pieces,
            byte_pair_mask.ravel(),
            add_dummy_prefix,
        )


class _Lattice(NamedTuple):
    """The incoming arcs of each state, where a state is a word prefix. State 0 is the empty prefix of every word.

    The arcs into state `s` start at `first_arc[s]`. Sampling selects the first arc whose `bound` is greater
    than or equal to a random 32-bit value.
    """

    final_state: np.ndarray
    first_arc: np.ndarray
    bound: np.ndarray
    source: np.ndarray
    piece: np.ndarray


def sample_pieces(
    vocabulary: Vocabulary, texts: Texts, seeds: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text, returning the concatenated piece ids and per-text offsets.

    No piece spans a byte pair absent from `vocabulary.joined`, so texts are split into independent words there.
    The forward pass runs once per distinct word. Each random draw depends only on the text's seed and the
    position within the text.
    """
    if vocabulary.adds_space:
        prefixed_data = np.insert(
            texts.data, texts.offsets[:-1][texts.lengths > 0], ord(" ")
        )
        texts = Texts(
            prefixed_data, lengths_to_offsets(texts.lengths + (texts.lengths > 0))
        )
    is_boundary = np.ones(len(texts.data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined.take(
        texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_seeds = np.repeat(
        seeds - texts.offsets[:-1], np.diff(np.searchsorted(boundaries, texts.offsets))
    )

    piece_by_end = np.full(len(texts.data) + 1, _NO_PIECE, np.int32)
    piece_lengths = vocabulary.spellings.lengths
    for batch in slice_by_size(np.diff(boundaries), _BYTES_PER_BATCH):
        words = (
            Texts(texts.data, boundaries[batch.start : batch.stop + 1])
            .to_arrow()
            .dictionary_encode()
        )
        lattice = _filter_forward(vocabulary, Texts.of(words.dictionary), alpha)
        states = lattice.final_state.take(words.indices.to_numpy())
        ends = boundaries[1:][batch]
        batch_seeds = word_seeds[batch]
        while len(states):
            arcs = _sample_arcs(
                lattice,
                states,
                mix64((batch_seeds + ends).view(np.uint64) * GOLDEN_GAMMA).astype(
                    np.uint32
                ),
            )
            piece_by_end[ends] = pieces = lattice.piece.take(arcs)
            active = np.flatnonzero((sources := lattice.source.take(arcs)) > 0)
            states = sources[active]
            ends = (ends - piece_lengths.take(pieces))[active]
            batch_seeds = batch_seeds[active]
    ends = np.flatnonzero(piece_by_end != _NO_PIECE)
    return piece_by_end[ends], np.searchsorted(ends, texts.offsets, "right")


def _sample_arcs(
    lattice: _Lattice, states: np.ndarray, random_values: np.ndarray
) -> np.ndarray:
    arcs = lattice.first_arc.take(states)
    pending = np.flatnonzero(random_values > lattice.bound.take(arcs))
    while len(pending):
        arcs[pending] = next_arcs = arcs[pending] + 1
        pending = pending[random_values[pending] > lattice.bound.take(next_arcs)]
    return arcs


def _match_pieces(
    vocabulary: Vocabulary, words: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and id of every piece occurrence in `words`, with byte fallback for unknown characters."""
    is_end = np.zeros(len(words.data) + 1, bool)
    is_end[words.offsets] = True
    starts = np.arange(len(words.data))
    nodes = np.zeros(len(words.data), np.int64)
    length = 0
    matches = []
    in_vocabulary = np.zeros(len(words.data), bool)
    while len(starts):
        nodes = (
            vocabulary.arcs.get_indexer(nodes * 256 + words.data[starts + length]) + 1
        )
        length = length + 1
        hits = np.flatnonzero((pieces := vocabulary.piece_at[nodes]) != _NO_PIECE)
        matches.append((starts[hits], pieces[hits]))
        char_starts = matches[-1][0][vocabulary.is_character.take(matches[-1][1])]
        in_vocabulary[char_starts[:, None] + np.arange(length)] = True
        active = np.flatnonzero((nodes > 0) & ~is_end[starts + length])
        starts, nodes = starts[active], nodes[active]
    fallback_positions = np.flatnonzero(~in_vocabulary)
    matches = [
        *reversed(matches),
        (fallback_positions, vocabulary.byte_ids[words.data[fallback_positions]]),
    ]
    return tuple(map(np.concatenate, zip(*matches)))


def _filter_forward(vocabulary: Vocabulary, words: Texts, alpha: float) -> _Lattice:
    """Build the lattice and run the forward pass.

    States are ordered by prefix length, so all states of the same length are summed in one vectorized step.
    """
    starts, pieces = _match_pieces(vocabulary, words)
    last_bytes = starts + vocabulary.spellings.lengths.take(pieces) - 1
    depths = concat_ranges(0, words.lengths)
    reachable = np.flatnonzero(np.bincount(last_bytes) > 0)
    state_after = np.zeros(len(depths), np.int32)
    reachable = reachable[_stable_argsort(depths[reachable])]
    state_after[reachable] = np.arange(1, len(reachable) + 1)
    state_before = np.roll(state_after, 1) * (depths > 0)
    targets = state_after[last_bytes]
    order = _stable_argsort(targets)
    in_degree = np.bincount(targets)
    sources = state_before[starts][order]
    pieces = pieces[order]
    first_arc = lengths_to_offsets(in_degree)

    arc_weights = (alpha * vocabulary.log_chances).take(pieces)
    log_forward = np.zeros(len(in_degree))
    for low, high in pairwise(
        [*np.flatnonzero(run_start_mask(depths[reachable])) + 1, len(in_degree)]
    ):
        arcs = slice(first_arc[low], first_arc[high])
        group_starts = first_arc[low:high] - first_arc[low]
        scores = log_forward.take(sources[arcs]) + arc_weights[arcs]
        group_ids = np.arange(high - low).repeat(in_degree[low:high])
        max_scores = np.maximum.reduceat(scores, group_starts)
        exp_scores = np.exp(scores - max_scores[group_ids])
        totals = np.bincount(group_ids, exp_scores)
        log_forward[low:high], arc_weights[arcs] = (
            max_scores + np.log(totals),
            exp_scores / totals[group_ids],
        )

    # Accumulate as integers so rounding does not depend on the other words in the batch.
    cumulative = lengths_to_offsets((arc_weights * (2**32 - 1)).astype(np.int64))
    bounds = (cumulative[1:] - cumulative[first_arc[:-1]].repeat(in_degree)).astype(
        np.uint32
    )
    bounds[first_arc[2:] - 1] = 2**32 - 1
    return _Lattice(
        state_after[words.offsets[1:] - 1], first_arc, bounds, sources, pieces
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2**31, using a much faster plain sort of packed (key, index) pairs."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def decode_pieces(
    vocabulary: Vocabulary, pieces: np.ndarray, offsets: np.ndarray
) -> Texts:
    """Decode sequences of piece ids into texts."""
    if len(pieces) and not 0 <= pieces.min() <= pieces.max() < len(
        vocabulary.spellings
    ):
        raise ValueError(f"piece ids must be from 0 to {len(vocabulary.spellings) - 1}")
    piece_bytes = Texts.of(vocabulary.spellings.to_arrow().take(pieces))
    texts = Texts(piece_bytes.data, piece_bytes.offsets[offsets])
    if not vocabulary.adds_space:
        return texts
    has_leading_space = (texts.lengths > 0) & (
        np.append(texts.data, np.uint8(0))[texts.offsets[:-1]] == ord(" ")
    )
    return Texts(
        np.delete(texts.data, texts.offsets[:-1][has_leading_space]),
        lengths_to_offsets(texts.lengths - has_leading_space),
    )
