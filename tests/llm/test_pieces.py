from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from restframe.llm.lattice import Vocabulary, sample_pieces, decode_pieces
from restframe.llm.pieces import decode, encode
from restframe.llm.ragged import Texts
from tests.llm.made_up import EDGE_CASE_TEXTS, prose
from tests.support.tables import collect_sorted


def random_seeds(n):
    return np.random.default_rng(0).integers(-(2**63), 2**63, n)


@pytest.mark.parametrize("alpha", [0, 0.5, 1])
def test_segmentations_are_sampled_in_proportion_to_weight(alpha):
    probabilities = {"a": 0.3, "é": 0.2, "aé": 0.1, "éa": 0.25, "aéa": 0.02, "aa": 0.13}
    pieces = list(probabilities)
    text = "aéaaé"
    n_samples = 20_000
    piece_bytes = [piece.encode() for piece in pieces] + [
        bytes([byte]) for byte in range(256)
    ]
    vocabulary = Vocabulary.of(
        piece_bytes,
        np.log([*probabilities.values(), *[1] * 256]),
        list(range(6, 262)),
        False,
    )

    def list_segmentations(suffix):
        prefixes = [
            (piece_id, piece)
            for piece_id, piece in enumerate(pieces)
            if suffix.startswith(piece)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, piece in prefixes
                for tail in list_segmentations(suffix[len(piece) :])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: np.prod([probabilities[pieces[piece_id]] ** alpha for piece_id in ids])
        for ids in list_segmentations(text)
    }
    piece_ids, offsets = sample_pieces(
        vocabulary, Texts.of([text] * n_samples), random_seeds(n_samples), alpha
    )
    sample_counts = Counter(
        tuple(ids.tolist()) for ids in np.split(piece_ids, offsets[1:-1])
    )
    expected = {ids: weight / sum(weights.values()) for ids, weight in weights.items()}
    assert {
        ids: count / n_samples for ids, count in sample_counts.items()
    } == pytest.approx(expected, abs=0.012)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text().map(str.encode) | st.binary() | st.text(" ▁a\n").map(str.encode),
        min_size=1,
        max_size=6,
    )
)
def test_arbitrary_bytes_round_trip(vocabulary, texts):
    piece_ids, offsets = sample_pieces(
        vocabulary, Texts.of(texts), random_seeds(len(texts)), 0.2
    )
    assert decode_pieces(vocabulary, piece_ids, offsets).to_arrow().to_pylist() == texts


def test_encoding_depends_only_on_text_key_and_seed(documents, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *[prose(0)] * 2]
    docs_df = documents(texts, piece_ids=texts)
    encoded_df = encode(docs_df, vocabulary)
    baseline = collect_sorted(encoded_df, "doc_id", "piece_ids")
    assert (
        collect_sorted(
            encode(docs_df.repartition(5), vocabulary), "doc_id", "piece_ids"
        )
        == baseline
    )
    assert baseline[-1][1] not in (
        baseline[-2][1],
        collect_sorted(encode(docs_df, vocabulary, seed=1), "doc_id", "piece_ids")[-1][
            1
        ],
    )
    assert collect_sorted(
        decode(encoded_df.drop("text"), vocabulary), "doc_id", "text"
    ) == list(enumerate(texts))


def test_decode_handles_special_null_and_invalid_ids(spark, vocabulary):
    def decode_ids(ids):
        return (
            decode(spark.sql(f"SELECT array({ids}) AS piece_ids"), vocabulary)
            .first()
            .text
        )

    assert (
        decode_ids(f"1, NULL, {vocabulary.byte_ids[65]}, {vocabulary.byte_ids[255]}, 2")
        == "A�"
    )
    with pytest.raises(Exception, match="piece ids must be"):
        decode_ids("-1")
