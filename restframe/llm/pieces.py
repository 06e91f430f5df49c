"""Reproducible SentencePiece subword sampling and lossless decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from restframe.llm.frames import SLICE_BYTES, Columns, add_computed_columns
from restframe.llm.lattice import Vocabulary, sample_pieces, decode_pieces
from restframe.llm.ragged import Texts, to_list_array, lengths_to_offsets, slice_by_size

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model with byte fallback. Executors do not need the model file.

    Unigram scores are log probabilities. BPE scores are merge ranks, which are converted to probabilities
    using Zipf's law. The model's normalization rules are not applied because they are irreversible.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = list(range(model.get_piece_size()))
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(byte_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot spell every text"
        )
    is_special = np.any(
        [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], axis=0
    )
    pieces = model.id_to_piece(ids)
    piece_bytes = [
        b"" if skip else piece.replace(_SPACE_MARK, " ").encode()
        for piece, skip in zip(pieces, is_special)
    ]
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])

    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / (1 + np.minimum(np.abs(scores), len(ids)))
        scores = np.log(zipf_weights / np.log(len(ids)))
    adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
    return Vocabulary.of(piece_bytes, scores, byte_ids, adds_space)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of the full `text`, and `lossless`, whether it round-trips.

    A segmentation is sampled in proportion to the product of its piece probabilities raised to `alpha`.
    Sampling is uniform at 0 and almost always picks the most likely segmentation from about 2 upward.
    The random draw depends only on the text, `key` and `seed`, so reruns and duplicate rows give the same
    result regardless of partitioning. Null is a valid key.

    Empty text yields an empty array and null text yields null. Existing columns with the same names are
    overwritten. Does not shuffle.
    """

    def encode_batch(texts: Texts, seeds: pa.Array, is_null: pa.Array) -> Columns:
        piece_ids, offsets = sample_pieces(vocabulary, texts, seeds.to_numpy(), alpha)
        lossless = pc.equal(
            decode_pieces(vocabulary, piece_ids, offsets).to_arrow(), texts.to_arrow()
        )
        return to_list_array(piece_ids, offsets, is_null), lossless

    inputs = [col("text"), xxhash64(lit(seed), key), isnull("text")]
    return add_computed_columns(
        docs, inputs, encode_batch, "piece_ids array<int>, lossless boolean"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `piece_ids` into a `text` column, overwriting any existing column with that name.

    A null array decodes to null. Null ids and control symbols are skipped, invalid UTF-8 is replaced with
    U+FFFD, and an out-of-vocabulary id raises an error.
    """

    @arrow_udf("binary")
    def decode_batch(piece_ids: pa.Array) -> pa.Array:
        decoded = [pa.array([], pa.binary())]
        for chunk in slice_by_size(
            lengths := piece_ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
        ):
            texts = decode_pieces(
                vocabulary,
                piece_ids[chunk].flatten().to_numpy(),
                lengths_to_offsets(lengths[chunk]),
            )
            decoded.append(texts.to_arrow().cast(pa.binary()))
        return pc.if_else(piece_ids.is_valid(), pa.concat_arrays(decoded), None)

    return df.withColumn(
        "text", make_valid_utf8(decode_batch(array_compact("piece_ids")).cast("string"))
    )
