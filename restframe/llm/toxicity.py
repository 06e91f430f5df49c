"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). Features are hashed n-gram counts normalized by text
length, since any long text contains some toxic n-grams by chance. To avoid diluting a toxic section of a long
text, each text is split into passages and takes the maximum passage score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from restframe.llm.frames import (
    Columns,
    add_computed_columns,
    map_batches,
    map_texts,
    workspace,
)
from restframe.llm.ragged import (
    GOLDEN_GAMMA,
    Texts,
    to_blobs,
    to_list_array,
    run_start_mask,
    from_blobs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
)
from restframe.llm.training import (
    SparseMatrix,
    count_labels,
    fit_sparse_logistic,
    population_weights,
    sample_per_label,
    sigmoid,
)
from restframe.plans.lineage import materialize

PASSAGE_CHARACTERS = 8000

# Whitespace and word-delimiting punctuation are normalized to spaces.
_SEPARATORS = b'\t\n\v\f\r.,;:!?"()[]'
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_CHARACTERS_PER_BATCH = 1 << 15
_COUNT_BLOCKS = 256


class _Passages(NamedTuple):
    """Lowercased, space-padded texts split evenly into passages: code points, passage sizes and text indices."""

    characters: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_Passages":
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts.to_arrow().cast(pa.string())), "", " "
        )
        normalized = (
            Texts.of(padded).data.tobytes().translate(_SEPARATORS_TO_SPACES).decode()
        )
        lengths = pc.utf8_length(padded).to_numpy()
        passage_counts = -(-lengths // PASSAGE_CHARACTERS)
        text_ids = lengths_to_segment_ids(passage_counts)
        sizes = (
            lengths[text_ids] + concat_ranges(0, passage_counts)
        ) // passage_counts[text_ids]
        return cls(
            np.frombuffer(normalized.encode("utf-32-le"), np.uint32), sizes, text_ids
        )


@dataclass(frozen=True)
class Ngrams:
    """Character n-grams of each space-padded word, hashed into 2**bits buckets.

    N-grams have `shortest` to `longest` characters, or up to `longest_prefix` at the start of a word.
    """

    shortest: int = 3
    longest: int = 5
    longest_prefix: int = 12
    bits: int = 21

    def count(
        self, passages: _Passages, bucket_mask: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of distinct (passage, bucket, count) entries, optionally filtered by `bucket_mask`."""
        offsets = lengths_to_offsets(passages.sizes)
        for batch in slice_by_size(passages.sizes, _CHARACTERS_PER_BATCH):
            passage_ids = batch.start + lengths_to_segment_ids(passages.sizes[batch])
            key_chunks = []
            characters = np.full(
                len(passage_ids) + self.longest_prefix, ord(" "), np.uint64
            )
            unpadded = passages.characters[offsets[batch.start] :][: len(characters)]
            characters[: len(unpadded)] = unpadded
            for starts, hashes, is_valid in self._hash(characters, len(passage_ids)):
                buckets = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
                selected = np.flatnonzero(
                    is_valid
                    if bucket_mask is None
                    else is_valid & bucket_mask.take(buckets)
                )
                key_chunks.append(
                    passage_ids[starts[selected]] << self.bits | buckets[selected]
                )
            keys = np.sort(np.concatenate(key_chunks))
            run_starts = np.flatnonzero(run_start_mask(keys))
            yield keys[run_starts] >> self.bits, keys[run_starts] & (
                1 << self.bits
            ) - 1, np.diff(run_starts, append=len(keys))

    def _hash(self, characters: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, ...]]:
        """For each n-gram size, yield start positions below `n`, hashes, and a mask of n-grams within one word."""
        starts = np.arange(n)
        hashes = np.full(n, GOLDEN_GAMMA)
        is_valid = np.ones(n, bool)
        in_word = characters != ord(" ")
        for size in range(1, self.longest + 1):
            hashes = (hashes ^ characters[size - 1 :][:n]) * GOLDEN_GAMMA
            is_valid = is_valid & in_word[size - 2 :][:n] if size > 2 else is_valid
            if size >= self.shortest:
                yield starts, hashes, is_valid
        is_valid = is_valid & ~in_word[:n]
        for size in range(self.longest + 1, self.longest_prefix + 1):
            starts = starts[active := np.flatnonzero(is_valid)]
            hashes = (hashes[active] ^ characters[starts + size - 1]) * GOLDEN_GAMMA
            is_valid = in_word[starts + size - 2]
            yield starts, hashes, is_valid


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier. Each bucket's weight is its coefficient times its log-count ratio."""

    ngrams: Ngrams
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def chances(self, texts: Texts) -> np.ndarray:
        passages = _Passages.of(texts)
        passage_ids, features, counts = _count_features(
            passages, self.ngrams, self.buckets
        )
        terms = _density(counts, passages.sizes[passage_ids]) * self.weights[features]
        margins = np.bincount(passage_ids, terms, len(passages.sizes)) + self.bias
        return sigmoid(
            np.maximum.reduceat(
                margins, np.flatnonzero(run_start_mask(passages.owners))
            )
        )


def _count_features(
    passages: _Passages, ngrams: Ngrams, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse (passage, feature index, count) arrays, where features index into the sorted `buckets`."""
    bucket_mask = np.zeros(1 << ngrams.bits, bool)
    bucket_mask[buckets] = True
    passage_ids, matched_buckets, counts = map(
        np.concatenate, zip(*ngrams.count(passages, bucket_mask))
    )
    return passage_ids, np.searchsorted(buckets, matched_buckets), counts


def _density(counts: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    """Return occurrences per 1,500 characters, smoothed for very short texts and capped at 3."""
    return np.minimum(counts * 1500 / (n_chars + 300), 3)


def train_toxicity(
    docs: DataFrame,
    ngrams: Ngrams = Ngrams(),
    max_features: int = 4096,
    max_rows_per_label: int = 10_000,
    l1_penalty: float = 0.2,
    l2_penalty: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the `text` of rows whose `label` is 1 (toxic) or 0; other rows are ignored.

    Log-count ratios are computed from all labelled rows, and the `max_features` most discriminative n-grams
    are selected. Their coefficients are fitted on at most `max_rows_per_label` distinct texts per label.
    If either class is missing, the model is intercept-only: it predicts the fraction of toxic rows, smoothed
    with one extra clean row so that nothing is rejected when there are no labels.
    """
    with workspace(docs.sparkSession):
        # Training makes three passes. Materialize the labelled rows to avoid repeating the corpus scan and join.
        labelled = materialize(
            docs.where(col("label").isin(0, 1)).select(
                make_valid_utf8("text").alias("text"), "label"
            )
        )
        hashed = labelled.withColumn("draw", xxhash64(lit(seed), "text"))
        if len(counts := count_labels(hashed)) < 2:
            bias = float(np.log(counts[1].rows if 1 in counts else 1e-9))
            return ToxicityModel(ngrams, np.zeros(0, np.int64), np.zeros(0), bias)
        buckets, log_ratios = _select_top_buckets(
            _count_document_frequencies(labelled, ngrams), max_features
        )
        sample = sample_per_label(
            hashed,
            counts,
            max_rows_per_label,
            lambda df: _featurize(df, ngrams, buckets),
        )

    features, densities = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "densities")
    )
    rows = lengths_to_segment_ids(pc.list_value_length(sample["features"]).to_numpy())
    labels = sample["label"].to_numpy()
    scaled = SparseMatrix(
        rows, features.astype(np.int64), densities * log_ratios[features], len(buckets)
    )
    coefficients = fit_sparse_logistic(
        scaled, labels, population_weights(labels, counts), l1_penalty, l2_penalty
    )
    nonzero = np.flatnonzero(coefficients[:-1])
    return ToxicityModel(
        ngrams,
        buckets[nonzero],
        coefficients[nonzero] * log_ratios[nonzero],
        float(coefficients[-1]),
    )


def _featurize(docs: DataFrame, ngrams: Ngrams, buckets: np.ndarray) -> DataFrame:
    """Replace `text` with `features` (indices into `buckets`) and their `densities`."""

    def extract_features(texts: Texts) -> Columns:
        passages = _Passages.of(texts)
        passage_ids, features, counts = _count_features(passages, ngrams, buckets)
        keys, key_indices = np.unique(
            passages.owners[passage_ids] << 32 | features, return_inverse=True
        )
        lengths = np.bincount(passages.owners, passages.sizes)
        densities = _density(np.bincount(key_indices, counts), lengths[keys >> 32])
        offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        return to_list_array(keys.astype(np.int32), offsets), to_list_array(
            densities.astype(np.float32), offsets
        )

    return add_computed_columns(
        docs,
        [col("text")],
        extract_features,
        "features array<int>, densities array<float>",
    ).drop("text")


def _count_document_frequencies(labelled: DataFrame, ngrams: Ngrams) -> np.ndarray:
    """Count the passages containing each bucket, per label. Each task's partial counts are summed by block."""

    def count_partition(batches: Iterator[tuple]) -> Iterator[Columns]:
        doc_freqs = np.zeros(2 << ngrams.bits, np.uint32)
        for texts, labels in batches:
            passages = _Passages.of(texts)
            label_offsets = (
                labels.to_numpy().astype(np.int64)[passages.owners] << ngrams.bits
            )
            for passage_ids, buckets, _ in ngrams.count(passages):
                np.add.at(doc_freqs, label_offsets[passage_ids] | buckets, np.uint32(1))
        blocks = doc_freqs.reshape(_COUNT_BLOCKS, -1)
        nonzero = np.flatnonzero(blocks.any(axis=1))
        yield nonzero, to_blobs(blocks[nonzero])

    def sum_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = 0
        for batch in batches:
            total += from_blobs(batch["holders"], np.uint32).sum(axis=0, dtype=np.int64)
        yield batch["block"][:1], [total.tobytes()]

    schema = "block int, holders binary"
    totals = map_batches(
        map_texts(labelled, count_partition, schema).groupBy("block"),
        sum_partial_counts,
        schema,
    ).toArrow()
    doc_freqs = np.zeros(2 << ngrams.bits, np.int64)
    for block, total in zip(*totals.columns):
        doc_freqs.reshape(_COUNT_BLOCKS, -1)[block.as_py()] = np.frombuffer(
            total.as_buffer(), np.int64
        )
    return doc_freqs.reshape(2, -1)


def _select_top_buckets(
    doc_freqs: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets with the highest G-statistic against the label, sorted by id, and their log-count ratios."""
    observed = np.flatnonzero(doc_freqs.any(axis=0))
    priors = (doc_freqs.sum(axis=1) + 1) / (doc_freqs.sum() + 2)
    totals = doc_freqs.sum(axis=0)[observed]
    g_scores = sum(
        n[observed] * np.log(np.maximum(n[observed], 1) / (prior * totals))
        for n, prior in zip(doc_freqs, priors)
    )
    top_buckets = observed[np.sort(np.argsort(-g_scores, kind="stable")[:limit])]
    # Smooth in proportion to each label's prior so that rare n-grams are not biased toward the minority class.
    clean, toxic = doc_freqs[:, top_buckets] / priors[:, None] + 2
    return top_buckets, np.log(toxic / clean)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each full `text` is toxic as `output_col`, replacing any column of that name.

    Null and empty texts are scored by the model's bias alone. Identical texts get identical scores, and no
    shuffle is needed.
    """
    return add_computed_columns(
        docs,
        [make_valid_utf8("text")],
        lambda texts: [model.chances(texts)],
        f"`{output_col}` double",
    )
