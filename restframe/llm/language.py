"""Language identification using a convolutional network over UTF-8 bytes.

Filters of several widths are convolved with byte embeddings and max-pooled over a window, and a softmax
layer produces per-language probabilities; see Kim, "Convolutional Neural Networks for Sentence
Classification" (2014). Each text is split into fixed-length windows whose predictions are averaged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from restframe.llm.frames import Columns, add_computed_columns
from restframe.llm.ragged import Texts, lengths_to_segment_ids, concat_ranges
from restframe.llm.training import count_labels, sample_per_label

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PADDING = 256
_WINDOWS_PER_BATCH = 24


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. Increase `filters_per_width` for more than a dozen languages."""

    window: int = 128
    embedding: int = 6
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16

    def reach(self) -> np.ndarray:
        """Return each filter's receptive field mask. All widths share one weight matrix, kept zero outside the mask."""
        input_sizes = np.repeat(self.widths, self.filters_per_width) * self.embedding
        return np.arange(input_sizes.max())[:, None] < input_sizes


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    shape: NetworkConfig
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: tuple[str, ...], config: NetworkConfig, rng: np.random.Generator
    ) -> "LanguageModel":
        mask = config.reach()
        parameters = (
            rng.normal(size=(_PADDING + 1, config.embedding)),
            rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.full(mask.shape[1], -1.0),
            rng.normal(size=(mask.shape[1], len(languages))) * 0.05,
            np.zeros(len(languages)),
        )
        return cls(
            languages,
            config,
            *(parameter.astype(np.float32) for parameter in parameters),
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return (
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a window of byte ids at each start, extended to fit the widest filter and padded from `ends` on."""
        positions = starts[:, None] + np.arange(
            self.shape.window + max(self.shape.widths) - 1
        )
        return np.where(
            positions < ends[:, None],
            data.take(positions, mode="clip"),
            np.int64(_PADDING),
        )

    def chances(self, texts: Texts) -> np.ndarray:
        """Return each text's language probabilities, averaged over its windows and weighted by their byte length."""
        window_counts = -(-texts.lengths // self.shape.window)
        text_ids = lengths_to_segment_ids(window_counts)
        starts = texts.offsets[text_ids] + self.shape.window * concat_ranges(
            0, window_counts
        )
        ends = texts.offsets[text_ids + 1]
        pooled = np.empty((len(starts), self.filters.shape[1]), np.float32)
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(
                self.windows(texts.data, starts[batch], ends[batch])
            )[1].max(axis=0)
        weights = np.minimum(ends - starts, self.shape.window) / texts.lengths[text_ids]
        weighted_probs = self._classify(pooled.astype(np.float64))[1] * weights[:, None]
        return np.column_stack(
            [np.bincount(text_ids, probs, len(texts)) for probs in weighted_probs.T]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `parameters`."""
        patches, feature_maps = self._convolve(windows)
        rows = np.arange(len(windows))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        hidden, probs = self._classify(feature_maps.max(axis=0))
        grad_logits = (
            probs - np.eye(len(self.languages), dtype=probs.dtype)[labels]
        ) / len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_filters = (
            np.einsum("wfi,wf->if", patches[max_positions, rows], grad_pooled)
            * self.shape.reach()
        )
        byte_ids = sliding_window_view(windows, max(self.shape.widths), axis=1)[
            rows, max_positions
        ].ravel()
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            len(byte_ids), -1
        )
        grad_embeddings = np.column_stack(
            [np.bincount(byte_ids, grad, _PADDING + 1) for grad in grad_inputs.T]
        )
        return (
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, indexed by position and window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patch_view = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.shape.embedding
        ]
        patches = np.ascontiguousarray(patch_view.swapaxes(0, 1))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    max_rows: int = 16_000,
    excerpt_bytes: int = 1024,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and at least one letter in `text`.

    Samples at most `max_rows` distinct texts, split evenly across languages, and takes an excerpt of
    `excerpt_bytes` from each at a seeded offset. If no rows qualify, the model has no languages.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        col("text").cast("binary"),
        col("lang").alias("label"),
        xxhash64(lit(seed), "text").alias("draw"),
    )
    counts = count_labels(labelled)
    rng = np.random.default_rng(seed)
    model = LanguageModel.untrained(tuple(counts), config, rng)
    if counts:
        start = pmod("draw", greatest(length("text") - excerpt_bytes, lit(0)) + 1).cast(
            "int"
        )
        excerpts = labelled.withColumn(
            "text", substring("text", start + 1, excerpt_bytes)
        )
        sample = sample_per_label(excerpts, counts, max(max_rows // len(counts), 1))
        labels = np.array(
            [model.languages.index(label) for label in sample["label"].to_pylist()]
        )
        _fit(model, Texts.of(sample["text"].combine_chunks()), labels, steps, rng)
    return model


def _fit(
    model: LanguageModel,
    texts: Texts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train `model` in place with Adam on random windows. Some are truncated so it also handles short texts."""
    moments = [np.zeros((2, *parameter.shape)) for parameter in model.parameters]
    window_size = model.shape.window
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(texts), size=64)
        starts = texts.offsets[text_ids] + rng.integers(
            np.maximum(texts.lengths[text_ids] - window_size, 0) + 1
        )
        ends = np.minimum(
            starts + rng.integers(4, 3 * window_size, len(text_ids)),
            texts.offsets[text_ids + 1],
        )
        gradients = model.gradients(
            model.windows(texts.data, starts, ends), labels[text_ids]
        )
        learning_rate = (
            0.03 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            model.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, the language predicted from the full `text`, and `score`, its probability.

    Null texts and texts without letters get 'und' and a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Requires no shuffle.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: Texts) -> Columns:
        probs = model.chances(texts) if model.languages else np.zeros((len(texts), 1))
        predictions = np.where(
            texts.lengths > 0, probs.argmax(axis=1), len(model.languages)
        )
        return language_codes.take(predictions), np.minimum(probs.max(axis=1), 1.0)

    valid_text = when(col("text").rlike(_LETTER), col("text"))
    return add_computed_columns(
        docs, [valid_text], predict, "lang_pred string, score double"
    )
