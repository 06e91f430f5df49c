"""A quality classifier co-trained on two views of a document: its text, and what is known about its page.

See Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). Each view has its own
logistic classifier. In every round each labels the unlabelled documents it is surest of for the other.
Labelled rows that neither is fitted on calibrate both and set their weights in the final score, so a view
that knows little is rarely sure and counts for little.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from restframe.llm import measures as M
from restframe.llm.frames import Columns, add_computed_columns, map_batches, workspace
from restframe.llm.ragged import (
    Texts,
    to_blobs,
    from_blobs,
    hash_ranges,
    mix64,
    uint64_windows,
    lengths_to_segment_ids,
)
from restframe.llm.training import (
    count_labels,
    fit_logistic,
    predict_margins,
    population_weights,
    sample_per_label,
    sigmoid,
)
from restframe.plans.lineage import materialize

_WORD_BUCKETS = 64
_METADATA_BUCKETS = 256
_ASCII = 128
_PSEUDO_LABEL_WEIGHT = 0.3


class ViewClassifier(NamedTuple):
    """One view's classifier, and the slope and intercept that calibrate its log odds."""

    coefficients: np.ndarray
    calibration: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return predict_margins(
            predict_margins(features, self.coefficients)[:, None], self.calibration
        )


@dataclass(frozen=True)
class QualityModel:
    """`views` are those of text and metadata. `taught` counts, per round, the pseudo-labels that each gave."""

    metadata: tuple[str, ...]
    views: tuple[ViewClassifier, ViewClassifier]
    blend: np.ndarray
    taught: tuple[tuple[int, int], ...]


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "_Examples":
        return _Examples(*(values[rows] for values in self))

    def plus(self, more: "_Examples") -> "_Examples":
        return _Examples(*map(np.concatenate, zip(self, more)))


def _content_features(texts: Texts) -> np.ndarray:
    """How much of each text repeats itself, and the frequencies of its bytes and hashed words."""
    words = texts.words
    n_words = np.maximum(M.n_words(texts), 1)
    repeated_lines = M.n_dup_lines(texts) / np.maximum(M.n_lines(texts), 1)
    repetition = np.column_stack(
        [
            M.n_repeat_words(texts) / n_words,
            M.n_dup_words(texts) / n_words,
            repeated_lines,
        ]
    )
    hashed = (
        mix64(hash_ranges(uint64_windows(texts.data), words.starts, words.ends))
        % _WORD_BUCKETS
    ).astype(np.int64)
    word_counts = _histograms(words.owners, hashed, len(texts), _WORD_BUCKETS)
    byte_counts = _histograms(
        lengths_to_segment_ids(texts.lengths),
        np.minimum(texts.data, _ASCII),
        len(texts),
        _ASCII + 1,
    )
    frequencies = np.hstack(
        [
            word_counts / n_words[:, None],
            byte_counts / np.maximum(texts.lengths, 1)[:, None],
        ]
    )
    # The factor puts typical differences between texts near 1, where the ridge penalty expects them.
    return (5 * np.hstack([repetition, repetition**2, np.sqrt(frequencies)])).astype(
        np.float16
    )


def _histograms(
    owners: np.ndarray, values: np.ndarray, rows: int, width: int
) -> np.ndarray:
    return np.bincount(owners * width + values, minlength=rows * width).reshape(
        rows, width
    )


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """One hashed fact per column: its value, or for a number its order of magnitude."""

    def fact(name: str) -> Column:
        is_number = isinstance(docs.schema[name].dataType, NumericType)
        return (
            floor(2 * log1p(F.abs(col(name).cast("double"))))
            if is_number
            else col(name)
        )

    return array(
        *(pmod(xxhash64(lit(name), fact(name)), _METADATA_BUCKETS) for name in columns)
    )


def _metadata_features(buckets: pa.Array) -> np.ndarray:
    features = np.zeros((len(buckets), _METADATA_BUCKETS), np.uint8)
    features[
        lengths_to_segment_ids(buckets.value_lengths().to_numpy()),
        buckets.flatten().to_numpy(),
    ] = 1
    return features


def _extract_view_features(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return from_blobs(rows["content"], np.float16), _metadata_features(rows["metadata"])


def cotrain_quality(
    docs: DataFrame,
    metadata: Sequence[str] = ("source", "lang", "n_chars"),
    rounds: int = 3,
    confidence: float = 0.9,
    lessons_per_round: int = 500,
    max_rows_per_label: int = 5000,
    seed: int = 0,
) -> QualityModel | None:
    """Learn from `text`, the `metadata` columns and `label`, which is 1 for good, 0 for bad and null if unknown.

    The classifiers are fitted on at most `max_rows_per_label` distinct texts of each label. In each round a
    view searches all unlabelled documents for up to `lessons_per_round` whose calibrated chance reaches
    `confidence`, shared between the labels as the known ones are. Copies of a text count once. Without any
    label there is no model.
    """
    with workspace(docs.sparkSession):
        described = docs.select(
            "text",
            when(col("label").isin(0, 1), col("label")).cast("int").alias("label"),
            xxhash64(lit(seed), "text").alias("draw"),
            _metadata_buckets(docs, metadata).alias("metadata"),
        )
        content = add_computed_columns(
            described,
            [col("text")],
            lambda t: [to_blobs(_content_features(t))],
            "content binary",
        )
        pool = materialize(content.drop("text"))
        if not (counts := count_labels(pool.where("label IS NOT NULL"))):
            return None
        (sample,) = (
            sample_per_label(pool, counts, max_rows_per_label)
            .combine_chunks()
            .to_batches()
        )
        training, calibration = _split_train_calibration(sample, counts)
        known = [counts[label].rows if label in counts else 0 for label in (0, 1)]
        quotas = [max(round(lessons_per_round * n / sum(known)), 1) for n in known]

        views, used, taught = (
            tuple(map(_fit_view, training, calibration)),
            np.zeros(0, np.int64),
            [],
        )
        for _ in range(rounds):
            lessons = _select_pseudo_labels(
                pool.where("label IS NULL"), views, used, confidence, quotas
            )
            if lessons is None:
                break
            teachers, labels = (
                lessons["teacher"].to_numpy(),
                lessons["label"].to_numpy(),
            )
            for pupil, features in enumerate(_extract_view_features(lessons)):
                offered = _Examples(
                    features, labels, np.full(len(labels), _PSEUDO_LABEL_WEIGHT)
                )
                training[pupil] = training[pupil].plus(offered.take(teachers != pupil))
            views = tuple(map(_fit_view, training, calibration))
            used = np.append(used, lessons["draw"].to_numpy())
            taught.append(tuple(np.bincount(teachers, minlength=2).tolist()))

    log_odds = np.column_stack(
        [view.log_odds(held.features) for view, held in zip(views, calibration)]
    )
    return QualityModel(
        tuple(metadata), views, _calibrate(log_odds, calibration[0]), tuple(taught)
    )


def _split_train_calibration(
    sample: pa.RecordBatch, counts: dict[int, int]
) -> tuple[list[_Examples], list[_Examples]]:
    """Each view's examples to fit on, and to calibrate on: every third row of each label."""
    labels = sample["label"].to_numpy()
    examples = [
        _Examples(features, labels, population_weights(labels, counts))
        for features in _extract_view_features(sample)
    ]
    held = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % 3 == 2
    return [each.take(~held) for each in examples], [
        each.take(held) for each in examples
    ]


def _fit_view(training: _Examples, calibration: _Examples) -> ViewClassifier:
    coefficients = fit_logistic(*training)
    return ViewClassifier(
        coefficients,
        _calibrate(
            predict_margins(calibration.features, coefficients)[:, None], calibration
        ),
    )


def _calibrate(log_odds: np.ndarray, held: _Examples) -> np.ndarray:
    """Platt scaling. Its softened targets keep a few perfectly separated rows from implying certainty."""
    bad, good = np.bincount(held.labels, minlength=2)
    return fit_logistic(
        log_odds,
        np.where(held.labels, (good + 1) / (good + 2), 1 / (bad + 2)),
        held.weights,
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    views: Sequence[ViewClassifier],
    used: np.ndarray,
    confidence: float,
    quotas: Sequence[int],
) -> pa.RecordBatch | None:
    """For each view as `teacher` and each `label`, the unused documents it is surest of, within the label's quota."""

    def best_of(
        rows: pa.RecordBatch, teacher: int, label: int, log_odds: np.ndarray
    ) -> Columns:
        sureness = log_odds if label else -log_odds
        draws = rows["draw"].to_numpy()
        sure = np.flatnonzero((sigmoid(sureness) >= confidence) & ~np.isin(draws, used))
        ranked = sure[np.lexsort([draws[sure], -sureness[sure]])]
        best = ranked[np.sort(np.unique(draws[ranked], return_index=True)[1])][
            : quotas[label]
        ]
        return (
            np.full(len(best), teacher),
            np.full(len(best), label),
            sureness[best],
            *rows.take(best).columns,
        )

    def nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in batches:
            for teacher, features in enumerate(_extract_view_features(rows)):
                log_odds = views[teacher].log_odds(features)
                yield from (best_of(rows, teacher, label, log_odds) for label in (0, 1))

    schema = "teacher int, label int, sureness double, draw bigint, metadata array<bigint>, content binary"
    nominees = materialize(
        map_batches(
            unlabelled.select("draw", "metadata", "content"), nominate, schema
        ).distinct()
    )
    in_turn = [desc("sureness"), "draw", "metadata"]
    best = (
        nominees.where(f"teacher = {teacher} AND label = {label}")
        .orderBy(*in_turn)
        .limit(quotas[label])
        for teacher, label in product((0, 1), repeat=2)
    )
    lessons = reduce(DataFrame.union, best).toArrow()
    in_order = lessons.sort_by(
        [(name, "ascending") for name in ("teacher", "label", "draw")]
    )
    return in_order.combine_chunks().to_batches()[0] if len(lessons) else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add the chance that each document is good: `score`, and `content_score` and `metadata_score` by one view.

    A null text is an empty one, and null metadata is a value like any other. Without a model every chance
    is 0.5. Equal rows score alike. The added columns replace any of the same name. Nothing is shuffled.
    """
    names = ["score", "content_score", "metadata_score"]
    if model is None:
        return docs.withColumns(dict.fromkeys(names, lit(0.5)))

    def score(texts: Texts, buckets: pa.Array) -> Columns:
        features = _content_features(texts), _metadata_features(buckets)
        log_odds = [view.log_odds(seen) for view, seen in zip(model.views, features)]
        return [
            sigmoid(each)
            for each in (
                predict_margins(np.column_stack(log_odds), model.blend),
                *log_odds,
            )
        ]

    inputs = [col("text"), _metadata_buckets(docs, model.metadata)]
    return add_computed_columns(
        docs, inputs, score, ", ".join(f"{name} double" for name in names)
    )
