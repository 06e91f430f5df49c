"""Label joins, bounded stratified sampling and logistic regression training."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, create_map, lit

from restframe.llm.frames import null_safe_left_join, broadcast_if_small
from restframe.llm.ragged import run_start_mask, position_in_run

MAX_LABELS = 1000


def with_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Add a 0/1 `label` from `labels[label_col]`, taking the maximum per document, or null if it has none."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    return null_safe_left_join(
        docs, broadcast_if_small(doc_labels), doc_id=col("doc_id")
    )


class LabelCount(NamedTuple):
    rows: int
    distinct: int


def count_labels(df: DataFrame) -> dict[str | int, LabelCount]:
    """Return the row count and approximate distinct `draw` count for each `label`, sorted by label."""
    counts_df = (
        df.groupBy("label")
        .agg(F.count("*"), approx_count_distinct("draw"))
        .orderBy("label")
    )
    counts = {
        label: LabelCount(*stats) for label, *stats in counts_df.take(MAX_LABELS + 1)
    }
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    return counts


def sample_per_label(
    df: DataFrame,
    counts: Mapping,
    limit: int,
    featurize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> pa.Table:
    """Sample at most `limit` rows per `label`, selected and ordered by the 64-bit hash column `draw`.

    Using `counts` from `count_labels`, each label is filtered to slightly over `limit` rows before the shuffle.
    `featurize` reduces those rows to features of bounded size. Rows are deduplicated on (`label`, `draw`), so
    using a text hash as `draw` prevents heavily duplicated texts from dominating the sample.
    """
    fractions = {
        label: 1.25 * (limit + 10) / max(count.distinct, 1)
        for label, count in counts.items()
    }
    fraction_map = create_map(
        *(lit(value) for entry in fractions.items() for value in entry)
    )
    candidates = featurize(
        df.where(col("draw") / 2.0**64 + 0.5 <= fraction_map[col("label")])
    )
    agg_exprs = (
        F.min(name).alias(name) for name in candidates.drop("label", "draw").columns
    )
    sample = candidates.groupBy("label", "draw").agg(*agg_exprs).toArrow()
    sorted_sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    return sorted_sample.filter(
        position_in_run(run_start_mask(sorted_sample["label"].to_numpy())) < limit
    )


def population_weights(
    labels: np.ndarray, counts: Mapping[int, LabelCount]
) -> np.ndarray:
    """Return sample weights with mean 1 that restore the proportions of labels 0 and 1 given by `counts`."""
    weights = (
        np.array([counts[label].rows for label in labels.tolist()])
        / np.bincount(labels)[labels]
    )
    return weights / weights.mean()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def predict_margins(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return log odds using coefficients from `fit_logistic`. A row's result does not depend on its batch."""
    return (features * coefficients[:-1]).sum(axis=1) + coefficients[-1]


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit logistic regression on a dense matrix with damped Newton steps. The last coefficient is the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty @ coefficients**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (probabilities - targets)) + penalty * coefficients
        )
        scaled = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
        if gradient @ step < 1e-4:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def fit_sparse_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    weights: np.ndarray,
    l1_penalty: float,
    l2_penalty: float,
    steps: int = 150,
) -> np.ndarray:
    """Fit elastic-net logistic regression. The last coefficient is the intercept.

    Uses proximal updates with Adam-style per-coefficient step sizes, since rare and common features
    differ in curvature by orders of magnitude.
    """
    rows, columns, values, n_features = features
    coefficients, first_moment, second_moment = np.zeros((3, n_features + 1))
    coefficients[-1] = np.log((weights @ targets + 1) / (weights @ (1 - targets) + 1))
    penalty_mask = np.append(np.ones(n_features), 0)
    for step in range(1, steps + 1):
        margins = (
            np.bincount(rows, coefficients[columns] * values, len(targets))
            + coefficients[-1]
        )
        errors = weights * (sigmoid(margins) - targets)
        gradient = np.append(
            np.bincount(columns, errors[rows] * values, n_features), errors.sum()
        )
        gradient += l2_penalty * penalty_mask * coefficients
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        bias_correction = 1 - 0.9**step
        step_size = (
            0.05
            * (1 - step / (steps + 1))
            / (np.sqrt(second_moment / bias_correction) + l1_penalty + 1e-9)
        )
        updated = coefficients - step_size * first_moment / bias_correction
        coefficients = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty * penalty_mask, 0
        )
    return coefficients
