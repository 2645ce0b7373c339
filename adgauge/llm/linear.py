"""Logistic regression on sparse text features, fitted on a sample of bounded size."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from adgauge.llm.documents import Columns
from adgauge.llm.text import to_list_array, to_ragged_array, row_sums

FEATURES_SCHEMA = "columns array<int>, values array<float>"
BATCH_ROWS = 256
MAX_STEPS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format: column indices, non-zero values and row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) index pairs."""
        packed_keys, counts = np.unique(
            rows.astype(np.int64) << 32 | columns.astype(np.int64), return_counts=True
        )
        return cls(
            packed_keys.astype(np.int32),
            counts,
            np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32),
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "SparseRows":
        """Build a matrix from a record batch containing the ``FEATURES_SCHEMA`` columns."""
        (columns, offsets), (values, _) = to_ragged_array(
            batch["columns"]
        ), to_ragged_array(batch["values"])
        return cls(columns, values, offsets)

    def to_arrow(self) -> Columns:
        """Convert the matrix to Arrow columns matching ``FEATURES_SCHEMA``."""
        values = self.values.astype(np.float32)
        return {
            "columns": to_list_array(self.columns, self.offsets),
            "values": to_list_array(values, self.offsets),
        }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_margins(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return each row's weighted sum of features. The last weight is the intercept."""
    return (
        row_sums(weights[features.columns] * features.values, features.offsets)
        + weights[-1]
    )


def bounded_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``doc_id`` and ``text``, without shuffling any text."""
    sample_hash = xxhash64("doc_id", "text")
    # Pre-filter to twice the expected fraction so that each partition does not return max_rows candidates.
    fraction = min(1.0, 2 * max_rows / max(docs.count(), 1))
    candidates_df = docs.filter(sample_hash <= (2 * fraction - 1) * 2.0**63)
    lowest_hashes = (
        candidates_df.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .take(max_rows + 1)
    )
    return (
        docs.filter(sample_hash < lowest_hashes[-1].draw)
        if len(lowest_hashes) > max_rows
        else candidates_df
    )


def fit_logistic(
    examples: pa.Table, width: int, l2_penalty: float, default: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression and return the weights.

    ``examples`` must have the ``FEATURES_SCHEMA`` columns and a ``target`` between 0 and 1. An extra
    example with no features and the target ``default`` is added, and determines the fit on empty input.
    Each step processes all examples in batches to avoid allocating an array as large as the feature matrix.
    """
    batches = [
        SparseRows.from_arrow(batch) for batch in examples.to_batches(BATCH_ROWS)
    ]
    batch_ends = np.cumsum(
        [len(features.offsets) - 1 for features in batches], dtype=int
    )
    targets = np.append(examples["target"].to_numpy(), default)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.concatenate(
            [
                *(compute_margins(features, weights) for features in batches),
                weights[-1:],
            ]
        )
        errors = sigmoid(logits) - targets
        gradient = np.append(np.zeros(width), errors.sum())
        for features, batch_errors in zip(batches, np.split(errors, batch_ends)):
            np.add.at(
                gradient,
                features.columns,
                np.repeat(batch_errors, np.diff(features.offsets)) * features.values,
            )
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )
        return loss, gradient + l2_penalty * weights

    return _minimise_lbfgs(objective, np.zeros(width + 1))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective`` using L-BFGS with backtracking line search."""
    loss, gradient = objective(weights)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
