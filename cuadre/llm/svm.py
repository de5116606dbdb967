"""Utilities shared by both classifiers: bounded training samples, a hinge-loss solver and probability calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from cuadre.llm.arrays import sigmoid
from cuadre.llm.corpus import store, sanitized_text

# A training example as (feature indices, feature values).
Example = tuple[np.ndarray | slice, np.ndarray]


@dataclass(frozen=True)
class TrainingSample:
    """Materialised ``(doc_id, label, text)`` rows and their class counts."""

    rows: DataFrame
    positives: int
    negatives: int

    @property
    def prior(self) -> float:
        return self.positives / max(self.positives + self.negatives, 1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample whole documents with their ``labels`` ``(doc_id, label)`` in hash order until either limit is reached.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the highest label and the shortest
    text. Rows with the same text and label are deduplicated, and texts over a tenth of ``max_bytes`` are skipped.
    """
    valid_labels = labels.filter(col("label").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    doc_labels = store(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    hash_filter = sort_keys[0] / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(
        doc_labels.size, 1
    )
    sampled_labels = store(
        doc_labels.rows.filter(hash_filter).orderBy(*sort_keys).limit(max_rows)
    ).rows

    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.withColumn("size", octet_length("text")).filter(
        col("size") <= max_bytes // 10
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    shortest = texts.groupBy("doc_id", "label").agg(
        F.min(struct("size", "text")).alias("shortest")
    )
    distinct = shortest.groupBy("shortest", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = store(
        distinct.select("doc_id", "label", "shortest.*").repartition(num_partitions)
    ).rows

    ranked = (
        sample.select("doc_id", "label", "size", sort_keys[0].alias("rank"))
        .toArrow()
        .sort_by("rank")
    )
    selected = ranked[
        : int(np.searchsorted(np.cumsum(ranked["size"].to_numpy()), max_bytes, "right"))
    ]
    if len(selected) < len(ranked):
        sample = sample.filter(sort_keys[0] < ranked["rank"][len(selected)].as_py())
    positives = int(selected["label"].to_numpy().sum())
    return TrainingSample(sample.drop("size"), positives, len(selected) - positives)


def fit_linear_svm(
    examples: Sequence[Example],
    labels: np.ndarray,
    width: int,
    cost: float,
    tolerance: float = 0.05,
    epochs: int = 60,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights and bias.

    Each step solves the dual problem exactly for one example. Examples well beyond the margin are dropped from the
    active set (shrinking) and rechecked before convergence is declared.
    """
    signs = np.where(labels > 0, 1.0, -1.0).tolist()
    duals = [0.0] * len(labels)
    weights, bias = np.zeros(width), 0.0
    rng = np.random.default_rng(0)
    active = range(len(labels))
    for epoch in range(1, epochs + 1):
        is_full_pass = len(active) == len(labels)
        max_violation = 0.0
        next_active = []
        for row in rng.permutation(active).tolist():
            feature_idx, values = examples[row]
            gradient = signs[row] * (float(weights[feature_idx] @ values) + bias) - 1
            if duals[row] > 0 or gradient < 0.25:
                next_active.append(row)
            if (gradient < 0 and duals[row] < cost) or (
                gradient > 0 and duals[row] > 0
            ):
                dual = min(
                    max(duals[row] - gradient / (float(values @ values) + 1), 0.0), cost
                )
                step, duals[row], max_violation = (
                    (dual - duals[row]) * signs[row],
                    dual,
                    max(max_violation, abs(gradient)),
                )
                weights[feature_idx] += step * values
                bias += step
        if is_full_pass and max_violation < tolerance:
            break
        active = (
            range(len(labels))
            if max_violation < tolerance or epoch % 10 == 0
            else next_active
        )
    return weights, bias


@dataclass(frozen=True)
class Calibration:
    """A logistic regression model that maps a few features, one per column, to a probability."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
    ) -> "Calibration":
        """Maximise the likelihood with damped Newton steps. ``ridge`` keeps the weights finite on separable data."""
        design = np.column_stack([features, np.ones(len(labels))])
        weights = np.zeros(design.shape[1])
        penalty = np.diag([ridge] * features.shape[1] + [1e-6])
        for _ in range(100):
            predicted = sigmoid(design @ weights)
            hessian = (design.T * (predicted * (1 - predicted))) @ design + penalty
            step = np.linalg.solve(
                hessian, design.T @ (labels - predicted) - penalty @ weights
            )
            weights += step / max(1.0, np.abs(step).max())
        return cls(weights)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights[:-1]).sum(axis=1) + self.weights[-1])
