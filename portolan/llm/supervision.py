"""Shared classifier utilities: bounded sampling of labelled texts, and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.corpus import store
from portolan.operators.keys import sample_by_key

_MAX_STEPS, _TOLERANCE = 100, 1e-7


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` distinct (``text``, ``label``) pairs by hashing the document id.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels and ids are ignored, and
    conflicting labels for an id resolve to the maximum. The sampled labels are broadcast to avoid
    shuffling texts outside the sample.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    valid_labels = store(
        valid_labels.groupBy("doc_id").agg(F.expr("int(max(label)) AS label"))
    )
    sampled_labels = sample_by_key(
        valid_labels, ["doc_id"], max_rows, seed, valid_labels.count()
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduped = labelled_docs.groupBy("doc_id", "label").agg(
        F.expr("min(coalesce(text, '')) AS text")
    )
    return store(deduped.select("text", "label").distinct())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit by Newton's method. The L2 penalty keeps single-class or empty input well defined."""
        design_matrix = np.column_stack([features, np.ones(len(labels))])
        ridge = np.append(np.full(features.shape[1], penalty), penalty / 100)

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + ridge @ weights**2 / 2
            )

        weights = np.zeros(len(ridge))
        for _ in range(_MAX_STEPS):
            probs = sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (probs * (1 - probs))
            ) @ design_matrix + np.diag(ridge)
            step = np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + ridge * weights
            )
            while np.abs(step).max() >= _TOLERANCE and loss(weights - step) > loss(
                weights
            ):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < _TOLERANCE:
                break
        return cls(weights[:-1], float(weights[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of features."""
        return features @ self.weights + self.intercept
