"""Shared classifier training utilities: bounded sampling of labelled documents and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tradebook.llm.batches import sanitised_text

_NEWTON_STEPS = 50


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of at most ``max_rows`` documents.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label_col``; other values, including null, are ignored.
    Texts are deduplicated so that copies do not inflate the evidence, and get label 1 if any copy has it.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    sampled_labels = (
        valid_labels.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id", "label")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", sanitised_text())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, smoothed to be finite for a single class and 0 for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def compute_newton_terms(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and Hessian of the logistic loss for each row."""
    probabilities = sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on a few features and return its weights and intercept."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * features.shape[1] + [ridge / 100])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals, hessians = compute_newton_terms(labels, design_matrix @ weights)
        step = np.linalg.solve(
            design_matrix.T * hessians @ design_matrix + penalty,
            design_matrix.T @ residuals - penalty @ weights,
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights[:-1], float(weights[-1])
