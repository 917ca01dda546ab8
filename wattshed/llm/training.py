"""Shared classifier utilities: bounded training samples and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total size of a classifier's training sample.

    Texts larger than `max_text_bytes` are excluded so that they cannot dominate the sample. They
    are still scored.
    """

    max_rows: int = 5_000
    max_bytes: int = 16 << 20
    max_text_bytes: int = 1 << 20


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int = 0
) -> tuple[pa.Array, pa.Array]:
    """Sample full texts from `docs` (`doc_id`, `text`) with their `labels` (`doc_id`, `label`).

    Sampling is by content hash, so it is independent of ids and partitioning, and identical texts
    with the same label are deduplicated. Null labels and ids are skipped; null texts become empty.
    """
    text = coalesce(make_valid_utf8("text"), lit(""))
    hashed = docs.select(
        "doc_id", text.alias("text"), xxhash64(lit(seed), text).alias("draw")
    )
    sort_keys = ("draw", "label")
    sampled_keys = (
        hashed.select("doc_id", "draw", octet_length("text").alias("size"))
        .filter(col("size") <= min(limits.max_text_bytes, limits.max_bytes))
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        .select(*sort_keys, "size")
        .distinct()
        .orderBy(*sort_keys)
        .limit(limits.max_rows)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("total") <= limits.max_bytes)
    )
    sample = (
        hashed.join(broadcast(sampled_keys), "draw")
        .select("total", *sort_keys, "text")
        .distinct()
    )
    table = sample.toArrow().sort_by([("total", "ascending"), ("draw", "ascending")])
    return table["text"].combine_chunks(), table["label"].combine_chunks()


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_calibration(scores: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map raw scores to probabilities through `sigmoid`.

    Uses Platt scaling. Targets are smoothed away from 0 and 1, so the fit stays finite when the
    classes are perfectly separable or one is absent. With no examples, both values are 0.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    ridge = 1e-3

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.sum(np.logaddexp(0.0, log_odds) - target * log_odds)
            + ridge * weights @ weights / 2
        )

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - target) + ridge * weights)
        while np.abs(step).max() > 1e-9 and loss(weights - step) >= loss(weights):
            step /= 2
        weights -= step
    return float(weights[0]), float(weights[1])
