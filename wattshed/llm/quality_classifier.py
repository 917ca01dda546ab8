"""Quality classifier: a support vector machine on naive Bayes features (NBSVM).

Following Wang and Manning (2012), each n-gram indicator is scaled by the log ratio of its counts in
the two classes. A hinge-loss model is then fitted by dual coordinate descent (Hsieh et al., 2008).
Training uses a bounded sample; scoring is a single pass over all texts, with no shuffle.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from wattshed.llm import text
from wattshed.llm.training import (
    SampleLimits,
    fit_calibration,
    sample_labelled_texts,
    sigmoid,
)

# N-grams are hashed into a fixed-size table, so the model is 8 MB regardless of corpus size.
FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log odds of good quality are `intercept` plus a text's n-gram `weights`."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        features, bounds = extract_ngram_features(texts)
        return sigmoid(
            text.segment_sums(self.weights[features], bounds) + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    cost: float = 0.01,
    smoothing: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`; 1 is good).

    Labelled texts are sampled up to `sample_limits` and are never truncated. `cost` weights the
    hinge loss against the L2 penalty, and `smoothing` is added to every class count. Margins are
    converted to probabilities by a calibration curve fitted on out-of-fold predictions.

    Null labels are ignored. If only one class is present, all texts score close to that class; with
    no labels, they all score 0.5.
    """
    texts, sampled_labels = sample_labelled_texts(docs, labels, sample_limits, seed)
    is_good = sampled_labels.to_numpy(zero_copy_only=False) == 1
    rows = []
    for batch_slice in text.slices(texts):
        features, bounds = extract_ngram_features(texts[batch_slice])
        rows += np.split(features.astype(np.int32), bounds[1:])[:-1]

    def fit_svm(train_indices: np.ndarray) -> tuple[np.ndarray, float]:
        train_rows = [rows[i] for i in train_indices]
        ratios = log_count_ratios(train_rows, is_good[train_indices], smoothing)
        return dual_coordinate_descent(
            train_rows, ratios, is_good[train_indices], cost, seed=seed
        )

    indices = np.arange(len(rows))
    margins = np.zeros(len(rows))
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = indices % CALIBRATION_FOLDS == fold
        weights, bias = fit_svm(indices[~is_held_out])
        margins[is_held_out] = [
            weights[rows[i]].sum() + bias for i in indices[is_held_out]
        ]
    slope, intercept = fit_calibration(margins, is_good)
    weights, bias = fit_svm(indices)
    return QualityModel(slope * weights, slope * bias + intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add the quality `score` of each row's full `text`, and `predicted` (1 if >= `threshold`).

    A null or empty text has no n-grams and is scored by the intercept alone. Duplicate rows are
    preserved, other columns pass through, and existing `score` and `predicted` columns are
    overwritten. Empty input gives empty output. Each text is scored in a single task, so time and
    memory grow with its length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = text.text_udf(
        lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    scored_df = docs.withColumn("score", score_udf(make_valid_utf8("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices in one flat array, and the per-text offsets.

    Features are the 1- and 2-grams of lowercased words and symbols, and the 1- to 3-grams of their
    word shapes. A shape also encodes whether the token repeats either of the previous two, so
    all-caps text, menus and repeated words are recognised even in out-of-vocabulary words.
    """
    tokens = text.split_words(texts, keep_symbols=True)
    word_hashes = text.hash_strings(pc.utf8_lower(tokens.strings))[tokens.index]
    shapes = text.word_shapes(tokens.strings)[tokens.index]
    for lag in (1, 2):
        shapes = 2 * shapes + (
            (word_hashes == np.roll(word_hashes, lag)) & (tokens.position >= lag)
        )

    keys, row_bits = [], tokens.owner << FEATURE_BITS
    for unigrams, max_order in ((word_hashes, 2), (text.combine_hashes(shapes), 3)):
        ngrams = unigrams
        for context_length in range(max_order):
            if context_length:
                ngrams = text.combine_hashes(np.roll(ngrams, 1), unigrams)
            features = (ngrams >> (64 - FEATURE_BITS)).view(np.int64)
            keys.append((row_bits | features)[tokens.position >= context_length])
    distinct_keys = text.sorted_distinct(np.concatenate(keys))
    bounds = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return distinct_keys & (N_FEATURES - 1), bounds


def log_count_ratios(
    rows: list[np.ndarray], is_good: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in good to bad texts."""
    counts = np.full((2, N_FEATURES), float(smoothing))
    for features, label in zip(rows, is_good):
        counts[int(label)][features] += 1
    log_prob_bad, log_prob_good = np.log(counts / counts.sum(axis=1, keepdims=True))
    return log_prob_good - log_prob_bad


def dual_coordinate_descent(
    rows: list[np.ndarray],
    scales: np.ndarray,
    is_positive: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 2000,
    seed: int = 0,
) -> tuple[np.ndarray, float]:
    """Minimise `|w|^2 / 2 + cost * hinge loss` over rows of indicators multiplied by `scales`.

    Returns the weights of the unscaled indicators (`w * scales`) and the bias. Uses the shrinking
    heuristic: rows whose dual variable stays at a bound are skipped until the active set converges,
    and are then rechecked. Warns if the projected gradient still exceeds `tolerance` after
    `max_epochs`.
    """
    squared_scales = scales**2
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    hessian_diag = [squared_scales[features].sum() + 1.0 for features in rows]
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(seed)
    active_set = range(len(rows))
    for _ in range(max_epochs):
        max_violation, updated_indices = 0.0, []
        for i in rng.permutation(active_set).tolist():
            features = rows[i]
            gradient = signs[i] * (weights.take(features).sum() + bias) - 1.0
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if new_dual != duals[i]:
                step, duals[i] = signs[i] * (new_dual - duals[i]), new_dual
                weights[features] += step * squared_scales.take(features)
                bias += step
                max_violation = max(max_violation, abs(gradient))
                updated_indices.append(i)
        if max_violation <= tolerance and len(active_set) == len(rows):
            return weights, bias
        active_set = updated_indices if max_violation > tolerance else range(len(rows))
    warnings.warn(
        f"the hinge-loss fit did not settle in {max_epochs} epochs", stacklevel=2
    )
    return weights, bias
