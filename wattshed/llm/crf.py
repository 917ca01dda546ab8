"""A binary linear-chain conditional random field (CRF) over hashed token features.

The score of a label sequence is the sum of the log odds of its positive tokens, plus `coupling` for
each adjacent positive pair. With two labels, this scalar is as expressive as a transition matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from wattshed.llm import text

# Features are hashed into a fixed-size table, so the model is 16 MB for any corpus.
FEATURE_BITS = 22
N_FEATURES = 1 << FEATURE_BITS
# Prefix features let a word share weights with its inflections and compounds.
PREFIX_LENGTHS = range(3, 9)

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class ChainBatch:
    """The concatenated token sequences of a batch of texts, with features per distinct token.

    `own` holds one row of features per distinct token. `before` and `after` are the context
    features that a token contributes to the next and the previous token, respectively.
    """

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: text.Tokens) -> ChainBatch:
        """Build a batch by extracting case-insensitive features from the tokens."""
        lowercased = pc.utf8_lower(tokens.strings)
        token_hashes = text.hash_strings(lowercased)
        data, _ = text.to_byte_buffer(lowercased)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(lowercased).to_numpy()
        offsets = text.sizes_to_bounds(lengths)[:-1]
        prefixes = [np.zeros_like(token_hashes)]
        for position in range(max(PREFIX_LENGTHS)):
            code_point = code_points.take(offsets + position, mode="clip") * (
                lengths > position
            )
            prefixes.append(text.combine_hashes(prefixes[-1] + code_point))
        own = np.column_stack(
            [token_hashes, *(prefixes[length] for length in PREFIX_LENGTHS)]
        )
        hashes = (
            own,
            text.combine_hashes(token_hashes + 1),
            text.combine_hashes(token_hashes + 2),
        )
        features = (
            (values >> (64 - FEATURE_BITS)).astype(np.int32) for values in hashes
        )
        return cls(*features, tokens.index.astype(np.int32), tokens.bounds)

    @property
    def is_joined(self) -> np.ndarray:
        """Mask over all token boundaries, including both ends, that is true within a text."""
        is_joined = np.ones(len(self.index) + 1, bool)
        is_joined[self.bounds] = False
        return is_joined


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights, bias (baseline log odds) and coupling (transition weight)."""

    weights: np.ndarray
    bias: float
    coupling: float

    def log_odds(self, batch: ChainBatch) -> np.ndarray:
        """Return each token's unary log odds, computed from its own and its context features."""
        same_text = batch.is_joined[1:-1]
        log_odds = (
            self.weights.take(batch.own).sum(axis=1, dtype=float).take(batch.index)
            + self.bias
        )
        log_odds[1:] += self.weights[batch.before].take(batch.index[:-1]) * same_text
        log_odds[:-1] += self.weights[batch.after].take(batch.index[1:]) * same_text
        return log_odds

    def marginals(self, batch: ChainBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run `forward_backward` on a batch with this model's parameters."""
        return forward_backward(self.log_odds(batch), self.coupling, batch.is_joined)


def forward_backward(
    log_odds: np.ndarray, coupling: float, is_joined: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal odds, and the probability that it and the next are both positive.

    With two labels, each message is a scalar (the odds given the tokens on one side), so messages
    cannot underflow on long texts.
    """
    unary = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pairwise = np.where(is_joined, np.exp(coupling), 1.0)
    ones = np.ones(len(unary))
    forward = _solve_recurrence(unary * pairwise[:-1], unary, ones)
    backward = _solve_recurrence((unary * pairwise[1:])[::-1], unary[::-1], ones)[::-1]
    joint = pairwise[1:-1] * forward[:-1] * backward[1:]
    pair_probs = is_joined[1:-1] * joint / (1 + forward[:-1] + backward[1:] + joint)
    return forward * backward / unary, pair_probs


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve `x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)` for all t, starting from 0.

    Two steps compose into one of the same form, so a vectorised prefix scan can halve the sequence
    recursively instead of looping over the tokens.
    """
    if len(b) <= 1:
        return b
    a1, b1, c1 = a[:-1:2], b[:-1:2], c[:-1:2]
    a2, b2, c2 = a[1::2], b[1::2], c[1::2]
    scale = 1 / (c2 * b1 + 1)
    x = np.zeros(len(b) + 1)
    x[2::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[1::2] = (a[::2] * x[:-1:2] + b[::2]) / (c[::2] * x[:-1:2] + 1)
    return x[1:]


def fit_chain_model(
    batches: Sequence[tuple[ChainBatch, np.ndarray]],
    min_steps: int = 300,
    min_epochs: int = 2,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> ChainModel:
    """Fit a CRF to boolean labels by maximum likelihood, using AdaGrad with one batch per step."""
    n_positive = sum(int(labels.sum()) for _, labels in batches)
    n_tokens = sum(len(labels) for _, labels in batches)
    # The last two parameters are the bias and the coupling.
    parameters, gradient = np.zeros((2, N_FEATURES + 2), np.float32)
    parameters[-2] = np.log((n_positive + 1) / (n_tokens - n_positive + 2))
    sum_squares = np.ones_like(parameters)

    def build_model() -> ChainModel:
        return ChainModel(parameters[:-2], float(parameters[-2]), float(parameters[-1]))

    rng = np.random.default_rng(seed)
    for _ in range(max(min_epochs, min_steps // len(batches))):
        for batch_index in rng.permutation(len(batches)):
            indices, partials = likelihood_gradient(
                build_model(), *batches[batch_index]
            )
            np.add.at(gradient, indices, partials.astype(np.float32))
            batch_grad = gradient[indices]
            sum_squares[indices] += batch_grad**2
            parameters[indices] += (
                learning_rate * batch_grad / np.sqrt(sum_squares[indices])
            )
            gradient[indices] = 0
    return build_model()


def likelihood_gradient(
    model: ChainModel, batch: ChainBatch, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse log-likelihood gradient as (parameter indices, partial derivatives).

    Each derivative is an observed count minus an expected count. Indices may repeat, and the bias
    and the coupling are indexed after the features.
    """
    odds, pair_probs = model.marginals(batch)
    residuals = labels - odds / (1 + odds)
    same_text = batch.is_joined[1:-1]

    def sum_by_token(index: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(index, values, minlength=len(batch.own))

    indices = (
        batch.own.ravel(),
        batch.before,
        batch.after,
        [N_FEATURES, N_FEATURES + 1],
    )
    partials = (
        np.repeat(sum_by_token(batch.index, residuals), batch.own.shape[1]),
        sum_by_token(batch.index[:-1], residuals[1:] * same_text),
        sum_by_token(batch.index[1:], residuals[:-1] * same_text),
        [
            residuals.sum(),
            np.sum(labels[:-1] & labels[1:] & same_text) - pair_probs.sum(),
        ],
    )
    return np.concatenate(indices), np.concatenate(partials)
