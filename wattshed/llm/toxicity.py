"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

Training uses a bounded sample; scoring is a single pass over all texts with no shuffle. There is no
built-in word list: toxicity is learned entirely from the labels.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from wattshed.errors import ModelWarning
from wattshed.llm import text
from wattshed.llm.crf import (
    FEATURE_BITS,
    N_FEATURES,
    ChainModel,
    ChainBatch,
    fit_chain_model,
)
from wattshed.llm.training import (
    SampleLimits,
    fit_calibration,
    sample_labelled_texts,
    sigmoid,
)

TRAINING_BATCH_BYTES = 64 << 10
# Pseudocount of clean texts added when ranking cues, so that well-supported cues rank first.
CUE_DOUBT = 10

_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger, plus the calibration that maps a text's maximum log odds to its score."""

    tagger: ChainModel
    slope: float
    intercept: float

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the `score` and toxic `spans` of each text."""
        words = text.split_words(texts)
        batch = ChainBatch.of(words)
        odds, _ = self.tagger.marginals(batch)
        scores = np.zeros(len(texts))
        scores[words.counts > 0] = sigmoid(
            self.slope * _max_log_odds_per_text(odds, batch) + self.intercept
        )

        is_toxic = odds >= 1
        toxic_words = np.flatnonzero(is_toxic)
        span_starts = np.flatnonzero(
            ~(is_toxic[toxic_words - 1] & batch.is_joined[toxic_words])
        )
        starts, ends = _character_ranges(texts, words, toxic_words)
        max_odds = np.maximum.reduceat(odds[toxic_words], span_starts)
        spans = pa.StructArray.from_arrays(
            [
                starts[span_starts],
                np.maximum.reduceat(ends, span_starts),
                max_odds / (1 + max_odds),
            ],
            ["start", "end", "probability"],
        )
        by_text = pa.ListArray.from_arrays(
            np.searchsorted(toxic_words[span_starts], words.bounds), spans
        )
        return pa.StructArray.from_arrays([scores, by_text], ["score", "spans"])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`).

    A label is either an array of toxic spans (`start`, `end`, in code points) or a document-level
    1 or 0, in which case `find_cues` infers which words are toxic. Labelled texts are sampled up to
    `limits` and are never truncated.

    Null labels are ignored. A null span, or one with a null bound, makes its text toxic but tags no
    word. With only one class, scores are close to that class; with no labels, texts score 0.5.
    Warns if no word is tagged, since the model has then learned nothing.
    """
    texts, targets = sample_labelled_texts(docs, labels, limits, seed)
    chunks = list(text.slices(texts, TRAINING_BATCH_BYTES))
    batches = [ChainBatch.of(text.split_words(texts[chunk])) for chunk in chunks]
    is_toxic = np.array([bool(target) for target in targets.to_pylist()], bool)
    if pa.types.is_list(targets.type):
        tags = [_spans_to_tags(texts[chunk], targets[chunk]) for chunk in chunks]
    else:
        is_cue = find_cues(batches, is_toxic)
        tags = [
            is_cue[batch.own].any(axis=1)[batch.index]
            & np.repeat(is_toxic[chunk], np.diff(batch.bounds))
            for chunk, batch in zip(chunks, batches)
        ]
    if not any(batch_tags.any() for batch_tags in tags):
        message = f"no toxic word was found in {len(texts)} labelled texts; label more of them"
        warnings.warn(message, ModelWarning, stacklevel=2)
    tagger = fit_chain_model(list(zip(batches, tags)), seed=seed)
    max_log_odds = np.concatenate(
        [_max_log_odds_per_text(tagger.marginals(batch)[0], batch) for batch in batches]
    )
    has_words = np.concatenate([np.diff(batch.bounds) > 0 for batch in batches])
    return ToxicityModel(tagger, *fit_calibration(max_log_odds, is_toxic[has_words]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, `predicted` (1 if `score >= threshold`) and toxic `spans` for each full `text`.

    The score is based on the word most likely to be toxic, so text length neither dilutes nor
    inflates it. A span is a run of words that each have a toxicity probability of at least 0.5. It
    has zero-based `start` and exclusive `end` offsets in code points, and its maximum `probability`.

    Null texts and texts without words score 0. Duplicate rows are kept and other columns pass
    through, except that existing columns with the three output names are overwritten. Empty input
    gives empty output. Each text is tagged by a single task, whose time and memory use grow with
    the text's length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = text.text_udf(
        lambda texts: broadcast_model.value.judge(texts), _PREDICTION_SCHEMA
    )
    prediction = col("score")
    return docs.withColumn("score", predict_udf(make_valid_utf8("text"))).withColumns(
        {
            "score": prediction["score"],
            "predicted": (prediction["score"] >= threshold).cast("int"),
            "spans": prediction["spans"],
        }
    )


def find_cues(batches: Sequence[ChainBatch], is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the cues: features (words and their prefixes) that indicate toxic texts.

    A candidate occurs mostly in toxic texts, and significantly so after correcting for multiple
    comparisons among features at least as frequent. Near-duplicate toxic texts do not count as
    extra evidence. Candidates are selected greedily in descending order of precision, skipping any
    that would flag more new clean texts than toxic ones. This rejects words that merely co-occur
    with insults.

    The search is repeated on the texts that no cue has flagged. Toxic texts are rarer among those,
    so insults in a language with few labels become significant once the common ones are covered.
    Each iteration halves the false positive budget so that spurious cues cannot accumulate.
    """
    batch_ends = np.cumsum([len(batch.bounds) - 1 for batch in batches])
    ids_by_batch = np.split(np.arange(len(is_toxic)), batch_ends[:-1])
    seen_trigrams = set()
    is_original = ~np.concatenate(
        [
            _is_near_duplicate(batch, is_toxic[ids], seen_trigrams)
            for batch, ids in zip(batches, ids_by_batch)
        ]
    )

    def iter_occurrences(
        text_mask: np.ndarray, feature_mask: np.ndarray
    ) -> Iterator[tuple]:
        for batch, ids in zip(batches, ids_by_batch):
            text_indices, features = _text_feature_pairs(
                batch, text_mask[ids], feature_mask
            )
            yield ids[text_indices], features

    def count_by_class(text_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(2 * N_FEATURES, np.int32)
        for text_ids, features in iter_occurrences(
            text_mask & is_original, np.ones(N_FEATURES, bool)
        ):
            np.add.at(counts, is_toxic[text_ids] * N_FEATURES + features, np.int32(1))
        return counts.reshape(2, N_FEATURES)

    is_cue = np.zeros(N_FEATURES, bool)
    is_remaining = np.ones(len(is_toxic), bool)
    counts, error_budget = count_by_class(is_remaining), 1.0
    while (is_remaining & is_toxic).any():
        texts_by_feature: dict[int, list[int]] = {}
        for text_ids, features in iter_occurrences(
            is_remaining, _is_significant(*counts, error_budget)
        ):
            for text_id, feature in zip(text_ids.tolist(), features.tolist()):
                texts_by_feature.setdefault(feature, []).append(text_id)
        cues, is_flagged = _select_cues_greedily(texts_by_feature, counts[1], is_toxic)
        if not cues:
            break
        is_cue[cues] = True
        is_remaining &= ~is_flagged
        counts -= count_by_class(is_flagged)
        error_budget /= 2
    return is_cue


def _select_cues_greedily(
    texts_by_feature: dict[int, list[int]],
    toxic_counts: np.ndarray,
    is_toxic: np.ndarray,
) -> tuple[list[int], np.ndarray]:
    """Return the candidates selected as cues and a mask of the texts they flag."""

    def smoothed_precision(feature: int) -> float:
        return toxic_counts[feature] / (len(texts_by_feature[feature]) + CUE_DOUBT)

    cues = []
    is_flagged = np.zeros(len(is_toxic), bool)
    for feature in sorted(texts_by_feature, key=smoothed_precision, reverse=True):
        text_ids = np.array(texts_by_feature[feature])
        unflagged_ids = text_ids[~is_flagged[text_ids]]
        if 2 * is_toxic[unflagged_ids].sum() >= len(unflagged_ids):
            cues.append(feature)
            is_flagged[unflagged_ids] = True
    return cues, is_flagged


def _is_near_duplicate(
    batch: ChainBatch, is_toxic: np.ndarray, seen: set[int]
) -> np.ndarray:
    """Flag toxic texts whose word trigrams are mostly already `seen`; updates `seen` in place."""
    words = batch.own[batch.index, 0]
    trigrams = text.combine_hashes(np.roll(words, 2), np.roll(words, 1), words)
    is_duplicate = np.zeros(len(is_toxic), bool)
    for i in np.flatnonzero(is_toxic):
        text_trigrams = set(
            trigrams[batch.bounds[i] + 2 : batch.bounds[i + 1]].tolist()
        )
        is_duplicate[i] = 2 * len(text_trigrams & seen) > len(text_trigrams)
        seen |= text_trigrams
    return is_duplicate


def _text_feature_pairs(
    batch: ChainBatch, text_mask: np.ndarray, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's distinct (text index, word feature) pairs, filtered by both masks."""
    text_indices = np.repeat(np.arange(len(batch.bounds) - 1), np.diff(batch.bounds))
    words = np.flatnonzero(text_mask[text_indices])
    pairs = (text_indices[words] << FEATURE_BITS)[:, None] | batch.own[
        batch.index[words]
    ]
    is_selected = feature_mask[batch.own][batch.index[words]]
    return np.divmod(text.sorted_distinct(pairs[is_selected]), N_FEATURES)


def _is_significant(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, error_budget: float
) -> np.ndarray:
    """Flag features significantly overrepresented in toxic texts, using a Chernoff bound.

    About `error_budget` false positives are allowed among features that are at least as frequent.
    """
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    candidates = np.flatnonzero(toxic_counts > clean_counts)
    clean = clean_counts[candidates]
    toxic = toxic_counts[candidates]
    total = clean + toxic
    log_likelihood_ratio = toxic * np.log(toxic / (total * base_rate))
    log_likelihood_ratio += clean * np.log(
        np.maximum(clean, 1) / (total * (1 - base_rate))
    )
    n_as_frequent = np.bincount(clean_counts + toxic_counts)[::-1].cumsum()[::-1]
    is_significant = np.zeros(N_FEATURES, bool)
    threshold = np.log(n_as_frequent[toxic] / error_budget)
    is_significant[candidates] = (toxic > total * base_rate) & (
        log_likelihood_ratio > threshold
    )
    return is_significant


def _spans_to_tags(texts: pa.Array, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap a span in their text."""
    words = text.split_words(texts)
    starts, ends = _character_ranges(texts, words, np.arange(len(words.index)))
    tags = np.zeros(len(words.index), bool)
    for start, stop, text_spans in zip(
        words.bounds, words.bounds[1:], spans.to_pylist()
    ):
        word_slice = slice(start, stop)
        for span in (
            span
            for span in text_spans
            if span and None not in (span["start"], span["end"])
        ):
            tags[word_slice] |= (starts[word_slice] < span["end"]) & (
                ends[word_slice] > span["start"]
            )
    return tags


def _max_log_odds_per_text(odds: np.ndarray, batch: ChainBatch) -> np.ndarray:
    """Return the maximum log odds of each text that has at least one word."""
    return np.log(
        np.maximum.reduceat(odds, batch.bounds[:-1][np.diff(batch.bounds) > 0])
    )


def _character_ranges(
    texts: pa.Array, words: text.Tokens, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code point offsets of the selected words within their texts."""
    data, bounds = text.to_byte_buffer(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    sizes = np.diff(text.to_byte_buffer(words.distinct)[1])[words.index[indices]]
    byte_offsets = (
        bounds[words.owner[indices]],
        words.starts[indices],
        words.starts[indices] + sizes,
    )
    text_start, start, end = (
        pos - np.searchsorted(continuation_bytes, pos) for pos in byte_offsets
    )
    return start - text_start, end - text_start
