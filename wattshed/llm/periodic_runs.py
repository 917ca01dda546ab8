"""Detect and collapse periodic runs (tandem repeats) of words in a text.

A *run* is a maximal periodic span of words that covers at least two full periods. Short periods are
found by comparing the text with itself at each lag. Longer ones are searched in ranges that double
in size, one *scale* at a time. The *minimizer* of a window is its smallest phrase in a
pseudo-random order. Within a run, windows one period apart are equal, and so are their minimizers;
each such pair is a seed that is extended in both directions. Phrases are compared by exact IDs
rather than hashes, so there are no false negatives or false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.errors import SettingsError
from wattshed.llm import text

# The shortest period searched with minimizers. Must be a power of two.
INITIAL_SCALE = 16

_RESULT_SCHEMA = (
    "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, "
    "text string"
)
# An odd multiplier permutes the 31-bit phrase IDs. This one is 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_31_BITS = (1 << 31) - 1


class Runs(NamedTuple):
    """Parallel arrays of each run's start position, exclusive end position and period, in words."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Collapse the periodic runs in each row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, `n_words`, `n_dropped`, `runs` and the collapsed `text`. Words are split on
    ASCII whitespace and compared without normalisation. `runs` lists every run of at least
    `min_words` words with its smallest period, sorted by `start` (in words) and then by `period`.
    Runs may overlap and nest. A word is dropped if it lies past the first period of any run, and
    the remaining words are joined with single spaces.

    A null or empty text has no runs and yields an empty text. Rows are processed independently, so
    duplicate rows and null IDs are preserved, and empty input gives empty output. Other columns are
    ignored. No shuffle is needed. A text of n words is processed in a single task, using about 150
    bytes per word and O(n log(n)^2) time in the worst case, regardless of its periods.
    """
    if min_words < 2:
        raise SettingsError("a run has at least two words")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches):
            words = text.split_on_whitespace(batch["text"])
            starts, ends, periods = find_runs(words, min_words)
            is_dropped = text.ranges_to_mask(starts + periods, ends, len(words.index))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_dropped": words.sum_per_text(is_dropped),
                    "runs": words.spans_per_text(
                        starts, length=ends - starts, period=periods
                    ),
                    "text": words.joined(~is_dropped),
                }
            )

    return text.select_id_and_text(docs).mapInArrow(
        collapse_batches, f"{text.id_column_ddl(docs)}, {_RESULT_SCHEMA}"
    )


def find_runs(words: text.Tokens, min_words: int) -> Runs:
    """Find all runs in a batch of texts, sorted by start and period. Positions are batch-wide."""
    phrase_index = _PhraseIndex(words)
    runs = _merge_runs(
        [
            _find_runs_at_lag(phrase_index, lag, min_words)
            for lag in range(1, INITIAL_SCALE)
        ]
    )
    scale = INITIAL_SCALE
    while phrase_index.any_repeats(scale):
        positions, periods = _seeds(phrase_index, scale, runs)
        starts = positions - phrase_index.equal_before(positions, periods)
        ends = positions + periods + phrase_index.equal_from(positions, periods)
        runs = _merge_runs(
            [runs, _filter_by_min_length(Runs(starts, ends, periods), min_words)]
        )
        scale *= 2
    return _select_runs(runs, np.lexsort((runs.periods, runs.starts)))


class _PhraseIndex:
    """IDs of the phrases of 1, 2, 4, ... words at each position (Karp, Miller and Rosenberg, 1972).

    Two positions share an ID if they are in the same text and start the same phrase. The ID is one
    of those positions, so a unique phrase keeps its ID as it is extended.
    """

    def __init__(self, words: text.Tokens) -> None:
        self.names: dict[int, np.ndarray] = {}
        # The position after the last word gets a sentinel ID, which terminates every comparison.
        phrase_ids = np.arange(len(words.index) + 1, dtype=np.int32)
        positions, length = np.arange(len(words.index)), 1
        keys = words.owner << 32 | words.index
        while True:
            codes = pa.array(keys).dictionary_encode().indices.to_numpy()
            id_by_code = np.empty(len(codes), np.int32)
            id_by_code[codes] = positions
            phrase_ids = self.names[length] = phrase_ids.copy()
            phrase_ids[positions] = id_by_code[codes]
            positions = positions[np.bincount(codes)[codes] > 1]
            if len(positions) == 0:
                return
            keys = (
                phrase_ids[positions].astype(np.int64) << 32
                | phrase_ids[positions + length]
            )
            length *= 2

    def any_repeats(self, length: int) -> bool:
        """Return whether any text contains a repeated phrase of this length."""
        return 2 * length in self.names

    def equal_from(self, places: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in words, at `places` and `places + lags`."""
        cursors = places.copy()
        for length, phrase_ids in reversed(self.names.items()):
            cursors += length * (phrase_ids[cursors] == phrase_ids[cursors + lags])
        return cursors - places

    def equal_before(self, places: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length, in words, before `places` and `places + lags`."""
        cursors = places.copy()
        for length, phrase_ids in reversed(self.names.items()):
            starts = np.maximum(cursors - length, 0)
            cursors -= length * (
                (cursors >= length) & (phrase_ids[starts] == phrase_ids[starts + lags])
            )
        return places - cursors


def _find_runs_at_lag(phrase_index: _PhraseIndex, lag: int, min_words: int) -> Runs:
    word_ids = phrase_index.names[1]
    starts, ends = text.find_true_runs(word_ids[:-lag] == word_ids[lag:])
    return _filter_by_min_length(
        Runs(starts, ends + lag, np.full(len(starts), lag)), min_words
    )


def _seeds(
    phrase_index: _PhraseIndex, scale: int, known_runs: Runs
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and distance of equal minimizers `scale` to `2 * scale - 1` words apart.

    A window spans less than `scale / 2` words, so a run's first period fully contains a window that
    starts at a multiple of `scale / 2`. Only those windows are used as anchors to search for
    matches, which gives at most two seeds per word even if all minimizers are equal.
    """
    length = scale // 4
    phrase_ids = phrase_index.names[length].astype(np.int64)
    # These keys sort phrases by permuted ID, with ties broken by position.
    keys = (phrase_ids * _HASH_MULTIPLIER & _LOW_31_BITS) << 32 | np.arange(
        len(phrase_ids)
    )
    minima = _sliding_window_min(keys, length)
    minimizers = np.sort(minima[np.diff(minima, prepend=-1) != 0])
    anchors = minima[:: scale // 2]
    positions = anchors & _LOW_31_BITS
    # Skip matches within the same short-period run, which would only find that run again.
    min_lags = np.clip(
        _max_run_ends(known_runs, length, positions) - length - positions + 1,
        scale,
        2 * scale,
    )
    first_match = np.searchsorted(minimizers, anchors + min_lags)
    n_matches = np.searchsorted(minimizers, anchors + 2 * scale) - first_match
    anchor_index = np.repeat(np.arange(len(anchors)), n_matches)
    match_index = (first_match - text.sizes_to_bounds(n_matches)[:-1])[
        anchor_index
    ] + np.arange(len(anchor_index))
    return positions[anchor_index], minimizers[match_index] - anchors[anchor_index]


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of `width` values, using chunk suffix and prefix minima."""
    chunks = np.pad(values, (0, -len(values) % width), "edge").reshape(-1, width)
    prefix_min = np.minimum.accumulate(chunks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(
        suffix_min[: len(values) - width + 1], prefix_min[width - 1 : len(values)]
    )


def _max_run_ends(runs: Runs, max_period: int, places: np.ndarray) -> np.ndarray:
    """Return the maximum end of the short-period runs that start at or before each position."""
    starts, ends, _ = _select_runs(runs, runs.periods <= max_period)
    return np.maximum.accumulate(np.append(0, ends))[
        np.searchsorted(starts, places, "right")
    ]


def _filter_by_min_length(runs: Runs, min_words: int) -> Runs:
    return _select_runs(
        runs, runs.ends - runs.starts >= np.maximum(min_words, 2 * runs.periods)
    )


def _merge_runs(run_sets: list[Runs]) -> Runs:
    """Concatenate runs, sort by start and deduplicate by span, keeping the smallest period."""
    runs = Runs(*map(np.concatenate, zip(*run_sets)))
    runs = _select_runs(runs, np.lexsort(runs[::-1]))
    return _select_runs(runs, np.diff(runs.starts << 32 | runs.ends, prepend=-1) != 0)


def _select_runs(runs: Runs, indexer: np.ndarray) -> Runs:
    return Runs(*(column[indexer] for column in runs))
