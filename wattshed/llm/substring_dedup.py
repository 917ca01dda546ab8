"""Exact substring deduplication across a corpus, keeping the first occurrence of each passage.

A *window* is a fixed number of consecutive words in one text. Most windows are unique, and grouping
all of them would shuffle many times the corpus size. Instead, texts are partitioned into blocks and
processed in three passes:

1. Each block builds a count-min sketch of its windows, and the sketches are merged (see `count_min`).
2. Only windows with an estimated count above 1 are grouped, by a 128-bit fingerprint of their words,
   to find their first occurrence. The sketch never underestimates, so no duplicate is missed.
3. Each block removes its candidate windows that are not first occurrences.

Only first occurrences are sent back to the blocks, which avoids skew: a passage shared by a third of
all texts contributes one row per block to an aggregation and is never joined to its duplicates.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, sha2, shiftright

from wattshed.errors import SettingsError
from wattshed.llm import text
from wattshed.llm.butterfly import MESSAGE_SCHEMA, BlockConfig
from wattshed.llm.count_min import ShardedSketch
from wattshed.llm.numbering import number_rows

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, length: long>>, text string"
_POSITION_BITS = 32


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = 20, blocking: BlockConfig = BlockConfig()
) -> DataFrame:
    """Remove duplicate passages from `docs` (`doc_id`, `text`), keeping the first occurrence.

    Returns one row per input row with `doc_id`, `n_words`, `n_removed`, `removed` and the new `text`.
    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    lies in a window that also occurs earlier, either in a document with a smaller id or earlier in
    the same text. Windows are matched against the original input, before any removal. `removed`
    lists the removed spans in word offsets, and the new text is the remaining words joined by single
    spaces.

    A null or empty text gives an empty string, and a text shorter than a window keeps all its words.
    A row with a null id has no position in the ordering, so it keeps all its words and causes no
    removals elsewhere. Rows that share an id are ordered by the SHA-256 of their text, so duplicate
    rows are treated like any other duplicate. They are distributed across all tasks, at the cost of
    sorting the table first. Empty input gives empty output, and other columns are ignored. Each text
    is processed in a single task, using about 25 times its size in memory.
    """
    if window_words < 1:
        raise SettingsError("a window has at least one word")
    sketch = ShardedSketch.for_texts(docs, blocking)
    keyed_df = _with_order_key(text.select_id_and_text(docs))
    blocks = sketch.deal(keyed_df, "turn")

    def build_sketch(rows: pa.Table) -> pa.Table:
        block = _Block(rows, window_words)
        return sketch.of_block(block.number, block.hashes)

    def find_candidates(rows: pa.Table, sketch_results: pa.Table) -> pa.Table:
        block = _Block(rows, window_words)
        return block.fingerprinted(sketch.may_repeat(block.hashes, sketch_results))

    def remove_duplicates(rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(rows, window_words)
        sketch_results = messages.filter(messages["place"].is_null())
        is_duplicate = sketch.may_repeat(block.hashes, sketch_results)
        is_duplicate[
            messages["place"].drop_null().to_numpy() % (1 << _POSITION_BITS)
        ] = False
        return block.without(is_duplicate)

    sketch_results_df = sketch.merge(blocks.applyInArrow(build_sketch, MESSAGE_SCHEMA))
    candidates = blocks.cogroup(sketch_results_df.groupBy("block")).applyInArrow(
        find_candidates,
        f"high long, low long, turn {dict(keyed_df.dtypes)['turn']}, place long",
    )
    messages_df = sketch_results_df.unionByName(
        _first_occurrences(candidates), allowMissingColumns=True
    )
    return blocks.cogroup(messages_df.groupBy("block")).applyInArrow(
        remove_duplicates, f"{text.id_column_ddl(docs)}, {_RESULT_SCHEMA}"
    )


def _with_order_key(df: DataFrame) -> DataFrame:
    """Add a unique sort key column, `turn`, reusing `doc_id` if it is already unique."""
    if df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return df.withColumn("turn", col("doc_id"))
    numbered_df, _ = number_rows(df, ["doc_id", sha2("text", 256)])
    return numbered_df.select("row.*", col("number").alias("turn"))


def _first_occurrences(candidates: DataFrame) -> DataFrame:
    """Return the `block` and packed position (`place`) of each window's first occurrence."""
    earliest_df = candidates.groupBy("high", "low").agg(
        min_by("place", "turn").alias("place")
    )
    return earliest_df.select(
        shiftright("place", _POSITION_BITS).alias("block"), "place"
    )


class _Block:
    """One block's texts, ordered by sort key, and their windows, indexed from 0."""

    def __init__(self, rows: pa.Table, window_words: int) -> None:
        rows = rows.sort_by("turn")
        self._turns = rows["turn"].combine_chunks()
        self.number: int = rows["block"][0].as_py()
        self._ids = rows["doc_id"].combine_chunks()
        self._width = window_words
        self._words = words = text.split_on_whitespace(rows["text"].combine_chunks())
        has_id = self._ids.is_valid().to_numpy(zero_copy_only=False)
        n_windows = np.maximum(words.counts - window_words + 1, 0) * has_id
        n_skipped = words.bounds - text.sizes_to_bounds(n_windows)
        self._starts = np.arange(n_windows.sum()) + np.repeat(n_skipped[:-1], n_windows)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The high 64 bits of each window's fingerprint."""
        return self._hashes(seed=0)

    def fingerprinted(self, is_candidate: np.ndarray) -> pa.Table:
        """Return the fingerprint and first occurrence in this block of each distinct candidate."""
        windows = np.flatnonzero(is_candidate)
        fingerprint_cols = {
            "high": self.hashes[windows],
            "low": self._hashes(seed=1)[windows],
        }
        grouped = pa.table({**fingerprint_cols, "window": windows}).group_by(
            list(fingerprint_cols), use_threads=False
        )
        first_occurrences = grouped.aggregate([("window", "min")])
        windows = first_occurrences["window_min"].to_numpy()
        return pa.table(
            {
                **{
                    name: first_occurrences[name].to_numpy().view(np.int64)
                    for name in fingerprint_cols
                },
                "turn": self._turns.take(self._words.owner[self._starts[windows]]),
                "place": self.number << _POSITION_BITS | windows,
            }
        )

    def without(self, is_duplicate: np.ndarray) -> pa.Table:
        """Remove the windows flagged in `is_duplicate` and return the block's output rows."""
        words = self._words
        starts = self._starts[is_duplicate]
        is_removed = text.ranges_to_mask(starts, starts + self._width, len(words.index))
        # Insert a False sentinel after each text so that spans cannot cross document boundaries.
        padded_mask = np.insert(is_removed, words.bounds[1:], False)
        span_starts, span_ends = text.find_true_runs(padded_mask)
        doc_index = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), span_starts, "right"
            )
            - 1
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": words.counts,
                "n_removed": words.sum_per_text(is_removed),
                "removed": words.spans_per_text(
                    span_starts - doc_index, length=span_ends - span_starts
                ),
                "text": words.joined(~is_removed),
            }
        )

    def _hashes(self, seed: int) -> np.ndarray:
        """Hash each window by repeatedly combining hashes of two possibly overlapping n-grams."""
        hashes = text.hash_strings(self._words.distinct, seed)[self._words.index]
        length = 1
        while length < self._width:
            step = min(length, self._width - length)
            hashes = text.combine_hashes(hashes[:-step], hashes[step:])
            length = length + step
        return hashes[self._starts]
