"""Stupid Backoff language model scoring (Brants et al., 2007), as joins against n-gram counts.

    documents --explode--> n-grams --group--> count table
                              |                    |
                              +-------join---------+--> counts --sum per document--> scores

The count tables cover the whole corpus, are partitioned by 64-bit hash and are never broadcast (see
`count_tables`). Documents are exploded in blocks, and n-grams are deduplicated within each block.
This prevents join skew, even if one n-gram makes up a third of the corpus.

An n-gram can occur in another text only if both its (n-1)-gram prefix and suffix do. From trigrams
up, each length is therefore joined in sequence, and n-grams that fail this check are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit

from wattshed.errors import SettingsError
from wattshed.llm import text
from wattshed.llm.butterfly import MESSAGE_SCHEMA, BlockConfig
from wattshed.llm.count_tables import CountTable, CountShards, DistinctKeys, found

# The first join covers n-grams up to this length, plus the empty n-gram (the total word count).
_FIRST_JOIN_ORDER = 2
_EMPTY_NGRAM_HASH = np.zeros(1, np.uint64)
_SCORES_SCHEMA = (
    "n_words long, log_score double, perplexity double, n_matched long, n_unknown long"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Score each full text in `docs` (`doc_id`, `text`) against the n-gram counts of `corpus`.

    Without a corpus, each document is scored against all other rows of `docs` (leave-one-out), since
    any text would match its own n-grams perfectly. Words are lowercased runs of letters and digits.
    A word's score is the count of the longest known n-gram ending in it divided by the count of its
    context, multiplied by `backoff` for each leading word dropped. An out-of-vocabulary word backs
    off once more, to 1 / (total words + 1).

    Returns one row per input row with `doc_id`, `n_words`, `log_score` (the sum of natural logs),
    `perplexity`, `n_matched` (words that needed no backoff) and `n_unknown`. A null text or one with
    no words has a log score of 0 and a null perplexity. Duplicate rows are preserved and contribute
    to each other's counts, ids may be null, and other columns are ignored. Empty input gives empty
    output. Each text is processed in a single task, using about 25 times its size in memory.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise SettingsError(
            "the order must be 1 or more, and the backoff above 0 and at most 1"
        )
    leave_one_out = corpus is None
    corpus_counts_df = None if leave_one_out else count_ngrams(corpus, order, blocking)
    shards, blocks = _group_into_blocks(docs, blocking)

    def join_counts(length: int, lower_order_df: DataFrame | None) -> DataFrame:
        def explode_ngrams(rows: pa.Table, lookup_results: pa.Table | None) -> pa.Table:
            block = _Block(rows, lookup_results, leave_one_out)
            return shards.of_block(block.number, block.wanted(length).counted())

        if lower_order_df is None:
            partial_counts_df = blocks.applyInArrow(
                lambda rows: explode_ngrams(rows, None), MESSAGE_SCHEMA
            )
        else:
            partial_counts_df = blocks.cogroup(
                lower_order_df.groupBy("block")
            ).applyInArrow(explode_ngrams, MESSAGE_SCHEMA)
        shuffled_counts = shards.send(partial_counts_df)
        # In leave-one-out mode every queried n-gram occurs at least once, so the count table can
        # omit singletons and default to 1.
        count_table, defaults = (
            (shards.add_up(shuffled_counts, [1]), [1])
            if leave_one_out
            else (corpus_counts_df, [0])
        )
        lookup_results_df = shards.look_up(
            shuffled_counts, count_table, defaults
        ).withColumn("length", lit(length))
        return (
            lookup_results_df
            if lower_order_df is None
            else lower_order_df.unionByName(lookup_results_df)
        )

    def score_block(rows: pa.Table, lookup_results: pa.Table) -> pa.Table:
        scores = _Block(rows, lookup_results, leave_one_out).scores(order, backoff)
        return pa.table({"doc_id": rows["doc_id"], **scores})

    counts_df = None
    for length in range(_FIRST_JOIN_ORDER, max(order, _FIRST_JOIN_ORDER) + 1):
        counts_df = join_counts(length, counts_df)
    cogrouped = blocks.cogroup(counts_df.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, f"{text.id_column_ddl(docs)}, {_SCORES_SCHEMA}"
    )


def count_ngrams(
    corpus: DataFrame, order: int = 3, blocking: BlockConfig = BlockConfig()
) -> DataFrame:
    """Build the count table of all n-grams in `corpus` up to length `order`."""
    shards, blocks = _group_into_blocks(corpus, blocking)

    def explode_ngrams(rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        return shards.of_block(block.number, block.all_up_to(order).counted())

    return shards.add_up(
        shards.send(blocks.applyInArrow(explode_ngrams, MESSAGE_SCHEMA)), [0]
    )


def _group_into_blocks(
    docs: DataFrame, blocking: BlockConfig
) -> tuple[CountShards, GroupedData]:
    """Group documents into blocks by content, so the assignment is deterministic across retries.

    Texts are zstd-compressed before the shuffle, making them a third smaller than with Spark's own
    codec.
    """

    def compress(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, contents), pa.binary()
        )

    compressed_df = text.select_id_and_text(docs).withColumn(
        "text", text.text_udf(compress, "binary")("text")
    )
    shards = CountShards.for_texts(docs, blocking)
    return shards, shards.deal(compressed_df, "doc_id", "text")


class _Ngrams:
    """The empty n-gram plus, for each given length, the n-grams ending at selected word positions."""

    def __init__(
        self, word_hashes: np.ndarray, masks_by_length: dict[int, np.ndarray]
    ) -> None:
        self._n_words = len(word_hashes)
        self._is_chosen = masks_by_length
        self._distinct = DistinctKeys(
            np.concatenate([_EMPTY_NGRAM_HASH, *self._keys(word_hashes)])
        )

    def _keys(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        hashes = word_hashes
        for length in range(1, max(self._is_chosen) + 1):
            if length > 1:
                hashes = text.combine_hashes(np.roll(hashes, 1), word_hashes)
            if length in self._is_chosen:
                yield hashes[self._is_chosen[length]]

    def counted(self) -> CountTable:
        """Return the distinct n-grams and their counts within the block."""
        counts = self._distinct.sizes()
        counts[0] = self._n_words
        return CountTable(self._distinct.keys, counts[None])

    def at_words(
        self, counts: np.ndarray, doc_index: np.ndarray | None
    ) -> Iterator[np.ndarray]:
        """Yield, for each length, the count of the n-gram ending at each word.

        If `doc_index` is given, occurrences in the word's own document are subtracted.
        """
        counts = counts[self._distinct.own()]
        masks = self._is_chosen.values()
        if doc_index is not None:
            ngram_doc_index = np.concatenate(
                [[-1], *(doc_index[mask] for mask in masks)], dtype=np.int32
            )
            counts -= self._distinct.occurrences_within(ngram_doc_index)
        split_points = np.cumsum([np.count_nonzero(mask) for mask in masks])
        for mask, length_counts in zip(masks, np.split(counts[1:], split_points)):
            counts_by_position = np.zeros(self._n_words, np.int64)
            counts_by_position[mask] = length_counts
            yield counts_by_position


class _Block:
    """The word hashes of a block's documents and the n-gram counts joined so far."""

    def __init__(
        self,
        rows: pa.Table,
        lookup_results: pa.Table | None = None,
        leave_one_out: bool = False,
    ) -> None:
        self.number: int = rows["block"][0].as_py()
        hashes, n_words = zip(*map(_hash_words, text.slice_batches(rows.to_batches())))
        self._hashes = np.concatenate(hashes)
        self._n_words = np.concatenate(n_words)
        self._bounds = text.sizes_to_bounds(self._n_words)
        self._owner = np.repeat(np.arange(len(rows), dtype=np.int32), self._n_words)
        # Element n - 1 holds the count of the n-gram ending at each word.
        self._counts: list[np.ndarray] = []
        for length in (
            ()
            if lookup_results is None
            else sorted(set(lookup_results["length"].to_pylist()))
        ):
            (counts,), _ = found(lookup_results.filter(pc.field("length") == length))
            if length == _FIRST_JOIN_ORDER:
                self._n_other_words = counts[0] - leave_one_out * self._n_words
            self._counts += self.wanted(length).at_words(
                counts, self._owner if leave_one_out else None
            )

    def all_up_to(self, max_length: int) -> _Ngrams:
        """Return all n-grams up to `max_length`."""
        return _Ngrams(
            self._hashes, {n: self._has_one(n) for n in range(1, max_length + 1)}
        )

    def wanted(self, length: int) -> _Ngrams:
        """Return the n-grams to look up in the join for `length`."""
        if length == _FIRST_JOIN_ORDER:
            return self.all_up_to(length)
        is_known = self._counts[length - 2] > 0
        return _Ngrams(self._hashes, {length: is_known & np.roll(is_known, 1)})

    def scores(self, order: int, backoff: float) -> dict[str, object]:
        """Compute the per-document score columns."""
        context_counts = self._n_other_words[self._owner]
        scores = 1 / (context_counts + 1)
        is_matched = False
        is_unknown = True
        for length, counts in enumerate(self._counts[:order], 1):
            has_ngram = self._has_one(length)
            is_known = (counts > 0) & (context_counts >= counts)
            scores[has_ngram] *= backoff
            np.divide(counts, context_counts, out=scores, where=is_known)
            is_matched = np.where(has_ngram, is_known, is_matched)
            is_unknown = is_unknown & ~is_known
            context_counts = np.roll(counts, 1)
        log_score = text.segment_sums(np.log(scores), self._bounds)
        perplexity = np.exp(-log_score / np.maximum(self._n_words, 1))
        return {
            "n_words": self._n_words,
            "log_score": log_score,
            "perplexity": pa.array(perplexity, mask=self._n_words == 0),
            "n_matched": text.segment_sums(is_matched, self._bounds),
            "n_unknown": text.segment_sums(is_unknown, self._bounds),
        }

    def _has_one(self, length: int) -> np.ndarray:
        """Return a mask of the words that end an n-gram of `length` within their document."""
        lagged_doc_index = np.pad(self._owner, (length - 1, 0), constant_values=-1)
        return lagged_doc_index[: len(self._owner)] == self._owner


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a batch of texts and return the lowercased word hashes and per-text word counts."""
    contents = map(zstandard.ZstdDecompressor().decompress, batch["text"].to_pylist())
    words = text.split_words(pa.array(contents, pa.large_binary()))
    return text.hash_strings(pc.utf8_lower(words.strings))[words.index], words.counts
