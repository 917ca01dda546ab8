"""A modified Kneser-Ney model (Chen and Goodman, 1998) for scoring its own training corpus.

Every word of every text is counted verbatim, per language, with no sampling, pruning or capping.
The model is therefore as large as the corpus. It is stored as sorted hash arrays, to which blocks
of texts are joined (see `count_tables`).

For lower-order n-grams, Kneser-Ney uses continuation counts: the number of distinct preceding
words. Duplicate passages add no new preceding words, so these counts, unlike the raw counts of the
highest order, are unaffected by duplication. Texts are scored with continuation counts only, and
each n-gram is scored leave-one-out. A noisy text therefore cannot improve its own score or that of
its near-duplicates.

The same arrays also store word shapes (`text.word_shapes`), treated as a separate language.

The n-gram hashes take several times the space of the texts. They are therefore shuffled in rounds,
and each round's shuffle files are removed before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from wattshed.errors import SettingsError
from wattshed.llm import text
from wattshed.llm.butterfly import MESSAGE_SCHEMA, BlockConfig
from wattshed.llm.count_tables import (
    CountTable,
    CountShards,
    DistinctKeys,
    found,
    decode_owned_counts,
)
from wattshed.llm.word_blocks import BLOCK_COLUMNS, END, Block, WordBlocks, word_blocks
from wattshed.sources.folders import new_scratch_path

# The vocabulary is open: unigrams back off to a uniform distribution over this many words.
N_POSSIBLE_WORDS = 2**32
# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# An entry holds an n-gram's count and its statistics as a context: the total count of its
# successors, and how many of them have a count of 1, 2 and 3+. Most n-grams are singletons, whose
# entries equal this default and need not be stored.
_SINGLETON_COUNTS = (1, 1, 1, 0, 0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the highest n-gram order counted, and the stored count table.

    The table is bucketed by `shard`, so a corpus with the same `shards` reads it without a shuffle.
    """

    order: int
    shards: CountShards
    by_shard: DataFrame

    @property
    def table(self) -> DataFrame:
        """The count table without its shard column, usable with any sharding."""
        return self.by_shard.select("arrays")


def fit_language_model(
    docs: DataFrame | WordBlocks, order: int = 3, blocking: BlockConfig = BlockConfig()
) -> LanguageModel:
    """Count the n-grams of every full `text` per `lang`, treating null as a separate language.

    Words are split on ASCII whitespace, and a null or empty text has only an end token. Orders are
    counted one at a time, from highest to lowest: the block that owns an n-gram adds it to the
    counts of its suffix and of its context.
    """
    if order < 2:
        raise SettingsError("the order must be 2 or more")
    if isinstance(docs, DataFrame):
        docs = docs.select("doc_id", "text", "lang")
    with word_blocks(docs, blocking) as corpus, ExitStack() as stack:
        table, additions = corpus.scratch("language-model"), None
        blocks = base_blocks = corpus.blocks.select(*BLOCK_COLUMNS)
        for length in range(order, -1, -1):
            counter = _NGramCounter(corpus.shards, order, length)
            with corpus.scratch("tallies") as tallies:
                for min_key, max_key in counter.ranges(corpus.n_rounds):
                    tallies.append(
                        counter.tally(blocks.groupBy("block"), min_key, max_key)
                    )
                tallies_df, is_response = tallies.read(), col("receiver").isNotNull()
                if length < order:
                    table.append(
                        tallies_df.filter(~is_response).select("block", "content")
                    )
                if length > 0:
                    previous_additions, additions = additions, stack.enter_context(
                        corpus.scratch("additions")
                    )
                    additions.append(
                        counter.additions(
                            blocks.groupBy("block"), tallies_df.filter(is_response)
                        )
                    )
                    blocks = base_blocks.join(additions.read().hint("merge"), "block")
                    if previous_additions:
                        previous_additions.discard()
        return LanguageModel(
            order, corpus.shards, table.read(corpus.spark).toDF("shard", "arrays")
        )


def compute_log_perplexities(
    docs: DataFrame | WordBlocks,
    model: LanguageModel,
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Replace `text` and `lang` with three log perplexities, for rows the model was fitted on.

    `of_words` is the mean surprisal, in nats, of the words and the end token. `of_unigrams` is the
    same without context, and `of_shapes` the same for word shapes. `doc_id` and all other columns
    pass through and must not use these names. The result is eagerly written to the shared folder.
    """
    with word_blocks(docs, blocking) as corpus:
        path = new_scratch_path(corpus.spark, "perplexities")
        for round_index in range(corpus.n_rounds):
            scored_df = _score_blocks(
                corpus.blocks.filter(col("round") == round_index), corpus.shards, model
            )
            scored_df.write.parquet(path, "append")
        return corpus.spark.read.schema(scored_df.schema).parquet(path)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 to 4."""
    count, (n1, n2) = np.arange(1, 4)[:, None], counts_of_counts[:2]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratios = counts_of_counts[1:] / counts_of_counts[:-1]
        discounted = (count + 1) * n1 / (n1 + 2 * n2) * ratios
    estimates = np.where(
        (discounted > 0) & (discounted < count),
        count - discounted,
        np.c_[list(FALLBACK_DISCOUNTS)],
    )
    return np.vstack([np.zeros_like(n1), estimates])


def _score_blocks(
    blocks: DataFrame, shards: CountShards, model: LanguageModel
) -> DataFrame:
    order = model.order
    passthrough_schema = blocks.schema["rows"].dataType.elementType

    def build_requests(block_table: pa.Table) -> pa.Table:
        block = Block(block_table)
        return shards.of_block(
            block.number,
            CountTable.none_for(_RequiredEntries(block, order).entries.keys),
        )

    def score_block(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
        block, (values, _) = Block(block_table), found(response_table)
        means = list(map(block.means, _RequiredEntries(block, order).surprises(values)))
        (of_unigrams, _), (of_words, of_shapes) = means[0], means[-1]
        scores = {
            "of_words": of_words,
            "of_unigrams": of_unigrams,
            "of_shapes": of_shapes,
        }
        return pa.table(
            dict(zip(passthrough_schema.names, block_table["rows"][0].values.flatten()))
            | scores
        )

    requests = shards.send(
        blocks.select(*BLOCK_COLUMNS)
        .groupBy("block")
        .applyInArrow(build_requests, MESSAGE_SCHEMA)
    )
    table = model.by_shard if model.shards == shards else model.table
    responses = shards.look_up(requests, table, _SINGLETON_COUNTS)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            score_block,
            f"{passthrough_schema.toDDL()}, of_words double, of_unigrams double, of_shapes double",
        )
    )


def _count_of_counts_keys(block: Block, length: int) -> np.ndarray:
    """Return each language's hash key for the counts of counts of one n-gram length."""
    return text.combine_hashes(block.languages, END, length)


@dataclass(frozen=True)
class _NGramCounter:
    """Counts the n-grams of one `length`.

    For lengths below `order`, each block carries `additions`: token positions, and the increments
    to the entries of the n-grams that end there. The trailing positions lie past the end of the
    block and hold the counts of counts.
    """

    shards: CountShards
    order: int
    length: int

    def ranges(self, n_rounds: int) -> list[tuple[int, int]]:
        """Return one hash range per round: half of `n_rounds`, or a quarter for the few unigrams."""
        return self.shards.key_ranges(
            math.ceil(n_rounds * min(self.length, 2) / 4) or 1
        )

    def tally(self, blocks: GroupedData, min_key: int, max_key: int) -> DataFrame:
        """Count the n-grams in one hash range. Highest-order n-grams only need an owner block."""

        def count_block(block_table: pa.Table) -> pa.Table:
            block = Block(block_table)
            keys, _, values = self._listed(block, block_table)
            in_range = np.flatnonzero((keys >= min_key) & (keys <= max_key))
            entries = DistinctKeys(keys.take(in_range))
            sums = entries.sums(values.take(in_range, axis=1))
            return self.shards.of_block(block.number, CountTable(entries.keys, sums))

        messages = self.shards.send(blocks.applyInArrow(count_block, MESSAGE_SCHEMA))
        if self.length == self.order:
            return self.shards.look_up(messages)
        return self.shards.tally(messages, _SINGLETON_COUNTS)

    def additions(self, blocks: GroupedData, responses: DataFrame) -> DataFrame:
        """Compute each block's increments to the next lower order from all ranges' responses."""

        def compute_additions(
            block_table: pa.Table, response_table: pa.Table
        ) -> pa.Table:
            block = Block(block_table)
            counts = decode_owned_counts(response_table)
            keys, positions, _ = self._listed(block, block_table)
            owned = np.flatnonzero(counts)
            positions = positions.take(DistinctKeys(keys).first.take(owned))
            if self.length == self.order:
                positions, values = _count_suffixes(block, self.length - 1, positions)
            else:
                positions, values = _count_entries(
                    block, self.length - 1, positions, counts[owned]
                )
            positions = np.append(
                positions, len(block.tokens) + np.arange(len(block.languages))
            )
            payload = CountTable(positions, values).packed()
            return pa.table({"block": [block.number], "additions": [payload]})

        cogrouped = blocks.cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(compute_additions, "block long, additions binary")

    def _listed(
        self, block: Block, block_table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash keys that a block emits, their positions, and their count increments."""
        if self.length == self.order:
            positions, values = CountTable.none_for(
                np.flatnonzero(block.is_event[: block.half])
            )
            return block.ngrams(self.length, positions), positions, values
        positions, values = CountTable.unpacked(block_table["additions"][0].as_py())
        positions = positions[: -len(block.languages)].view(np.int64)
        keys = np.append(
            block.ngrams(self.length, positions),
            _count_of_counts_keys(block, self.length + 1),
        )
        return keys, positions, values


def _count_suffixes(
    block: Block, length: int, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the suffixes of the given highest-order n-grams.

    Shapes are counted at the same positions, so they are deduplicated in the same way as words.
    """
    is_counted = np.zeros(block.half, bool)
    is_counted[positions] = True
    positions = np.flatnonzero(is_counted)
    shape_positions, group_ids = block.grouped(length, positions + block.half)
    counts = (
        np.ones_like(positions),
        np.bincount(group_ids),
        np.zeros(len(block.languages), np.int64),
    )
    return np.append(positions, shape_positions), np.concatenate(counts)[None]


def _count_entries(
    block: Block, length: int, positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the entries for one n-gram length from the counts of n-grams one token longer."""
    entry_positions, group_ids = block.grouped(
        length, np.append(positions, positions - 1)
    )
    (suffixes, contexts), width = np.split(group_ids, 2), len(entry_positions) + len(
        block.languages
    )
    stats_indices = len(entry_positions) + block.language(positions)
    values = np.zeros(len(_SINGLETON_COUNTS) * width, np.int64)
    np.add.at(values, suffixes, 1)
    np.add.at(values, width + contexts, counts)
    np.add.at(values, (1 + np.minimum(counts, 3)) * width + contexts, 1)
    np.add.at(values, (counts * width + stats_indices)[counts <= 4], 1)
    return entry_positions, values.reshape(-1, width)


class _NGrams:
    """A block's distinct n-grams of one length (2 or more). `keys` lists words, then shapes."""

    def __init__(self, block: Block, length: int) -> None:
        positions = np.arange(block.half)
        self._words = DistinctKeys(block.ngrams(length, positions))
        self._shapes, self._shape_at = block.grouped(length, positions + block.half)
        self.keys = np.append(self._words.keys, block.ngrams(length, self._shapes))

    def places(self) -> np.ndarray:
        """Return one end position for each distinct n-gram."""
        return np.append(self._words.first, self._shapes)

    def own(self) -> np.ndarray:
        """Return, for each position, the index of the n-gram that ends there."""
        return np.append(self._words.own(), len(self._words.keys) + self._shape_at)


class _RequiredEntries:
    """The model `entries` needed to score a block."""

    def __init__(self, block: Block, order: int) -> None:
        self._block, self._order = block, order
        self._longer = {length: _NGrams(block, length) for length in range(2, order)}
        keys = [
            block.languages,
            block.symbols,
            *(ngrams.keys for ngrams in self._longer.values()),
        ]
        keys += [_count_of_counts_keys(block, length) for length in range(1, order)]
        self._cuts = np.cumsum([len(key_group) for key_group in keys[:-1]])
        self.entries = DistinctKeys(np.concatenate(keys), in_runs=True)

    def surprises(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the negative log probability at each position, for n-gram lengths 1, 2 and so on."""
        block, order = self._block, self._order
        entries = np.split(self.entries.own(), self._cuts)
        language, ngram_ids = np.arange(len(block.languages)), block.tokens
        full_prob = leave_one_out_prob = np.full(len(language), 1 / N_POSSIBLE_WORDS)
        contexts = suffixes = block.language_of
        for length in range(1, order):
            if length > 1:
                positions = self._longer[length].places()
                contexts = ngram_ids.take(positions - 1)
                suffixes = ngram_ids.take(positions)
                ngram_ids = self._longer[length].own()
            discount = discounts(values[1:, entries[order + length - 1]])
            context_stats = values[1:].take(entries[length - 1], axis=1)
            backoff_mass = sum(
                discount[n].take(language) * context_stats[n] for n in (1, 2, 3)
            ).take(contexts)
            count, total = values[0].take(entries[length]), context_stats[0].take(
                contexts
            )
            language, lower_order_prob = language.take(suffixes), full_prob.take(
                suffixes
            )
            old_discount, new_discount = (
                discount.take(np.minimum(n, 3) * len(block.languages) + language)
                for n in (count, count - 1)
            )
            # Leaving an n-gram out lowers its suffix's continuation count only if it is a singleton.
            backoff_prob = np.where(
                count == 1, leave_one_out_prob.take(suffixes), lower_order_prob
            )
            leave_one_out_prob = _interpolated_probability(
                count - 1 - new_discount,
                backoff_mass - old_discount + new_discount,
                total - 1,
                backoff_prob,
            )
            if length < order - 1:
                full_prob = _interpolated_probability(
                    count - old_discount, backoff_mass, total, lower_order_prob
                )
            # Start tokens are never predicted, so the values computed for them are unused.
            with np.errstate(divide="ignore", invalid="ignore"):
                surprisals = -np.log(leave_one_out_prob)
            yield surprisals.take(ngram_ids)


def _interpolated_probability(
    discounted_count: np.ndarray,
    backoff_mass: np.ndarray,
    total: np.ndarray,
    lower_order_prob: np.ndarray,
) -> np.ndarray:
    """Interpolate a discounted count with the lower order, backing off fully if `total` is 0."""
    return np.where(
        total > 0,
        (discounted_count + backoff_mass * lower_order_prob) / np.maximum(total, 1),
        lower_order_prob,
    )
