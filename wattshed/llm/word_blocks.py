"""Tokenize a corpus once and store it in blocks for reuse across passes.

Each block stores its vocabulary as hashes and its texts as indices into that vocabulary. Blocks are
written by the task that reads the texts and are bucketed by block id, so texts are never shuffled
and later joins only shuffle the other side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, xxhash64

from wattshed.llm import text
from wattshed.llm.butterfly import ROW_OVERHEAD_BYTES, BlockConfig
from wattshed.llm.count_tables import CountTable, CountShards, pack, unpack
from wattshed.sources.buckets import BucketSpec
from wattshed.sources.scratch import ScratchBucketedTable, with_shuffle_cleanup

START, END = text.N_SHAPES, text.N_SHAPES + 1
# The columns needed to deserialize a `Block`.
BLOCK_COLUMNS = ("block", "tokens", "words", "shapes")
# Each pass runs in up to this many rounds, so only part of its shuffle data is on disk at once.
MAX_ROUNDS = 8

_MIN_BLOCKS_PER_ROUND = 8
# Each task reads one bucket, which must be large enough to amortize the Python worker overhead.
_BLOCKS_PER_BUCKET = 16
# A prime larger than any partition id, so block ids are unique and their remainders evenly spread.
_HASH_MULTIPLIER = 2654435761


@dataclass(frozen=True)
class WordBlocks:
    """A corpus's stored `blocks`, with its `spark` session and `shards` sized for the corpus.

    In addition to `BLOCK_COLUMNS`, each block has a `round` and its texts' other columns in `rows`.
    """

    spark: SparkSession
    blocks: DataFrame
    buckets: BucketSpec
    shards: CountShards
    n_rounds: int

    def scratch(self, purpose: str) -> ScratchBucketedTable:
        """Create a scratch table bucketed like the blocks, so joining them needs no shuffle."""
        return ScratchBucketedTable(self.spark, purpose, self.buckets)


class ExtraMetrics(NamedTuple):
    """Extra `columns` (as DDL) that `compute` returns as a struct from texts and their tokens."""

    columns: str
    compute: Callable[[pa.Array, text.Tokens], pa.StructArray]


@contextmanager
def word_blocks(
    docs: DataFrame | WordBlocks, blocking: BlockConfig, *metrics: ExtraMetrics
) -> Iterator[WordBlocks]:
    """Store each full `text` and its `lang` in blocks until the context exits.

    If `docs` is already a `WordBlocks`, it is yielded unchanged.
    """
    if isinstance(docs, WordBlocks):
        yield docs
        return
    spark = docs.sparkSession
    shards = CountShards.for_texts(docs, blocking)
    n_rounds = min(math.ceil(shards.n_blocks / _MIN_BLOCKS_PER_ROUND), MAX_ROUNDS)
    parallelism = min(shards.n_blocks, spark.sparkContext.defaultParallelism)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(
        max(parallelism, shards.n_blocks // _BLOCKS_PER_BUCKET), max_buckets
    )
    buckets = BucketSpec(("block",), n_buckets)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, block in enumerate(_rebatch_by_size(batches, blocking.block_bytes)):
            block_id = i * _HASH_MULTIPLIER + TaskContext.get().partitionId()
            tokens = text.split_on_whitespace(block["text"])
            rows = block.drop_columns(["text", "lang"])
            for struct in (metric.compute(block["text"], tokens) for metric in metrics):
                for field, column in zip(struct.type, struct.flatten()):
                    rows = rows.append_column(field, column)
            values = (
                block_id,
                *_encode_block(tokens, block["lang"].to_numpy()),
                block_id % n_rounds,
            )
            nested_rows = pa.ListArray.from_arrays(
                [0, len(rows)], rows.to_struct_array()
            )
            columns = [*([value] for value in values), nested_rows]
            yield pa.record_batch(columns, [*BLOCK_COLUMNS, "round", "rows"])

    passthrough_ddl = docs.drop("text", "lang").schema.toNullable().toDDL()
    schema = (
        "block long, tokens binary, words binary, shapes binary, round long, "
        f"rows array<struct<{', '.join([passthrough_ddl, *(metric.columns for metric in metrics)])}>>"
    )
    prepared = docs.withColumns(
        {"text": make_valid_utf8("text"), "lang": xxhash64("lang")}
    )
    with ScratchBucketedTable(spark, "word-blocks", buckets) as table:
        table.append(with_shuffle_cleanup(prepared.mapInArrow(encode, schema)))
        blocks = table.read()
        # If the other side of a join had more partitions, Spark would shuffle the buckets as well.
        blocks.sparkSession.conf.set("spark.sql.shuffle.partitions", n_buckets)
        yield WordBlocks(spark, blocks, buckets, shards, n_rounds)


class Block:
    """A decoded block: each text's start marker, words and end marker, then the same as shapes.

    The word shapes of each language are modelled as a separate language and occupy the positions
    from `half` onwards. `tokens` maps each position to an index into `symbols`, which holds the
    hashes of words or shapes combined with their language. `is_event` is true at every position
    except start markers.
    """

    def __init__(self, table: pa.Table) -> None:
        self.number, tokens, words, shapes = (
            table[name][0].as_py() for name in BLOCK_COLUMNS
        )
        (tokens,) = unpack(tokens)
        words, (shape_ids,) = CountTable.unpacked(words)
        langs, (shapes,) = CountTable.unpacked(shapes)
        langs, lang_ids = np.unique(langs, return_inverse=True)
        self.languages = np.concatenate(
            [text.combine_hashes(langs, view) for view in (0, 1)]
        )
        self.language_of = np.concatenate([lang_ids[shape_ids], len(langs) + lang_ids])
        shape_hashes = text.combine_hashes(
            self.languages[len(langs) + lang_ids], shapes
        )
        self.symbols = np.concatenate([words, shape_hashes])
        self.half = len(tokens)
        self.tokens = np.append(tokens, (len(words) + shape_ids)[tokens])
        self.is_event = np.tile((shapes != START)[shape_ids].take(tokens), 2)

    def language(self, positions: np.ndarray) -> np.ndarray:
        """Return the index into `languages` for each position."""
        return self.language_of.take(self.tokens.take(positions))

    def ngrams(self, length: int, positions: np.ndarray) -> np.ndarray:
        """Hash the n-gram ending at each position, left-padding with the text's start marker."""
        if length == 0:
            return self.languages.take(self.language(positions))
        hashes = [self.symbols.take(self.tokens.take(positions))]
        while len(hashes) < length:
            positions = positions - self.is_event.take(positions)
            hashes.append(self.symbols.take(self.tokens.take(positions)))
        return hashes[0] if length == 1 else text.combine_hashes(*hashes)

    def grouped(
        self, length: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group `positions` by the n-gram that ends at each one.

        Returns one representative position per distinct n-gram, sorted, and the index of each input
        position's representative. This is fast when cardinality is low, as for unigrams and shapes.
        """
        if length > 1:
            _, codes = _factorize(self.ngrams(length, positions))
        else:
            codes = self.tokens.take(positions) if length else self.language(positions)
        position_by_code = np.full(codes.max(initial=-1) + 1, -1)
        position_by_code[codes] = positions
        order = np.argsort(position_by_code)[np.count_nonzero(position_by_code < 0) :]
        return position_by_code[order], _ranks(order, len(position_by_code)).take(codes)

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average `values` over each text's events, with one row for words and one for shapes."""
        bounds = np.append(np.flatnonzero(~self.is_event), len(values))
        values[bounds[:-1]] = 0
        return (text.segment_sums(values, bounds) / (np.diff(bounds) - 1)).reshape(
            2, -1
        )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of roughly `block_bytes`, regardless of input batch boundaries."""
    pending, n_bytes = [], 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        offsets = n_bytes + text.sizes_to_bounds(sizes)
        start = 0
        for end in np.flatnonzero(np.diff(offsets // block_bytes)) + 1:
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, start = [], end
        if start < len(batch):
            pending.append(batch[start:])
        n_bytes = offsets[-1]
    if pending:
        yield pa.concat_batches(pending)


def _encode_block(tokens: text.Tokens, langs: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Serialize the token ids, each word's hash and shape, and each shape's language and code."""
    hashes = np.append(
        text.hash_strings(tokens.distinct), np.array([START, END], np.uint64)
    )
    shape_codes = np.append(text.word_shapes(tokens.strings), [START, END])
    marker_positions = np.repeat(tokens.bounds, 2)[1:-1]
    markers = np.tile([0, 1], len(langs))
    index = np.insert(tokens.index, marker_positions, len(tokens.distinct) + markers)
    langs, lang_ids = np.unique(langs.astype(np.uint64), return_inverse=True)
    pairs, token_ids = _factorize(np.repeat(lang_ids, tokens.counts + 2) << 32 | index)
    lang_ids, index = divmod(pairs, 2**32)
    words = text.combine_hashes(text.combine_hashes(langs, 0)[lang_ids], hashes[index])
    shapes, shape_ids = _factorize(lang_ids << 32 | shape_codes[index])
    # Order for compression: frequent words get small ids, and rare words end up sorted by hash.
    by_hash = np.argsort(words)
    neg_counts = -np.bincount(token_ids).clip(max=2**15 - 1).astype(np.int16)
    order = by_hash[np.argsort(neg_counts[by_hash], stable=True)]
    return (
        pack([_ranks(order, len(words)).take(token_ids)]),
        CountTable(words[order], shape_ids[None, order]).packed(),
        CountTable(langs[shapes >> 32], shapes[None] % 2**32).packed(),
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first occurrence, and each element's index in them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _ranks(order: np.ndarray, size: int) -> np.ndarray:
    """Return the position in `order` of each integer below `size`, or 0 if it is absent."""
    ranks = np.zeros(size, np.intp)
    ranks[order] = np.arange(len(order))
    return ranks
