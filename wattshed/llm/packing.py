"""Pack tokenised documents into as few training sequences as possible.

`tokenize_into_pieces` tokenises and splits the documents, `pack_pieces` assigns each piece to a
sequence and offset, and `assemble_sequences` concatenates the token IDs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
)

from wattshed.errors import DataQualityError, SettingsError
from wattshed.llm import text
from wattshed.llm.bin_evolution import Island
from wattshed.llm.bpe import Encoder
from wattshed.llm.numbering import number_rows, row_hash, unpack_rows
from wattshed.operators.joins import materialize_lookup
from wattshed.sources.folders import checkpoint_to_parquet

_PACKINGS_SCHEMA = (
    "pool long, island int, epoch long, lengths array<int>, packing array<int>"
)
_SIGN_BIT = -(1 << 63)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget of the genetic algorithm. The cost per piece is independent of corpus size."""

    pool_size: int = 4000
    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    offspring_per_epoch: int = 60
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.n_islands, self.population, self.n_epochs) < 1:
            raise SettingsError(
                "pools, islands, populations and epochs must have a size of 1 or more"
            )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenise `docs` (`doc_id`, `text`) into `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_id` is appended to every document, so a null or empty text yields one token. Only documents
    longer than `capacity` are split: the first piece holds the remainder and the rest are full.
    `ids` holds little-endian unsigned 32-bit integers. Duplicate rows and rows with a null ID are
    processed normally, extra columns are ignored, and empty input gives empty output. Each text is
    tokenised in a single task, so time and memory grow with its length.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slice_batches(batches):
            token_ids, bounds = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, bounds[1:], eos_id)
            yield _build_piece_batch(
                batch["doc_id"], token_ids, np.diff(bounds) + 1, capacity
            )

    schema = (
        f"{text.id_column_ddl(docs)}, piece int, start long, length long, ids binary"
    )
    return text.select_id_and_text(docs).mapInArrow(tokenize_batches, schema)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = np.arange(len(doc_index)) - text.sizes_to_bounds(n_pieces)[doc_index]
    end = doc_lengths[doc_index] - capacity * (n_pieces[doc_index] - 1 - piece_index)
    length = np.minimum(end, capacity)
    token_bytes = text.to_binary_array(
        token_ids.view(np.uint8), 4 * text.sizes_to_bounds(length)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": token_bytes.cast(pa.binary()),
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack pieces by `length`, adding each one's `sequence_id` and `offset` in that sequence.

    A full piece forms its own sequence. Unless another full piece has the same row hash, it uses
    that hash as its sequence ID and is never shuffled. Short pieces are sorted by length and
    distributed round-robin to pools of bounded size, so every pool has the length distribution of
    the corpus. Each pool is packed by an island-model genetic algorithm: islands run as separate
    groups, and each one's best packing migrates to the next island after every epoch. The best
    packing across islands is selected; it never needs more sequences than best-fit decreasing does
    for that pool.

    The result does not depend on partitioning. Duplicate rows are packed individually, other
    columns pass through, and existing `sequence_id` and `offset` columns are overwritten. Empty
    input gives empty output. Raises `DataQualityError` if a length is null, negative or above
    `capacity`.
    """
    checkpointed_df = checkpoint_to_parquet(
        pieces.select(
            struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            # Set the sign bit so hash-based sequence IDs cannot collide with row-number-based ones.
            row_hash(pieces).bitwiseOR(_SIGN_BIT).alias("name"),
            monotonically_increasing_id().alias("id"),
        ),
        "pieces",
    )
    length = col("length")
    n_invalid, n_short = checkpointed_df.agg(
        count_if(length.isNull() | ~length.between(0, capacity)),
        count_if(length < capacity),
    ).first()
    if n_invalid:
        raise DataQualityError(
            f"{n_invalid} pieces have no length from 0 to {capacity}"
        )
    full_df = checkpointed_df.filter(length == capacity)
    duplicate_hashes_df = materialize_lookup(
        full_df.groupBy("name").count().filter("count > 1")
    )
    unique_full_df = full_df.join(duplicate_hashes_df, "name", "left_anti")
    remaining_df = checkpointed_df.filter(length < capacity).unionByName(
        full_df.join(duplicate_hashes_df, "name", "left_semi")
    )
    numbered_df, _ = number_rows(remaining_df.drop("row"), ["length", "name"])
    items_df = numbered_df.select("row.id", "row.length", "number")
    assignments_df = _assign_sequences(
        items_df.filter(length < capacity), n_short, capacity, config
    )
    assigned_df = remaining_df.join(
        items_df.drop("length").join(assignments_df, "number", "left"), "id"
    )
    return unpack_rows(
        assigned_df.unionByName(unique_full_df, allowMissingColumns=True),
        sequence_id=coalesce("sequence_id", "number", "name"),
        offset=coalesce("offset", lit(0)),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `sequence_id`, `length`, `ids` and `pieces`.

    Piece offsets mark the boundaries that attention must not cross. Duplicate pieces and pieces
    with a null ID are included, extra columns are ignored, and empty input gives empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def _assign_sequences(
    items_df: DataFrame, n_items: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign each item a `sequence_id` and `offset`.

    `number` must be a zero-based row number in ascending order of length.
    """
    n_pools = max(1, math.ceil(n_items / config.pool_size))
    pools_df = items_df.groupBy((col("number") % n_pools).alias("pool")).agg(
        sort_array(collect_list(col("length").cast("int"))).alias("lengths")
    )
    island_ids = explode(sequence(lit(0), lit(config.n_islands - 1))).alias("island")
    packings_df = pools_df.select("pool", island_ids, lit(0).alias("epoch"), "lengths")
    for _ in range(config.n_epochs):
        # Islands are small but compute-heavy, so stop Spark from coalescing partitions by size.
        by_island = packings_df.repartition(n_pools, "pool", "island").groupBy(
            "pool", "island"
        )
        packings_df = by_island.applyInArrow(
            lambda rows: _evolve_island(capacity, config, rows), _PACKINGS_SCHEMA
        )
    return packings_df.groupBy("pool").applyInArrow(
        lambda rows: _lay_out_best_packing(capacity, n_pools, rows),
        "number long, sequence_id long, offset long",
    )


def _evolve_island(capacity: int, config: EvolutionConfig, rows: pa.Table) -> pa.Table:
    """Evolve an island for one epoch.

    Returns its new population, plus a copy of the best packing that migrates to the next island.
    """
    pool_id, island_id, epoch = (
        rows[name][0].as_py() for name in ("pool", "island", "epoch")
    )
    island = _build_island(rows, capacity, [config.seed, pool_id, island_id, epoch])
    initial_population = (
        _to_numpy_arrays(rows["packing"])
        if epoch
        else island.first_population(config.population)
    )
    population = island.evolve(
        initial_population, config.population, config.offspring_per_epoch
    )
    target_islands = [island_id] * len(population) + [
        (island_id + 1) % config.n_islands
    ]
    return pa.table(
        {
            "pool": [pool_id] * len(target_islands),
            "island": pa.array(target_islands, pa.int32()),
            "epoch": [epoch + 1] * len(target_islands),
            "lengths": pa.array(
                [island.lengths] * len(target_islands), pa.list_(pa.int32())
            ),
            "packing": pa.array([*population, population[0]], pa.list_(pa.int32())),
        }
    )


def _lay_out_best_packing(capacity: int, n_pools: int, rows: pa.Table) -> pa.Table:
    """Convert a pool's best packing to sequence IDs and offsets.

    A sequence's ID is the row number of its first item.
    """
    island = _build_island(rows, capacity, [0])
    _, best_packing = island.ranked(_to_numpy_arrays(rows["packing"]))[0]
    order = np.lexsort((-island.lengths, best_packing))
    row_numbers = order * n_pools + rows["pool"][0].as_py()
    bin_starts = np.searchsorted(best_packing[order], best_packing[order])
    offsets = text.sizes_to_bounds(island.lengths[order])[:-1]
    return pa.table(
        {
            "number": row_numbers,
            "sequence_id": row_numbers[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def _build_island(rows: pa.Table, capacity: int, seed: list[int]) -> Island:
    return Island(
        _to_numpy_arrays(rows["lengths"][:1])[0], capacity, np.random.default_rng(seed)
    )


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy().astype(np.int64) for row in column]
