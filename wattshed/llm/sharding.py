"""Deterministic shuffling and sharding using only built-in DataFrame functions.

Rows are numbered, and a seeded permutation maps each row number to a shuffled position. Positions
are assigned to shards round-robin. A row's shard and slot can therefore be computed from its row
number and vice versa, so a training run can resume from any position, and a new epoch only needs a
new seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from wattshed.errors import SettingsError
from wattshed.llm.numbering import number_rows, row_hash, unpack_rows


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in [0, `size`) (Black and Rogaway, 2002).

    A Feistel network with `n_steps` rounds permutes a domain whose size is the smallest perfect
    square of at least `size`. Out-of-range results are passed through the network again until they
    are in range (cycle walking).
    """

    size: int
    seed: int = 0
    n_steps: int = 8

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(index, self._mix, range(self.n_steps))

    def inverse(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walk(position, self._unmix, range(self.n_steps)[::-1])

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._side), value % self._side

    def _noise(self, half: Column, round_index: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), round_index, half), self._side)

    def _mix(self, value: Column, round_index: Column) -> Column:
        left, right = self._halves(value)
        return right * self._side + pmod(
            left + self._noise(right, round_index), self._side
        )

    def _unmix(self, value: Column, round_index: Column) -> Column:
        right, mixed = self._halves(value)
        return (
            pmod(mixed - self._noise(right, round_index), self._side) * self._side
            + right
        )

    def _walk(
        self,
        start: Column,
        apply_round: Callable[[Column, Column], Column],
        rounds: range,
    ) -> Column:
        def apply_network(value: Column) -> Column:
            return aggregate(lit(list(rounds)), value, apply_round)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_network(value))

        def cycle_walk(value: Column) -> Column:
            # A cycle visits each out-of-range value at most once, which bounds the iteration count.
            iterations = array_repeat(value, self._side**2 - self.size)
            return when(value < self.size, value).otherwise(
                aggregate(iterations, value, permute_if_out_of_range)
            )

        return transform(array(apply_network(start.cast("long"))), cycle_walk)[0]


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `row_number` (by `order_by`), `shard` and `slot` (position within the shard) columns.

    All three are 0-based and contiguous, and shard sizes differ by at most one row. The result is
    independent of partitioning: null keys sort first, ties are broken by a hash of the row, and each
    duplicate row gets its own slot. Existing columns with these names are replaced. Empty input
    gives empty output.
    """
    if n_shards < 1:
        raise SettingsError(f"there must be at least one shard, not {n_shards}")
    numbered_df, n_rows = number_rows(df, [*order_by, row_hash(df)])
    position = col("position")
    return unpack_rows(
        numbered_df.withColumn(
            "position", FeistelPermutation(n_rows, seed).forward(col("number"))
        ),
        row_number=col("number"),
        shard=(position % n_shards).cast("int"),
        slot=_integer_divide(position, n_shards),
    )


def row_number_at(
    shard: Column, slot: Column, n_shards: int, n_rows: int, seed: int = 0
) -> Column:
    """Return the `row_number` that `assign_shards` maps to a shard and slot, without reading data."""
    return FeistelPermutation(n_rows, seed).inverse(
        slot.cast("long") * n_shards + shard
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard; a shard's files, read in name order, are sorted by slot.

    Large shards are written by multiple tasks. Fails if `path` already exists.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    """Apply integer division, which unlike `/` is exact for any long."""
    return call_function("div", dividend, lit(divisor))
