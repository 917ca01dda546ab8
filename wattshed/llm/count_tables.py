"""Distributed count tables keyed by 64-bit hash. They are corpus-sized, so are never broadcast.

A *count table* is a DataFrame in which each row's `arrays` column holds the sorted hashes of one
range and their counts. It is built by summing the partial counts from all blocks of texts, and
queried by joining the blocks' hashes to it, range by range. `butterfly` routes the messages and
responses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from wattshed.llm import text
from wattshed.llm.butterfly import (
    MESSAGE_SCHEMA,
    ButterflyNetwork,
    build_responses,
    get_ordered_responses,
)


class DistinctKeys:
    """Groups an array of up to 2^31 hashes by value and exposes the sorted distinct `keys`.

    Set `in_runs` for a faster sort when the input consists of a few sorted runs.
    """

    def __init__(self, keys: np.ndarray, in_runs: bool = False) -> None:
        if in_runs:
            self._order = np.argsort(keys, stable=True)
            sorted_keys = keys[self._order]
        else:
            self._order, sorted_keys = _sort_hashes(keys)
        self._bounds = text.run_bounds(sorted_keys).astype(np.int32)
        self.keys = sorted_keys[self._bounds[:-1]]

    @property
    def first(self) -> np.ndarray:
        """Index of the first occurrence of each key."""
        return self._order[self._bounds[:-1]]

    def sizes(self) -> np.ndarray:
        """Return the number of occurrences of each key."""
        return np.diff(self._bounds).astype(np.int64)

    def repeated(self) -> np.ndarray:
        """Return the indices of the elements whose key occurs more than once."""
        is_boundary = np.zeros(len(self._order) + 1, bool)
        is_boundary[self._bounds] = True
        return self._order[~(is_boundary[:-1] & is_boundary[1:])]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum each row of `values` by key. `values` has one column per input element."""
        sums = [text.segment_sums(row[self._order], self._bounds) for row in values]
        return np.array(sums, np.int64).reshape(len(values), len(self.keys))

    def own(self) -> np.ndarray:
        """Return the inverse index: the position in `keys` of each input element."""
        return self._spread(
            np.arange(len(self.keys), dtype=np.int32), np.diff(self._bounds)
        )

    def occurrences_within(self, group_ids: np.ndarray) -> np.ndarray:
        """Count each element's key within its group. Each key's group IDs must be in order."""
        is_boundary = np.zeros(len(group_ids) + 1, bool)
        is_boundary[self._bounds] = True
        is_boundary[1:-1] |= np.diff(group_ids[self._order]) != 0
        run_lengths = np.diff(np.flatnonzero(is_boundary).astype(np.int32))
        return self._spread(run_lengths, run_lengths)

    def _spread(self, values: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
        """Scatter one value per run of sorted elements back to the elements' original positions."""
        scattered = np.empty(len(self._order), values.dtype)
        scattered[self._order] = np.repeat(values, run_lengths)
        return scattered


class CountTable(NamedTuple):
    """Sorted distinct hashes and a matrix of counts with one column per hash."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def none_for(cls, keys: np.ndarray) -> CountTable:
        """Create a table with keys but no counts, for use as a lookup request."""
        return cls(keys, np.zeros((0, len(keys)), np.int64))

    def without(self, default_counts: Sequence[int]) -> CountTable:
        """Drop the hashes whose counts equal `default_counts`."""
        is_non_default = (self.values.T != default_counts[: len(self.values)]).any(
            axis=1
        )
        return CountTable(self.keys[is_non_default], self.values[:, is_non_default])

    def packed(self) -> bytes:
        """Serialize and compress the table, delta-encoding the sorted hashes to save space."""
        deltas = self.keys.astype(np.uint64)
        deltas[1:] -= deltas[:-1]
        return pack([deltas, *self.values])

    @classmethod
    def unpacked(cls, content: bytes) -> CountTable:
        """Deserialize a table produced by `packed`."""
        rows = unpack(content)
        return cls(np.cumsum(rows[0].view(np.uint64)), rows[1:])


@dataclass(frozen=True)
class CountShards(ButterflyNetwork):
    """A network that partitions hashes into equal ranges, one per shard."""

    def of_block(self, block_id: int, counts: CountTable, hop: int = 0) -> pa.Table:
        """Split a block's hashes and counts into messages."""
        digits = self._shard_of(counts.keys) // self._stride(hop) % self.fan_out
        return self._addressed(block_id, hop, dict(_pack_by_label(counts, digits)))

    def key_ranges(self, max_ranges: int) -> list[tuple[int, int]]:
        """Return up to `max_ranges` inclusive hash ranges that can be sent sequentially.

        No message spans two ranges, so `found` decodes the combined responses as if all ranges had
        been sent at once.
        """
        shard_bounds = {
            self.fan_out * i // max_ranges * self._stride(0)
            for i in range(max_ranges + 1)
        }
        hash_bounds = (
            ((shard << 32) + self.n_blocks - 1) // self.n_blocks << 32
            for shard in shard_bounds
        )
        return [(start, end - 1) for start, end in pairwise(sorted(hash_bounds))]

    def send(self, messages_df: DataFrame) -> list[GroupedData]:
        """Route all blocks' messages to the shards, as input for `add_up`, `look_up` or both."""

        def forward_messages(hop: int, rows: pa.Table) -> pa.Table:
            return self.of_block(
                rows["receiver"][0].as_py(), _ReceivedMessages(rows).total(), hop + 1
            )

        return self._forward(messages_df, forward_messages)

    def add_up(
        self, messages_by_hop: list[GroupedData], default_counts: Sequence[int]
    ) -> DataFrame:
        """Aggregate messages into a count table, omitting hashes with `default_counts`."""

        def aggregate_shard(rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "arrays": [
                        _ReceivedMessages(rows).total().without(default_counts).packed()
                    ]
                }
            )

        return messages_by_hop[-1].applyInArrow(aggregate_shard, "arrays binary")

    def tally(
        self, messages_by_hop: list[GroupedData], default_counts: Sequence[int]
    ) -> DataFrame:
        """Aggregate like `add_up` and, in the same pass, send each hash's first count to its owner.

        Use `decode_owned_counts` to read a block's responses. The result also contains the count
        table, as rows with a null `receiver` and the shard ID in `block`.
        """

        def aggregate_shard(rows: pa.Table) -> pa.Table:
            received = _ReceivedMessages(rows)
            totals = received.total()
            responses = received.tell_speakers(totals.values[0])
            table_row = [
                rows["receiver"][:1],
                [None],
                [totals.without(default_counts).packed()],
            ]
            return pa.concat_tables(
                [responses, pa.table(table_row, schema=responses.schema)]
            )

        def relay_responses(hop: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
            table_rows = responses.filter(responses["receiver"].is_null())
            if len(rows) == 0:
                return table_rows
            counts = decode_owned_counts(responses.drop_null())
            return pa.concat_tables(
                [_ReceivedMessages(rows).tell_speakers(counts), table_rows]
            )

        return self._backward(
            messages_by_hop,
            messages_by_hop[-1].applyInArrow(aggregate_shard, MESSAGE_SCHEMA),
            relay_responses,
        )

    def look_up(
        self,
        messages_by_hop: list[GroupedData],
        counts_df: DataFrame | None = None,
        default_counts: Sequence[int] = (),
    ) -> DataFrame:
        """Look up each requested hash in `counts_df`, falling back to `default_counts`.

        The count table may come from a corpus of any size and is resharded for this network. If it
        already has a `shard` column, that must match this network's sharding. Use `found` to read a
        block's responses.
        """

        def look_up_shard(rows: pa.Table, packed_tables: Sequence[bytes]) -> pa.Table:
            requests = _ReceivedMessages(rows)
            counts = np.repeat(
                np.array(default_counts, np.int64)[:, None], len(requests.keys), axis=1
            )
            for keys, values in map(CountTable.unpacked, packed_tables):
                indices, is_requested = text.find_sorted(requests.keys, keys)
                counts[: len(values), indices[is_requested]] = values[
                    : len(counts), is_requested
                ]
            return requests.answer(counts, np.ones(len(requests.keys), bool))

        if counts_df is None:
            responses_df = messages_by_hop[-1].applyInArrow(
                lambda rows: look_up_shard(rows, []), MESSAGE_SCHEMA
            )
        else:
            if "shard" not in counts_df.columns:
                counts_df = counts_df.mapInArrow(
                    self._in_own_shards, "shard long, arrays binary"
                )
            responses_df = (
                messages_by_hop[-1]
                .cogroup(counts_df.groupBy("shard"))
                .applyInArrow(
                    lambda rows, table_rows: look_up_shard(
                        rows, table_rows["arrays"].to_pylist()
                    ),
                    MESSAGE_SCHEMA,
                )
            )
        return self._backward(
            messages_by_hop,
            responses_df,
            lambda hop, rows, responses: _ReceivedMessages(rows).answer(
                *found(responses)
            ),
        )

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * self.n_blocks >> 32

    def _in_own_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["arrays"]:
                counts = CountTable.unpacked(content.as_py())
                for shard, arrays in _pack_by_label(
                    counts, self._shard_of(counts.keys)
                ):
                    yield pa.record_batch({"shard": [shard], "arrays": [arrays]})


def found(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's responses into the counts of its hashes and a mask of those it *owns*.

    Exactly one of the blocks that sent a hash is designated as its owner.
    """
    rows = np.hstack(list(map(unpack, get_ordered_responses(responses))))
    return rows[:-1], rows[-1] > 0


def decode_owned_counts(responses: pa.Table) -> np.ndarray:
    """Return the count of each hash a block owns (1 for `look_up` responses), and 0 for the rest."""
    return np.concatenate(
        [unpack(content)[-1] for content in get_ordered_responses(responses)]
    )


class _ReceivedMessages:
    """The messages delivered to one receiver, and their distinct `keys`."""

    def __init__(self, rows: pa.Table) -> None:
        self._rows = rows.sort_by("sender")
        self._parts = list(map(CountTable.unpacked, self._rows["content"].to_pylist()))
        all_keys = [np.zeros(0, np.uint64), *(part.keys for part in self._parts)]
        self._distinct = DistinctKeys(np.concatenate(all_keys))
        self.keys = self._distinct.keys

    def total(self) -> CountTable:
        return CountTable(
            self.keys,
            self._distinct.sums(np.hstack([part.values for part in self._parts])),
        )

    def answer(self, counts: np.ndarray, owner_values: np.ndarray) -> pa.Table:
        """Return each key's counts to all its senders, and its owner value to the first only."""
        key_indices = self._distinct.own()
        owner_row = np.zeros(len(key_indices), np.int64)
        owner_row[self._distinct.first] = owner_values
        message_ranges = pairwise(
            text.sizes_to_bounds([len(part.keys) for part in self._parts])
        )
        rows = (
            [*counts.take(key_indices[start:end], axis=1), owner_row[start:end]]
            for start, end in message_ranges
        )
        return build_responses(self._rows, map(pack, rows))

    def tell_speakers(self, counts: np.ndarray) -> pa.Table:
        """Return one count per key to its first sender, and 0 to the other senders."""
        return self.answer(CountTable.none_for(self.keys).values, counts)


def _sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of the hashes, and the sorted hashes."""
    # A direct sort is many times faster than argsort, so replace each key's low bits with its index.
    # A second sort over the nearly sorted keys fixes the few that this leaves out of order.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sorted_keys = keys & ~index_mask
    sorted_keys |= np.arange(len(keys), dtype=np.uint32)
    sorted_keys.sort()
    sorted_keys &= index_mask
    sort_indices = sorted_keys.astype(np.int32)
    sorted_keys = keys.take(sorted_keys.view(np.int64))
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        sort_indices = sort_indices[np.argsort(sorted_keys, stable=True)]
        sorted_keys.sort(stable=True)
    return sort_indices, sorted_keys


def _pack_by_label(
    counts: CountTable, labels: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield the label and serialized counts for each run of equal labels."""
    for start, end in pairwise(text.run_bounds(labels)):
        partition = CountTable(counts.keys[start:end], counts.values[:, start:end])
        yield int(labels[start]), partition.packed()


def pack(rows: Sequence[np.ndarray]) -> bytes:
    """Compress rows of integers one byte plane at a time, omitting unused high-order bytes."""
    widths = [max((int(row.max(initial=0)).bit_length() + 7) // 8, 1) for row in rows]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(rows[0])
    )
    planes = (
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row, width in zip(rows, widths)
        for plane in row.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].copy()
    )
    return bytes([len(rows), *widths]) + b"".join(planes) + compressor.flush()


def unpack(content: bytes) -> np.ndarray:
    widths = content[1 : 1 + content[0]]
    planes = np.frombuffer(zstandard.decompress(content[1 + len(widths) :]), np.uint8)
    planes = planes.reshape(sum(widths), -1)
    rows = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for row, (start, end) in zip(rows, pairwise(text.sizes_to_bounds(list(widths)))):
        row[:, : end - start] = planes[start:end].T
    return rows.view("<i8")[:, :, 0]
