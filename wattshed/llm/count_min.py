"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the data.

It identifies hashes that may be duplicates. Counts can be overestimated but never underestimated.

A fixed-size sketch would saturate and flag every hash, so the counters are split into one *shard*
per data block, and no machine holds more than one. A hash determines its shard and a 32-bit
address, from which its counter indices in that shard are derived. Each block builds a sparse local
sketch: its sorted addresses, each kept at most twice. Each shard aggregates its partition of these
sketches and responds with one bit per address. `butterfly` routes the messages and responses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattshed.llm.butterfly import (
    MESSAGE_SCHEMA,
    ButterflyNetwork,
    build_responses,
    get_ordered_responses,
)

# These settings give a false positive rate of about 1 in 400 for hashes that occur once.
DEPTH = 4
COUNTERS_PER_ADDRESS = 4

_ADDRESS_BITS = 32
# Each row of counters hashes addresses with a different odd multiplier.
_HASH_MULTIPLIERS = np.random.SeedSequence(0).generate_state(DEPTH, np.uint64) | 1


@dataclass(frozen=True)
class ShardedSketch(ButterflyNetwork):
    """A sketch with one shard per network endpoint. A *key* combines a shard ID and an address."""

    def of_block(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build one block's sketch and split it into messages."""
        return self._split(block_id, 0, self._keys(hashes))

    def merge(self, messages_df: DataFrame) -> DataFrame:
        """Merge the sketch messages from all blocks and return the responses for each `block`."""

        def forward_messages(hop: int, messages: pa.Table) -> pa.Table:
            return self._split(
                messages["receiver"][0].as_py(), hop + 1, self._unpack(hop, messages)
            )

        def flag_duplicates(messages: pa.Table) -> pa.Table:
            hop = self.n_hops - 1
            return self._answer(
                hop, messages, estimate_counts(self._unpack(hop, messages)) > 1
            )

        def relay_responses(
            hop: int, messages: pa.Table, responses: pa.Table
        ) -> pa.Table:
            return self._answer(
                hop,
                messages,
                self._look_up(hop + 1, self._unpack(hop, messages), responses),
            )

        messages_by_hop = self._forward(messages_df, forward_messages)
        return self._backward(
            messages_by_hop,
            messages_by_hop[-1].applyInArrow(flag_duplicates, MESSAGE_SCHEMA),
            relay_responses,
        )

    def may_repeat(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return whether each hash used to build a block's sketch has an estimated count above 1."""
        return self._look_up(0, self._keys(hashes), responses)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % (self.n_blocks << _ADDRESS_BITS)).astype("<i8")

    def _key_bytes(self, hop: int) -> int:
        """Return the serialized key width at `hop`, omitting shard digits already routed on."""
        return (_ADDRESS_BITS + (self._stride(hop) - 1).bit_length() + 7) // 8

    def _by_digit(self, hop: int, keys: np.ndarray) -> dict[int, np.ndarray]:
        """Partition the keys' sketch by leading shard digit, dropping empty partitions."""
        sketch = _build_sparse_sketch(keys)
        shard_bounds = np.arange(1, self.fan_out) * self._stride(hop)
        partitions = np.split(
            sketch, np.searchsorted(sketch, shard_bounds << _ADDRESS_BITS)
        )
        return {
            digit: partition
            for digit, partition in enumerate(partitions)
            if len(partition)
        }

    def _split(self, sender: int, hop: int, keys: np.ndarray) -> pa.Table:
        range_size = self._stride(hop) << _ADDRESS_BITS
        key_width = self._key_bytes(hop)
        payloads = {
            digit: (partition - digit * range_size)
            .view(np.uint8)
            .reshape(-1, 8)[:, :key_width]
            .tobytes()
            for digit, partition in self._by_digit(hop, keys).items()
        }
        return self._addressed(sender, hop, payloads)

    def _unpack(self, hop: int, messages: pa.Table) -> np.ndarray:
        payload = b"".join(messages["content"].to_pylist())
        key_width = self._key_bytes(hop)
        keys = np.frombuffer(payload, np.uint8).reshape(-1, key_width)
        return np.pad(keys, [(0, 0), (0, 8 - key_width)]).view("<i8").ravel()

    def _answer(
        self, hop: int, messages: pa.Table, is_candidate: np.ndarray
    ) -> pa.Table:
        end_offsets = np.cumsum(
            pc.binary_length(messages["content"]).to_numpy()
        ) // self._key_bytes(hop)
        flags_by_message = np.split(is_candidate, end_offsets[:-1])
        return build_responses(
            messages, (np.packbits(flags).tobytes() for flags in flags_by_message)
        )

    def _look_up(self, hop: int, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        sent_partitions = self._by_digit(hop, keys).values()
        candidate_keys = [
            partition[
                np.unpackbits(
                    np.frombuffer(flags, np.uint8), count=len(partition)
                ).view(bool)
            ]
            for partition, flags in zip(
                sent_partitions, get_ordered_responses(responses), strict=True
            )
        ]
        is_candidate = pc.is_in(
            keys, pa.array(np.concatenate([keys[:0], *candidate_keys]))
        )
        return is_candidate.to_numpy(zero_copy_only=False)


def estimate_counts(addresses: np.ndarray) -> np.ndarray:
    """Estimate each address's count as its minimum across `DEPTH` rows of counters."""
    width = COUNTERS_PER_ADDRESS * len(addresses)
    min_counts = np.full(len(addresses), len(addresses))
    for multiplier in _HASH_MULTIPLIERS:
        buckets = ((addresses.view(np.uint64) * multiplier >> 32) * width >> 32).view(
            np.int64
        )
        np.minimum(min_counts, np.bincount(buckets).take(buckets), out=min_counts)
    return min_counts


def _build_sparse_sketch(keys: np.ndarray) -> np.ndarray:
    """Sort the keys and keep at most two copies of each, which is enough to detect duplicates."""
    keys = np.sort(keys)
    return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
