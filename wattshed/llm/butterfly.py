"""Route keys from each block of texts to the shards that own them, and route responses back.

One row per key would make the shuffle many times larger than the corpus, so each row is a message
that batches all of a block's keys for one receiver. There are as many shards as blocks. To keep the
row count from growing quadratically with that number, a block sends at most `fan_out` messages.
With more shards than that, messages are merged and split again at intermediate hops, as in a
butterfly network. This also bounds the skew caused by a hot key that occurs in every block.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from wattshed.errors import SettingsError

# Schema shared by requests to a receiver and the receiver's responses.
MESSAGE_SCHEMA = "sender long, receiver long, content binary"
# Bytes that each row adds to the size of a block, on top of its text.
ROW_OVERHEAD_BYTES = 32

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"sender": pa.int64(), "receiver": pa.int64(), "content": pa.binary()}
)


@dataclass(frozen=True)
class BlockConfig:
    """Partitioning settings, which never affect results.

    A task holds about `block_bytes` of text at a time and sends its keys in at most `fan_out`
    rows. With the defaults, routing keys takes one shuffle for 48 GB of text and two for 384 TB.
    """

    block_bytes: int = 6 << 20
    fan_out: int = 8192

    def __post_init__(self) -> None:
        if self.block_bytes < 1 or self.fan_out < 2:
            raise SettingsError("a block needs a size, and at least two receivers")


@dataclass(frozen=True)
class ButterflyNetwork:
    """A routing network of `n_hops` shuffles, each of which splits the keys `fan_out` ways."""

    fan_out: int
    n_hops: int

    @classmethod
    def for_bytes(cls, n_bytes: int, blocking: BlockConfig) -> Self:
        """Build the network with the fewest hops that has enough blocks for `n_bytes` of text."""
        n_blocks = math.ceil(n_bytes / blocking.block_bytes)
        n_hops = next(
            hops for hops in itertools.count(1) if blocking.fan_out**hops >= n_blocks
        )
        return cls(
            next(
                fan_out for fan_out in itertools.count(1) if fan_out**n_hops >= n_blocks
            ),
            n_hops,
        )

    @classmethod
    def for_texts(cls, docs_df: DataFrame, blocking: BlockConfig) -> Self:
        """Measure the `text` column and build a network for that size with `for_bytes`."""
        row_bytes = zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES
        return cls.for_bytes(docs_df.agg(F.sum(row_bytes)).first()[0] or 0, blocking)

    @property
    def n_blocks(self) -> int:
        """Number of blocks the texts are partitioned into, which is also the number of shards."""
        return self.fan_out**self.n_hops

    def deal(self, docs_df: DataFrame, *key_cols: object) -> GroupedData:
        """Hash-partition rows on `key_cols` and group by `block`. All passes reuse this shuffle."""
        block = pmod(xxhash64(*key_cols), lit(self.n_blocks))
        return docs_df.withColumn("block", block).repartition("block").groupBy("block")

    def _stride(self, hop: int) -> int:
        """Return the number of shards reachable from each receiver at `hop`."""
        return self.fan_out ** (self.n_hops - 1 - hop)

    def _addressed(
        self, sender: int, hop: int, payloads: Mapping[int, bytes]
    ) -> pa.Table:
        """Build messages from payloads keyed by this hop's digit of the destination shard ID.

        The receiver ID is the sender's node ID with that digit substituted. A block may have any
        ID; its node ID is that value modulo `n_blocks`.
        """
        stride = self._stride(hop)
        node_id = sender % self.n_blocks
        receivers = [
            node_id + (digit - node_id // stride % self.fan_out) * stride
            for digit in payloads
        ]
        return pa.table(
            [[sender] * len(payloads), receivers, [*payloads.values()]],
            schema=_MESSAGE_ARROW_SCHEMA,
        )

    def _forward(
        self, messages_df: DataFrame, forward_fn: Callable[[int, pa.Table], pa.Table]
    ) -> list[GroupedData]:
        """Route messages to the shards and return each hop's messages, grouped by receiver.

        `forward_fn` converts one receiver's messages into the messages for the next hop.
        """

        def forward_hop(hop: int) -> DataFrame:
            return messages_by_hop[hop].applyInArrow(
                lambda messages: forward_fn(hop, messages), MESSAGE_SCHEMA
            )

        messages_by_hop = [messages_df.repartition("receiver").groupBy("receiver")]
        for hop in range(self.n_hops - 1):
            messages_by_hop.append(
                forward_hop(hop).repartition("receiver").groupBy("receiver")
            )
        return messages_by_hop

    def _backward(
        self,
        messages_by_hop: list[GroupedData],
        responses_df: DataFrame,
        backward_fn: Callable[[int, pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Route the shards' responses back to the requesting `block` along the request path."""

        def backward_hop(hop: int, downstream_df: DataFrame) -> DataFrame:
            cogrouped = messages_by_hop[hop].cogroup(downstream_df.groupBy("sender"))
            return cogrouped.applyInArrow(
                lambda messages, responses: backward_fn(hop, messages, responses),
                MESSAGE_SCHEMA,
            )

        for hop in reversed(range(self.n_hops - 1)):
            responses_df = backward_hop(hop, responses_df)
        return responses_df.withColumnRenamed("sender", "block").repartition("block")


def build_responses(messages: pa.Table, payloads: Iterable[bytes]) -> pa.Table:
    """Build one response per message, keeping its sender and receiver."""
    return pa.table(
        [messages["sender"], messages["receiver"], list(payloads)],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def get_ordered_responses(responses: pa.Table) -> list[bytes]:
    """Return the payloads of the responses to one sender, ordered by receiver."""
    return responses.sort_by("receiver")["content"].to_pylist()
