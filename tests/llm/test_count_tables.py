"""Check distributed count aggregation and lookup against an in-memory Counter."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wattshed.llm.butterfly import BlockConfig
from wattshed.llm.count_tables import (
    CountTable,
    CountShards,
    DistinctKeys,
    found,
    decode_owned_counts,
)

HASHES = (
    st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@given(st.lists(HASHES))
def test_64_bit_keys_and_counts_round_trip_through_serialization(hashes):
    distinct = DistinctKeys(np.array(hashes, np.uint64))
    assert distinct.keys[distinct.own()].tolist() == hashes
    assert distinct.first.tolist() == [hashes.index(key) for key in sorted(set(hashes))]
    keys, (counts,) = CountTable.unpacked(
        CountTable(distinct.keys, distinct.sizes()[None] << 40).packed()
    )
    assert dict(zip(keys.tolist(), counts >> 40)) == Counter(hashes)


@pytest.mark.parametrize("shards", [CountShards(9, 1), CountShards(3, 2)], ids=str)
def test_lookup_returns_global_counts_and_one_owner_block_per_hash(spark, shards):
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(0, 1 << 64, 3000, np.uint64)
    blocks = [
        DistinctKeys(np.append(rng.choice(hash_pool, 500), hash_pool[0]))
        for _ in range(9)
    ]
    totals, parts = Counter(), []
    for block_id, block in enumerate(blocks):
        totals.update(dict(zip(block.keys.tolist(), block.sizes())))
        parts.append(
            shards.of_block(block_id, CountTable(block.keys, block.sizes()[None]))
        )
    hops = shards.send(spark.createDataFrame(pa.concat_tables(parts)))
    responses = shards.look_up(hops, shards.add_up(hops, [1]), [1]).toArrow()
    owned_keys = []
    for block_id, block in enumerate(blocks):
        (counts,), is_owner = found(responses.filter(pc.field("block") == block_id))
        assert counts.tolist() == [totals[key] for key in block.keys.tolist()]
        owned_keys += block.keys[is_owner].tolist()
    assert sorted(owned_keys) == sorted(totals)
    # No receiver gets more than `fan_out` rows, even for the hot key present in every block.
    assert {hop.count().agg({"count": "max"}).first()[0] for hop in hops} == {
        shards.fan_out
    }


@given(st.lists(HASHES), st.booleans())
def test_finds_first_occurrences_and_duplicates_with_either_sort_mode(hashes, in_runs):
    distinct = DistinctKeys(np.array(hashes, np.uint64), in_runs)
    assert distinct.first.tolist() == [hashes.index(key) for key in sorted(set(hashes))]
    assert sorted(distinct.repeated()) == [
        n for n, h in enumerate(hashes) if hashes.count(h) > 1
    ]


@pytest.mark.parametrize("shards", [CountShards(7, 1), CountShards(3, 2)], ids=str)
def test_counting_by_key_range_matches_global_counts(spark, shards):
    rng = np.random.default_rng(0)
    key_ranges = shards.key_ranges(2)
    hash_pool = rng.integers(0, 1 << 64, 900, np.uint64)
    boundary_keys = np.array(key_ranges, np.uint64)
    blocks = {
        n: DistinctKeys(np.append(rng.choice(hash_pool, 500), boundary_keys))
        for n in (0, 4, 63, 10**12)
    }
    totals, range_results = Counter(), []
    for block in blocks.values():
        totals.update(dict(zip(block.keys.tolist(), block.sizes())))
    for min_key, max_key in key_ranges:
        parts = [
            shards.of_block(
                block_id,
                CountTable(block.keys[in_range], block.sizes()[None, in_range]),
            )
            for block_id, block in blocks.items()
            for in_range in [(block.keys >= min_key) & (block.keys <= max_key)]
        ]
        hops = shards.send(spark.createDataFrame(pa.concat_tables(parts)))
        range_results.append(shards.tally(hops, [1]).toArrow())
    combined = pa.concat_tables(range_results)
    owned_counts = []
    stored_counts = []
    for block_id, block in blocks.items():
        counts = decode_owned_counts(
            combined.drop_null().filter(pc.field("block") == block_id)
        )
        owned_counts += zip(block.keys[counts > 0].tolist(), counts[counts > 0])
    for payload in combined.filter(pc.field("receiver").is_null())[
        "content"
    ].to_pylist():
        keys, (counts,) = CountTable.unpacked(payload)
        stored_counts += zip(keys.tolist(), counts)
    assert sorted(owned_counts) == sorted(totals.items())
    assert sorted(stored_counts) == sorted(
        entry for entry in totals.items() if entry[1] > 1
    )


def test_rows_and_bytes_per_block_stay_bounded_as_corpus_grows():
    keys = np.sort(np.random.default_rng(0).integers(0, 1 << 64, 10**6, np.uint64))
    for corpus_bytes in (10**9, 10**12, 10**14):
        parts = CountShards.for_bytes(corpus_bytes, BlockConfig()).of_block(
            5, CountTable.none_for(keys)
        )
        assert len(parts) <= BlockConfig().fan_out and parts.nbytes < 7 * len(keys)
