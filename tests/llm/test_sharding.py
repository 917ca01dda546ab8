import math
import re
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, collect_tuples
from wattshed.errors import SettingsError
from wattshed.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)

ROWS = [
    *((n // 2, f"text {n}", "aa") for n in range(200)),
    *[(7, "copy", "aa")] * 100,
    *EDGE_CASE_ROWS,
]
SHARD_ASSIGNMENT_COLUMNS = ("doc_id", "text", "row_number", "shard", "slot")


@pytest.fixture(scope="module")
def sharded(spark):
    return assign_shards(create_documents_df(spark, ROWS), 24)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(col("id")))
    original, permuted, restored = zip(
        *collect_tuples(permuted_df.withColumn("back", permutation.inverse(col("to"))))
    )
    assert sorted(permuted) == list(range(size))
    assert restored == original


def reference_feistel_position(index: int, size: int, seed: int) -> int:
    """Permute an index with an eight-round Feistel network, cycle walking until it is in range.

    The network's domain is the smallest perfect square greater than or equal to `size`.
    """
    modulus = math.ceil(math.sqrt(size))
    while True:
        left, right = divmod(index, modulus)
        for round_index in range(8):
            round_hash = 42
            for fmt, value in (("<i", seed), ("<i", round_index), ("<q", right)):
                round_hash = xxh64_intdigest(struct.pack(fmt, value), round_hash)
            (signed_hash,) = struct.unpack("<q", struct.pack("<Q", round_hash))
            left, right = right, (left + signed_hash) % modulus
        if (index := left * modulus + right) < size:
            return index


@pytest.mark.parametrize("size", [17, 1025])
def test_permutation_matches_reference_feistel_with_cycle_walking(spark, size):
    permuted_df = spark.range(size).withColumn(
        "to", FeistelPermutation(size, 3).forward(col("id"))
    )
    assert dict(collect_tuples(permuted_df)) == {
        n: reference_feistel_position(n, size, 3) for n in range(size)
    }


def test_permutation_is_exact_beyond_double_precision(spark):
    size = 2**54 + 1
    permutation = FeistelPermutation(size)
    restored_id = permutation.inverse(permutation.forward(col("id")))
    assert spark.range(size - 50, size).where(restored_id != col("id")).isEmpty()


def test_every_row_gets_one_slot_and_shards_are_balanced_and_contiguous(sharded):
    assert Counter(collect_tuples(sharded, "doc_id", "text", "lang")) == Counter(ROWS)
    positions = [
        slot * 24 + shard for shard, slot in collect_tuples(sharded, "shard", "slot")
    ]
    assert sorted(positions) == list(range(len(ROWS)))
    assert set(collect_tuples(sharded, "row", "number", "position", "`a.b`")) == {
        ("mine",) * 4
    }


def test_row_numbers_follow_id_order_and_slots_are_shuffled(sharded):
    sorted_rows = sorted(collect_tuples(sharded, "row_number", "doc_id", "slot"))
    ids = [-1 if doc_id is None else doc_id for _, doc_id, _ in sorted_rows]
    assert ids == sorted(ids)
    assert abs(sharded.corr("row_number", "slot")) < 0.2


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark, sharded):
    repartitioned_df = create_documents_df(spark, ROWS[::-1]).repartition(5)
    expected = set(collect_tuples(sharded, *SHARD_ASSIGNMENT_COLUMNS))
    assert (
        set(
            collect_tuples(
                assign_shards(repartitioned_df, 24), *SHARD_ASSIGNMENT_COLUMNS
            )
        )
        == expected
    )
    assert (
        len(
            set(
                collect_tuples(
                    assign_shards(repartitioned_df, 24, seed=1),
                    *SHARD_ASSIGNMENT_COLUMNS,
                )
            )
            & expected
        )
        < 10
    )


def test_row_number_can_be_computed_from_shard_and_slot(sharded):
    computed_row_number = row_number_at(col("shard"), col("slot"), 24, len(ROWS))
    assert sharded.where(computed_row_number == col("row_number")).count() == len(ROWS)


def test_query_plan_has_no_python_udfs(sharded, capsys):
    sharded.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_shard_files_are_sorted_by_slot(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(-(-len(ROWS) // 24)))


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 24).isEmpty()
    with pytest.raises(SettingsError):
        assign_shards(create_documents_df(spark, []), 0)
