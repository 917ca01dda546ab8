"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance join.

Two fingerprints are within a given Hamming distance if and only if they can reach a common variant
by each flipping up to half that many bits. Each fingerprint is exploded into its variants, and a
shuffle on the variant co-locates every close pair. Fingerprints are deduplicated first, which bounds
the number of rows per variant, so the shuffle has no hot keys regardless of the input.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    call_function,
    coalesce,
    col,
    count,
    every,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from wattshed.errors import SettingsError
from wattshed.llm import text
from wattshed.llm.groups import find_connected_components
from wattshed.operators.columns import union_all
from wattshed.operators.joins import materialize_lookup
from wattshed.sources.folders import checkpoint

BITS = 64
MAX_DISTANCE = 16
VARIANTS_PER_TASK = 3_000_000

_FLIP_BITS = 7
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the minimum id in the connected component. Null texts and texts with no words
    have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null
    id are linked too; `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input gives empty output. Each text is fingerprinted in a single
    task, with time and memory that grow with its length.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise SettingsError(
            f"a shingle needs a word, and the distance must be from 0 to {MAX_DISTANCE}"
        )
    fingerprints_df = checkpoint(
        docs.select(
            "doc_id", simhash_fingerprint(col("text"), shingle_words).alias("node")
        )
    )
    nodes_df = checkpoint(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    connected_df = find_connected_components(
        nodes_df, find_hamming_links(nodes_df, max_distance)
    )
    components_df = nodes_df.join(connected_df, "node", "left").select(
        "node", coalesce("component_id", "first_id").alias("component_id")
    )
    return fingerprints_df.join(materialize_lookup(components_df), "node").select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the rows of `docs` with the minimum id in each near-duplicate group, with all columns.

    Documents are identified by `doc_id`; rows with the same id and text are deduplicated. Rows with
    a null id cannot be distinguished from their near duplicates, so only exact duplicate texts are
    dropped among them. The near-duplicate filter shuffles the texts only if there are too many
    duplicate ids to broadcast.
    """
    groups_df = simhash_groups(docs, shingle_words, max_distance)
    is_duplicate = coalesce(every(col("doc_id") != col("component_id")), lit(False))
    id_stats_df = groups_df.groupBy(col("doc_id").alias("id")).agg(
        is_duplicate.alias("is_copy"), count("*").alias("n_rows")
    )
    flagged_ids_df = checkpoint(
        id_stats_df.filter(col("is_copy") | (col("n_rows") > 1))
    )

    def join_on_id(ids_df: DataFrame, how: str) -> DataFrame:
        lookup_df = materialize_lookup(ids_df.select("id"))
        return docs.join(lookup_df, docs["doc_id"].eqNullSafe(lookup_df["id"]), how)

    unique_df = join_on_id(flagged_ids_df, "left_anti")
    repeated_ids_df = flagged_ids_df.filter(~col("is_copy"))
    if repeated_ids_df.isEmpty():
        return unique_df
    return unique_df.union(
        join_on_id(repeated_ids_df, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def simhash_fingerprint(texts: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of each full text, as a long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each word shingle is joined with
    spaces and hashed with XXH64 (seed 42). A text with fewer than `shingle_words` words forms a
    single shingle. A fingerprint bit is set if it is set in more than half of the shingle hashes.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return text.text_udf(compute, "long")(make_valid_utf8(texts))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = text.split_on_whitespace(pc.ascii_lower(texts))
    n_remaining = words.counts[words.owner] - words.position
    shingle_starts = np.flatnonzero(
        (n_remaining >= shingle_words) | (words.position == 0)
    )
    word_indices = (
        pa.array(
            words.index.take(shingle_starts + offset, mode="clip"),
            mask=n_remaining[shingle_starts] <= offset,
        )
        for offset in range(shingle_words)
    )
    space = pa.scalar(b" ", pa.large_binary())
    shingles = pc.binary_join_element_wise(
        *map(words.distinct.take, word_indices), space, null_handling="skip"
    )
    hash_bytes = text.hash_strings(shingles, seed=42).view(np.uint8).reshape(-1, 8)

    fingerprint_bytes = np.zeros((len(texts), 8), np.uint8)
    bin_offsets = words.owner[shingle_starts] * 256
    for byte_index in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(texts)
        )
        votes = histogram.reshape(-1, 256) @ (2 * _BYTE_TO_BITS - 1)
        fingerprint_bytes[:, byte_index] = np.packbits(votes > 0)
    return pa.array(fingerprint_bytes.reshape(-1).view(np.int64))


def find_hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`node`, `neighbour`) connecting distinct `node` values within `max_distance`.

    Each fingerprint emits its Hamming ball: all variants within radius `max_distance // 2`. An odd
    distance requires one extra flip. One of the two fingerprints has a 1 in the majority of the
    differing bits, so it is enough to also emit the variants at radius + 1 that only clear bits.

    All fingerprints that share a variant are within `max_distance` of its hub, the minimum
    fingerprint whose ball contains it. Linking each one only to the hub yields the same connected
    components as linking all pairs.
    """
    radius = max_distance // 2
    n_variants = sum(math.comb(BITS, n_flips) for n_flips in range(radius + 1))
    n_variants += max_distance % 2 * math.comb(BITS // 2, radius + 1)
    n_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        fingerprints.count() * n_variants // VARIANTS_PER_TASK,
    )
    nodes_df = fingerprints.select("node").repartition(n_partitions, "node")
    ball_df = union_all(
        _generate_variants(nodes_df, n_flips) for n_flips in range(radius + 1)
    )
    probes_df = (
        ball_df.union(_generate_variants(nodes_df, radius + 1, only_clear=True))
        if max_distance % 2
        else ball_df
    )

    def repartition_by_variant(variants_df: DataFrame) -> DataFrame:
        flips = (
            shiftright("flips", _FLIP_BITS * n) % (1 << _FLIP_BITS)
            for n in range(radius + 1)
        )
        masks = (when(flip > 0, _bit_mask(flip - 1)).otherwise(0) for flip in flips)
        node = reduce(lambda acc, mask: acc.bitwiseXOR(mask), masks, col("variant"))
        return variants_df.repartition(n_partitions, "variant").select(
            "variant", node.alias("node")
        )

    hubs_df = (
        repartition_by_variant(ball_df)
        .groupBy("variant")
        .agg(F.min("node").alias("hub"))
    )
    return (
        repartition_by_variant(probes_df)
        .join(hubs_df.hint("shuffle_hash"), "variant")
        .filter(bit_count(col("node").bitwiseXOR(col("hub"))).between(1, max_distance))
        .select(
            greatest("node", "hub").alias("node"),
            least("node", "hub").alias("neighbour"),
        )
        .distinct()
    )


def _generate_variants(
    nodes_df: DataFrame, n_flips: int, only_clear: bool = False
) -> DataFrame:
    """Generate every `variant` that differs from a node in exactly `n_flips` bits, with its `flips`.

    `flips` packs the 1-based positions of the flipped bits into a long. The node can be recovered
    from it, and it takes a quarter as many shuffle bytes as the node.
    """
    variants_df = nodes_df.select(
        col("node").alias("variant"), lit(0).cast("long").alias("flips")
    )
    variant = col("variant")
    flips = col("flips")
    bit = col("bit")
    can_flip = bit >= flips % (1 << _FLIP_BITS)
    if only_clear:
        can_flip &= bit_get(variant, bit) == 1
    for _ in range(n_flips):
        variants_df = (
            variants_df.withColumn("bit", explode(sequence(lit(0), lit(BITS - 1))))
            .filter(can_flip)
            .select(
                variant.bitwiseXOR(_bit_mask(bit)),
                shiftleft(flips, _FLIP_BITS) + bit + 1,
            )
            .toDF("variant", "flips")
        )
    return variants_df


def _bit_mask(bit: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))
