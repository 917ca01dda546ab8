import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.helpers import find_connected_components
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    collect_tuples,
)
from wattshed.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    simhash_groups,
)

ROWS = [
    *((n, generate_prose(n), "aa") for n in range(20, 40)),
    *((n, generate_prose(25).upper(), "aa") for n in range(100, 130)),
    (5, f"{LONG_TEXT} and one more line", "aa"),
    *EDGE_CASE_ROWS,
]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_groups(fingerprints: set[int], max_distance: int) -> list[list[int]]:
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    return find_connected_components(
        map(signed, fingerprints), [tuple(map(signed, pair)) for pair in close_pairs]
    )


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text, _ in ROWS]
    rows = [
        (row[0], signed(fingerprint)) for row, fingerprint in zip(ROWS, fingerprints)
    ]
    component_by_fingerprint = {
        fingerprint: (
            min(
                doc_id
                for doc_id, doc_fingerprint in rows
                if doc_fingerprint in group and doc_id is not None
            )
            if any(
                doc_fingerprint in group and doc_id is not None
                for doc_id, doc_fingerprint in rows
            )
            else None
        )
        for group in brute_force_groups(set(fingerprints), 3)
        for fingerprint in group
    }
    return [
        (doc_id, fingerprint, component_by_fingerprint[fingerprint])
        for doc_id, fingerprint in rows
    ]


def test_fingerprints_and_groups_match_brute_force(spark, expected):
    assert Counter(
        collect_tuples(simhash_groups(create_documents_df(spark, ROWS)))
    ) == Counter(expected)
    components = {doc_id: component for doc_id, _, component in expected}
    assert (components[129], components[9009], components[9002]) == (25, 5, 9000)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_link_components_match_brute_force(spark, distance):
    rng, fingerprints = Random(distance), {0, 0b111 << 61, 2**64 - 1, 2**64 - 8}
    for n_flips in [1, 2, 3, 3, 3, 4, 5] * 6:
        base_fingerprint = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), n_flips)) for _ in range(2)
        )
        fingerprints |= {
            base_fingerprint,
            *(base_fingerprint ^ mask for mask in flip_masks),
        }
    nodes_df = spark.createDataFrame(
        [(signed(fingerprint),) for fingerprint in fingerprints], "node long"
    )
    links = collect_tuples(find_hamming_links(nodes_df, distance))
    assert len(set(links)) == len(links)
    assert find_connected_components(
        map(signed, fingerprints), links
    ) == brute_force_groups(fingerprints, distance)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, expected):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_rows = {
        row
        for row, (doc_id, _, component) in zip(ROWS, expected)
        if doc_id in (component, None)
    }
    assert Counter(
        collect_tuples(deduplicated_df, "doc_id", "text", "lang")
    ) == Counter(expected_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
