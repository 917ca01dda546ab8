import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import find_connected_components
from tests.llm.corpus import collect_tuples, with_conflicting_columns
from wattshed.errors import SettingsError
from wattshed.llm import embedding_dedup
from wattshed.llm.embedding_dedup import (
    CollisionSearch,
    SortedProjections,
    assign_to_tiles,
    cluster_embeddings,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((90, 16)))
    vectors += [
        rotate_to_cosine(vectors[n], 0.98 + (-1) ** n * 1e-9, rng) for n in range(60)
    ]
    vectors += [rotate_to_cosine(vectors[70], 0.99, rng) for _ in range(60)] + [
        vectors[70]
    ] * 30
    for _ in range(8):
        vectors.append(rotate_to_cosine(vectors[-1], 0.985, rng))
    valid_rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    edge_cases = [
        *((vector, 1) for vector in invalid_vectors),
        *(
            (vector, 1)
            for vector in ([1e300, 1e300], [1e-300, 1e-300], [1.0, 0.0], [1.0, -0.0])
        ),
        *((valid_rows[0][1], label) for label in (2, None, None)),
    ]
    return [
        *valid_rows,
        valid_rows[80],
        (None, *valid_rows[0][1:]),
        *((1000 + n, *row) for n, row in enumerate(edge_cases)),
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {
        n: np.array(vector) / math.hypot(*vector)
        for n, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, label, vector, *(vector or ()))
        and 0 < math.hypot(*vector) < math.inf
    }
    blocking_keys = {n: (rows[n][2], len(unit)) for n, unit in unit_vectors.items()}
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if blocking_keys[a] == blocking_keys[b]
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (rows[n][0], degrees[n], min_id, rows[n][0] == min_id)
        for component in find_connected_components(range(len(rows)), edges)
        for min_id in [min(rows[n][0] for n in component)]
        for n in component
    ]


@pytest.mark.parametrize(
    "search",
    [CollisionSearch(block_rows=64), CollisionSearch(block_rows=48, max_blocks=2)],
    ids=["in tiles", "in cells"],
)
def test_link_counts_and_clusters_match_brute_force(spark, rows, search):
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert Counter(collect_tuples(cluster_embeddings(vectors_df, search))) == Counter(
        brute_force_dedup(rows)
    )


@pytest.mark.parametrize(
    "listing_cost", [0, 4, 1000], ids=["listed", "mixed", "tested"]
)
def test_sorted_projection_collision_counts_match_brute_force(
    monkeypatch, listing_cost
):
    monkeypatch.setattr(embedding_dedup, "_LISTING_COST", listing_cost)
    monkeypatch.setattr(embedding_dedup, "_VISITS_AT_ONCE", 300)
    queries, targets = np.random.default_rng(1).integers(-9, 9, (2, 12, 40)) / 4
    expected = (np.abs(queries[:, :, None] - targets[:, None, :]) <= 0.5).sum(axis=0)
    for min_collisions in (1, 4):
        actual = np.zeros_like(expected)
        for query, target, counts in SortedProjections(targets, 0.5).collisions(
            queries, min_collisions
        ):
            actual[query, target] += counts
        assert (actual == np.where(expected >= min_collisions, expected, 0)).all()


def random_unit_vectors(n_vectors: int) -> np.ndarray:
    vectors = np.random.default_rng(n_vectors).standard_normal((n_vectors, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def create_single_label_df(spark, vectors: np.ndarray):
    offsets = np.arange(len(vectors) + 1) * vectors.shape[1]
    embeddings = pa.ListArray.from_arrays(offsets, vectors.ravel())
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": embeddings})
    return spark.createDataFrame(table).withColumn("label", lit(1))


def get_tile_sizes(spark, vectors: np.ndarray, search: CollisionSearch) -> list[int]:
    distinct_df = create_single_label_df(spark, vectors).withColumns(
        {"node": col("vec_id"), "n_copies": lit(1), "n_dimensions": lit(64)}
    )
    tiles_df = (
        assign_to_tiles(distinct_df, search)
        .groupBy("band", "cell", "low", "high")
        .count()
    )
    return [tile["count"] for tile in tiles_df.collect()]


def test_candidates_per_query_stay_bounded_with_10x_vectors():
    search = CollisionSearch()

    def count_candidates_per_query(n_vectors: int) -> float:
        projections = search.project(
            random_unit_vectors(n_vectors), search.cuts_for(n_vectors)
        ).T
        _, sizes = SortedProjections(projections, search.window).windows(projections)
        return (sizes - 1).sum() / n_vectors

    baseline = count_candidates_per_query(3_000)
    scaled = count_candidates_per_query(30_000)
    assert scaled < 2 * baseline and scaled < search.n_projections


def test_shuffle_replication_stays_bounded_with_10x_label_size(spark):
    search = CollisionSearch(block_rows=128)
    small_sizes, large_sizes = (
        get_tile_sizes(spark, random_unit_vectors(n), search) for n in (1_600, 16_000)
    )
    small_replication = sum(small_sizes) / 1_600
    large_replication = sum(large_sizes) / 16_000
    assert large_replication < 1.5 * small_replication and large_replication < 18
    assert max(large_sizes) <= 2.5 * search.block_rows


def test_label_with_many_near_duplicates_is_split_across_tiles(spark):
    vectors = random_unit_vectors(3_000)
    search = CollisionSearch(tile_pairs=50_000)
    assert get_tile_sizes(spark, vectors, search) == [3_000]
    vectors[:1_000] = vectors[-1] + vectors[:1_000] / 100
    assert len(get_tile_sizes(spark, vectors, search)) >= 10


def test_finds_pairs_at_similarity_threshold_across_many_cells(spark):
    rng = np.random.default_rng(3)
    vectors = random_unit_vectors(4_000)
    neighbours = [
        rotate_to_cosine(vectors[n], 0.98 + (-1) ** n * 1e-9, rng) for n in range(1_000)
    ]
    vectors_df = create_single_label_df(spark, np.vstack([vectors, neighbours]))
    linked_df = cluster_embeddings(vectors_df, CollisionSearch(block_rows=320)).filter(
        "n_links > 0"
    )
    assert Counter(collect_tuples(linked_df)) == Counter(
        (n + id_offset, 1, n, id_offset == 0)
        for n in range(0, 1_000, 2)
        for id_offset in (0, 4_000)
    )


@pytest.mark.parametrize("n_cuts", [0, 8])
def test_collision_threshold_meets_target_recall_and_rejects_distant_pairs(n_cuts):
    rng = np.random.default_rng(2)

    def estimate_pass_rate(cosine: float) -> float:
        passed = []
        for seed in range(600):
            search = CollisionSearch(recall=0.9, window_deviations=1.5, seed=seed)
            vector = rotate_to_cosine(rng.standard_normal(16), 1.0, rng)
            a, b = search.project(
                np.array([vector, rotate_to_cosine(vector, cosine, rng)]), n_cuts
            )
            passed.append(
                (np.abs(a - b) <= search.window).sum() >= search.min_collisions(n_cuts)
            )
        return np.mean(passed)

    assert 0.88 < estimate_pass_rate(0.98) < 0.97
    assert estimate_pass_rate(0.8) == 0


def test_handles_empty_input_and_rejects_unreachable_recall(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).isEmpty()
    with pytest.raises(SettingsError, match="cannot reach"):
        CollisionSearch(n_projections=1)
