"""Compare mined triplets with a brute-force reference implementation. All vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_tuples, with_conflicting_columns
from wattshed.errors import DataQualityError, SettingsError
from wattshed.llm import gnat, hard_negatives
from wattshed.llm.hard_negatives import MiningConfig, TreeConfig, mine_hard_negatives

SMALL_TREE = TreeConfig(degree=4, leaf_rows=8, block_rows=150, batch_anchors=40)


def table(spark, rows: list[tuple], label_type: str = "int"):
    schema = f"vec_id long, embedding array<double>, label {label_type}"
    return with_conflicting_columns(
        spark.createDataFrame(rows, schema).coalesce(3)
    ).withColumns(
        dict.fromkeys(
            ["vector", "subtree", "rank", "anchor_id", "is_anchor"], lit("mine")
        )
    )


def collect_mined_triplets(
    spark, rows: list[tuple], *args, anchor_stride: int = 10, **kwargs
) -> list[tuple]:
    is_anchor = col("vec_id") % anchor_stride == 0
    return sorted(
        collect_tuples(
            mine_hard_negatives(table(spark, rows, **kwargs), is_anchor, *args)
        )
    )


def reference_triplets(
    rows: list[tuple], config: MiningConfig = MiningConfig(), anchor_stride: int = 10
) -> list[tuple]:
    valid_rows = sorted(
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label) and None not in vector
        if all(map(math.isfinite, vector))
    )
    by_id = {vec_id: rest for vec_id, *rest in reversed(valid_rows)}
    triplets = []
    for anchor in (vec_id for vec_id in by_id if vec_id % anchor_stride == 0):
        label, query = by_id[anchor]
        scores = {
            i: sum(a * b for a, b in zip(query, row[1])) for i, row in by_id.items()
        }
        ranked_ids = sorted(set(scores) - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked_ids if by_id[i][0] == label][
            : config.n_positives
        ]:
            low, high = (
                scores[positive] * p for p in (config.min_percent, config.max_percent)
            )
            negatives = [
                i
                for i in ranked_ids
                if by_id[i][0] != label and low <= 100 * scores[i] <= high
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(negatives[: config.n_negatives], 1)
            ]
    return sorted(triplets)


def generate_clustered_vectors(
    n_rows: int, spread: float, n_dimensions: int = 16, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres, noise = (
        rng.standard_normal((count, n_dimensions)) for count in (12, n_rows)
    )
    points = rng.choice(centres, n_rows) + spread * noise
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def to_labelled_rows(vectors: np.ndarray) -> list[tuple]:
    return [
        (vec_id, vector, vec_id % 3)
        for vec_id, vector in enumerate(vectors.tolist(), -50)
    ]


def admit_all(query_indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.ones((len(query_indices), len(rows)), bool)


def test_score_window_bounds_are_inclusive(spark):
    scores = {
        1: (10, "cat"),
        2: (11, "dog"),
        3: (10, "dog"),
        4: (8, "fox"),
        5: (7, "dog"),
    }
    rows = [(i, [score + 0.9, 5.0], label) for i, (score, label) in scores.items()]
    rows += [(0, [1.0, 0.5], "cat"), (6, [8.0, -9.0], "dog"), (7, [-3.0, 0.0], "cat")]
    assert collect_mined_triplets(
        spark, rows, MiningConfig(scale=1), label_type="string"
    ) == [(0, 1, 1, 3, 10, 10), (0, 1, 2, 4, 10, 8), (0, 1, 3, 6, 10, 8)]


@pytest.mark.parametrize(
    ("vectors", "mining", "shape"),
    [
        (generate_clustered_vectors(900, 0.1), MiningConfig(), SMALL_TREE),
        (
            generate_clustered_vectors(900, 9.0) * np.linspace(0.01, 9, 900)[:, None],
            MiningConfig(),
            TreeConfig(),
        ),
        (
            generate_clustered_vectors(600, 1.0, n_dimensions=3),
            MiningConfig(7, 3, 50, 95, scale=3),
            SMALL_TREE,
        ),
        (generate_clustered_vectors(300, 1.0) * 4e6, MiningConfig(), SMALL_TREE),
    ],
    ids=["clusters", "uneven lengths", "ties", "beyond doubles"],
)
def test_triplets_match_brute_force(spark, vectors, mining, shape):
    rows = to_labelled_rows(vectors)
    assert (
        collect_mined_triplets(spark, rows, mining, shape)
        == reference_triplets(rows, mining)
        != []
    )


def test_handles_edge_case_rows_and_many_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(600, 0.5, n_dimensions=4)
    vectors[100:300] = vectors[0]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0],
        [None, 1.0],
        [math.nan],
        [-math.inf, 1.0],
        [0.5] * 9,
    ]
    rows = to_labelled_rows(vectors) + [
        (1000 + 10 * n, vector, 1) for n, vector in enumerate(edge_cases)
    ]
    rows += [
        (None, [1.0] * 4, 1),
        (2000, [1.0] * 4, None),
        *rows[:30],
        (20, [2.0] * 4, 0),
    ]
    assert collect_mined_triplets(
        spark, rows, MiningConfig(), SMALL_TREE
    ) == reference_triplets(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0], 0), (2, [1.0], 1)],
        [(0, [1.0], 0), (1, [1.0], 1)],
        [(0, [], 0), (1, [], 0)],
    ],
    ids=["no row", "no anchor", "no positive", "no negative"],
)
def test_returns_no_triplets_for_insufficient_rows(spark, rows):
    assert collect_mined_triplets(spark, rows) == []


def test_rejects_invalid_config_and_score_overflow(spark):
    for make_config in (
        lambda: MiningConfig(0),
        lambda: MiningConfig(min_percent=101),
        lambda: TreeConfig(1),
    ):
        with pytest.raises(SettingsError):
            make_config()
    with pytest.raises(DataQualityError, match="too long"):
        collect_mined_triplets(spark, [(0, [1e30], 0)])


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 5),
    st.sampled_from([1, 4, 300]),
    st.integers(1, 6),
)
def test_tree_search_returns_top_k_within_score_window(seed, n_dimensions, max_abs, k):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dimensions)) for n in (300, 20)
    )
    scores = queries @ vectors.T
    low, high = np.sort(scores[:, :2], axis=1).T
    expected = []
    for n, query_scores in enumerate(scores):
        in_window = [
            row
            for row in np.argsort(-query_scores, stable=True)
            if low[n] <= query_scores[row] <= high[n]
        ]
        expected += [(n, row, query_scores[row]) for row in in_window[:k]]
    actual = gnat.GnatTree(vectors, 3, 5).search(
        gnat.ScoreWindows(queries, low, high), k, admit_all
    )
    assert list(zip(*actual)) == expected


@settings(max_examples=50, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([1, 4, 300, 10**8]))
def test_windows_of_same_query_reuse_scores_and_match_separate_searches(seed, max_abs):
    rng = np.random.default_rng(seed)
    vectors, queries = (rng.integers(-max_abs, max_abs + 1, (n, 6)) for n in (300, 12))
    query_indices = np.repeat(np.arange(len(queries)), rng.integers(0, 8, len(queries)))
    bounds = (queries @ vectors.T)[
        query_indices[:, None], rng.integers(0, 300, (len(query_indices), 2))
    ]
    low, high = np.sort(bounds, axis=1).T
    tree = gnat.GnatTree(vectors, 3, 5)
    shared_results = tree.search(
        gnat.ScoreWindows(queries, low, high, query_indices), 3, admit_all
    )
    assert tree.n_scored <= len(queries) * len(vectors)
    separate_results = tree.search(
        gnat.ScoreWindows(queries[query_indices], low, high), 3, admit_all
    )
    assert list(zip(*shared_results)) == list(zip(*separate_results))


@pytest.mark.parametrize(
    "window", [(0.9, 1.1), (-1.1, -0.9)], ids=["too far", "too near"]
)
def test_inner_and_outer_distance_bounds_prune_subtrees(window):
    vectors = np.floor(
        256 * generate_clustered_vectors(6000, 0.05, n_dimensions=64)
    ).astype(np.int64)
    low, high = (np.full(100, int(fraction * 256**2)) for fraction in window)
    tree = gnat.GnatTree(vectors, 16, 64)
    windows = gnat.ScoreWindows(vectors[:100] * np.sign(low[0]), low, high)
    assert len(tree.search(windows, 5, admit_all)[0]) == 500
    assert tree.n_scored < 0.15 * 100 * len(vectors)


def test_root_routes_anchors_to_few_blocks_of_bounded_size(spark, monkeypatch):
    vectors = generate_clustered_vectors(1800, 0.05)
    calls = []
    original_visits = hard_negatives._Index.visits
    vectors[:600] = vectors[-1]

    def spy_visits(index, anchors):
        calls.append((index, original_visits(index, anchors)))
        return calls[-1][1]

    monkeypatch.setattr(hard_negatives._Index, "visits", spy_visits)
    vectors_df = table(spark, to_labelled_rows(vectors))
    mine_hard_negatives(
        vectors_df, col("vec_id").between(1000, 1099), shape=TreeConfig(block_rows=100)
    )
    index = calls[0][0]
    block_sizes = [
        size
        for (size,) in collect_tuples(
            index.rows.groupBy("subtree", "block").count(), "count"
        )
    ]
    assert max(block_sizes) < 150
    assert all(
        visits_df.count() < 0.25 * 100 * len(block_sizes) for _, visits_df in calls
    )
