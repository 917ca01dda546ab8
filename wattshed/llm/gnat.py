"""A geometric near-neighbour access tree (GNAT; Brin, 1995) over one block of integer vectors.

Each node partitions its members by nearest split point and stores the range of distances from every
split point to every subtree. By the triangle inequality, a query's distance to one split point then
bounds its distance to all members of each sibling subtree.

The inner product is not a metric, so vectors are lifted onto a sphere by adding one coordinate.
There, a higher score means a smaller distance, and a score window is an annulus around the query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

# Scores must lie strictly between -SCORE_LIMIT and SCORE_LIMIT, which mark an unbounded window.
SCORE_LIMIT = 1 << 62
# Number of candidates sampled per split point for farthest-point selection.
CANDIDATES_PER_POINT = 3

# Annuli are widened by this tolerance, relative to the sphere's size, to safely cover rounding error.
_DISTANCE_TOLERANCE = 1e-5
_MAX_EXACT_DOUBLE_INT = 1 << 52


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row as a double."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def lift_to_sphere(vectors: np.ndarray, squared_radius: float) -> np.ndarray:
    """Append a coordinate that places each vector on a sphere with the given squared radius."""
    extra_coords = np.sqrt(np.maximum(squared_radius - squared_norms(vectors), 0))
    return np.column_stack([vectors, extra_coords])


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the rows of `left` and `right`."""
    squared_distances = (
        squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def select_farthest_points(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct candidates by greedy farthest-point sampling."""
    selected = []
    min_sq_distances = np.full(len(candidates), np.inf)
    while len(selected) < count and min_sq_distances.max() > 0:
        selected.append(candidates[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(candidates - selected[-1])
        )
    return np.array(selected)


class ScoreWindows:
    """Inclusive score ranges, from `low` to `high`, to search for a batch of query vectors.

    `owner` holds the query index of each window in ascending order, and defaults to one window per
    query. Windows of the same query share its distance and score computations.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        owner: np.ndarray | None = None,
    ) -> None:
        self.vectors = vectors
        self.low = low.copy()
        self.high = high
        self.centres = np.column_stack([vectors, np.zeros(len(vectors))])
        self.owner = np.arange(len(vectors)) if owner is None else owner
        self._squared_lengths = squared_norms(vectors)[self.owner]
        self.squared_radius = self._squared_lengths.max(initial=0)

    def queries_of(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' distinct queries in ascending order, and the inverse index."""
        query_ids = self.owner[window_ids]
        is_first = np.diff(query_ids, prepend=-1) != 0
        return query_ids[is_first], np.cumsum(is_first) - 1

    def meet(
        self,
        window_ids: np.ndarray,
        min_dist: np.ndarray,
        max_dist: np.ndarray,
        squared_radius: float,
    ) -> np.ndarray:
        """Return whether each window's annulus intersects the corresponding distance range."""
        squared_norm_sum = self._squared_lengths[window_ids] + squared_radius
        inner_radius = np.sqrt(
            np.maximum(squared_norm_sum - 2.0 * self.high[window_ids], 0)
        )
        outer_radius = np.sqrt(
            np.maximum(squared_norm_sum - 2.0 * self.low[window_ids], 0)
        )
        tolerance = _DISTANCE_TOLERANCE * np.sqrt(squared_norm_sum)
        return (min_dist <= outer_radius + tolerance) & (
            max_dist >= inner_radius - tolerance
        )


@dataclass(frozen=True)
class SplitPoints:
    """Split points, with the minimum and maximum distance from point i to subtree j at `[i, j]`."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def ranges_from(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance to any member, per subtree and query."""
        min_dist = np.zeros((self.nearest.shape[1], len(centres)))
        max_dist = np.full_like(min_dist, np.inf)
        ranges = zip(self.nearest[:, :, None], self.farthest[:, :, None])
        for distance, (nearest, farthest) in zip(
            pairwise_distances(self.points, centres), ranges
        ):
            min_dist = np.maximum(
                min_dist, np.maximum(nearest - distance, distance - farthest)
            )
            max_dist = np.minimum(max_dist, distance + farthest)
        return min_dist, max_dist


@dataclass
class _Node:
    members: np.ndarray
    split: SplitPoints | None = None
    children: list[_Node] = field(default_factory=list)


class GnatTree:
    """A GNAT vector index. `n_scored` counts the inner products computed at its leaves."""

    def __init__(self, vectors: np.ndarray, degree: int, leaf_rows: int) -> None:
        self.n_scored = 0
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self._squared_radius = squared_norms(vectors).max(initial=0)
        self._root = _Node(np.arange(len(vectors)))
        points = lift_to_sphere(vectors, self._squared_radius)
        rng = np.random.default_rng(0)
        stack = [self._root]
        while stack:
            node = stack.pop()
            if len(node.members) > leaf_rows:
                count = min(degree, 2 * len(node.members) // leaf_rows)
                _split_node(node, points[node.members], count, rng)
                stack += node.children

    def search(
        self,
        windows: ScoreWindows,
        count: int,
        row_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (window, row, score) for the top `count` rows per window; earlier rows win ties.

        `row_filter` takes window and row indices and returns a mask of the eligible pairs. Once a
        window has `count` results, its lower bound is raised to prune rows that cannot replace one.
        """
        top_k = _TopK(windows, count)
        all_windows = np.arange(len(windows.low))
        stack = [(self._root, all_windows, 0.0, np.inf)]
        while stack:
            node, window_ids, min_dist, max_dist = stack.pop()
            window_ids = window_ids[
                windows.meet(window_ids, min_dist, max_dist, self._squared_radius)
            ]
            if len(window_ids) == 0:
                continue
            queries, inverse = windows.queries_of(window_ids)
            if node.split:
                ranges = zip(
                    node.children, *node.split.ranges_from(windows.centres[queries])
                )
                stack += [
                    (child, window_ids, lo[inverse], hi[inverse])
                    for child, lo, hi in ranges
                ]
                continue
            # Identical vectors cannot be split, so a leaf may exceed `leaf_rows`.
            for start in range(0, len(node.members), self._leaf_rows):
                rows = node.members[start : start + self._leaf_rows]
                scores = self._scores(windows, queries, rows)
                has_candidate = (
                    scores.max(axis=0).astype(np.int64)[inverse]
                    >= windows.low[window_ids]
                )
                if len(active_ids := window_ids[has_candidate]):
                    window_scores = scores.T[inverse[has_candidate]].astype(np.int64)
                    top_k.offer(
                        active_ids, rows, window_scores, row_filter(active_ids, rows)
                    )
        return top_k.found()

    def _scores(
        self, windows: ScoreWindows, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products by row and query, using much faster doubles when lossless."""
        self.n_scored += len(queries) * len(rows)
        if (
            np.sqrt(windows.squared_radius * self._squared_radius)
            >= _MAX_EXACT_DOUBLE_INT
        ):
            return self._vectors[rows] @ windows.vectors[queries].T
        return self._vectors[rows].astype(np.float64) @ windows.centres[queries, :-1].T


def _split_node(
    node: _Node, points: np.ndarray, count: int, rng: np.random.Generator
) -> None:
    """Split a node into at most `count` subtrees, unless all its points are identical."""
    sample = rng.permutation(len(points))[: CANDIDATES_PER_POINT * count]
    # Always include the farthest point, in case the sample contains only duplicates of one vector.
    outlier = squared_norms(points - points[sample[0]]).argmax()
    split_points = select_farthest_points(points[[*sample, outlier]], count)
    distances = pairwise_distances(split_points, points)
    assignments = distances.argmin(axis=0)
    subtree_masks = [assignments == i for i in np.unique(assignments)]
    if len(subtree_masks) > 1:
        nearest = np.column_stack(
            [distances[:, mask].min(axis=1) for mask in subtree_masks]
        )
        farthest = np.column_stack(
            [distances[:, mask].max(axis=1) for mask in subtree_masks]
        )
        node.split = SplitPoints(split_points, nearest, farthest)
        node.children = [_Node(node.members[mask]) for mask in subtree_masks]


class _TopK:
    """The running top-k rows of each window, by descending score; -1 marks an empty slot."""

    def __init__(self, windows: ScoreWindows, count: int) -> None:
        self._windows = windows
        self._rows = np.full((len(windows.low), count), -1)
        self._scores = np.full(self._rows.shape, -SCORE_LIMIT)

    def offer(
        self,
        window_ids: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        low = self._windows.low[window_ids, None]
        high = self._windows.high[window_ids, None]
        kth_row = self._rows[window_ids, -1:]
        wins_tie = (kth_row < 0) | (rows < kth_row)
        window_pos, row_pos = np.nonzero(
            is_eligible & (scores + wins_tie > low) & (scores <= high)
        )
        updated = window_ids[np.unique(window_pos)]
        count = self._rows.shape[1]
        all_windows = np.concatenate(
            [np.repeat(updated, count), window_ids[window_pos]]
        )
        all_rows = np.concatenate([self._rows[updated].ravel(), rows[row_pos]])
        all_scores = np.concatenate(
            [self._scores[updated].ravel(), scores[window_pos, row_pos]]
        )
        order = np.lexsort((all_rows, -all_scores, all_windows))
        top_indices = order[
            np.searchsorted(all_windows[order], updated)[:, None] + np.arange(count)
        ]
        self._rows[updated], self._scores[updated] = (
            all_rows[top_indices],
            all_scores[top_indices],
        )
        np.maximum(self._windows.low, self._scores[:, -1], out=self._windows.low)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_filled = self._rows >= 0
        return np.nonzero(is_filled)[0], self._rows[is_filled], self._scores[is_filled]
