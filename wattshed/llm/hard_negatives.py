"""Hard negative mining: find rows of another label that score close to an anchor's positives.

All rows are indexed in one tree (see `gnat`), whose root is distributed across the cluster. Spark
assigns each row to the root's nearest split point and aggregates the distance ranges. An anchor is
then routed only to the subtrees that its annuli intersect. Each subtree is hash-partitioned by id
into blocks of bounded size, even if it holds many duplicate vectors, and each task builds and
searches the tree for one block.

The search is exact. Pruning depends on the data: most subtrees are skipped for clustered vectors,
but for uniformly distributed high-dimensional vectors every anchor still visits every block.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from wattshed.errors import DataQualityError, SettingsError
from wattshed.functions.measures import all_not_null
from wattshed.llm import gnat
from wattshed.llm.text import sizes_to_bounds
from wattshed.sources.folders import checkpoint_to_parquet

LONG_VECTOR_THRESHOLD = 256

_TILE_COLUMNS = ("subtree", "block", "batch")
_HITS_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)
_RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives and negatives to mine, and the score range for negatives.

    A negative scores between `min_percent` and `max_percent` of the positive's score. The upper
    bound excludes rows so close to the anchor that they are probably mislabelled. Components are
    multiplied by `scale` and rounded down, so that scores are exact integers.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise SettingsError("the counts and the scale must be 1 or more")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise SettingsError("the percentages must be in order, from 0 to 100")


@dataclass(frozen=True)
class TreeConfig:
    """Tree and partitioning settings. They affect performance only, never the results.

    A node has up to `degree` split points. The root's are chosen from a sample of three times as
    many rows. A task holds about `block_rows` rows and `batch_anchors` anchors, and proportionally
    fewer if vectors have more than `LONG_VECTOR_THRESHOLD` dimensions.
    """

    degree: int = 16
    leaf_rows: int = 128
    block_rows: int = 32_768
    batch_anchors: int = 8_192

    def __post_init__(self) -> None:
        if self.degree < 2 or min(astuple(self)) < 1:
            raise SettingsError(
                "a node needs two split points, and no size may be below 1"
            )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    shape: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows of `vec_id`, `embedding` and `label`.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, with
    ties broken by smaller id. The positives are the top other rows with the anchor's label, and
    each positive's negatives are the top rows with a different label within its score window. The
    output columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`,
    `positive_score` and `negative_score`.

    A row is dropped if its id, label or vector is null, or the vector contains a null or non-finite
    value. Shorter vectors, including empty ones, are zero-padded. Duplicate ids are resolved by
    keeping the smallest row by label and vector. An empty window or an empty input yields no rows.
    Other columns are only used by `is_anchor`. Raises `DataQualityError` if scores could exceed
    2^61.
    """
    index = _Index.build(_quantise_vectors(vectors, is_anchor, config.scale), shape)
    if index is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    anchors = index.rows.filter("is_anchor").withColumnRenamed("vec_id", "anchor_id")

    def build_positive_windows(low: Column) -> Column:
        return array(_window(low, lit(gnat.SCORE_LIMIT), lit(None), lit(None)))

    # Positives in an anchor's own block give a lower bound on the score, pruning the full search.
    no_lower_bound = lit(-gnat.SCORE_LIMIT)
    local_positives = index.search_own_block(
        anchors.withColumn("windows", build_positive_windows(no_lower_bound)),
        config.n_positives,
    )
    lower_bounds = local_positives.filter(col("rank") == config.n_positives).select(
        "anchor_id", "score"
    )
    bounded_anchors = anchors.join(lower_bounds, "anchor_id", "left").withColumn(
        "windows", build_positive_windows(coalesce("score", no_lower_bound))
    )
    positives = index.search(bounded_anchors, config.n_positives, same_label=True)
    negative_queries = anchors.join(
        _build_negative_windows(positives, config), "anchor_id"
    )
    return index.search(negative_queries, config.n_negatives, same_label=False).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows and quantise the embeddings to integer vectors."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return vectors.filter(all_not_null("vec_id", "label") & is_finite).select(
        col("vec_id").cast("long"),
        "label",
        transform(components, lambda x: floor(scale * x)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )


def _window(
    low: Column, high: Column, positive_id: Column, positive_score: Column
) -> Column:
    fields = dict(
        low=low, high=high, positive_id=positive_id, positive_score=positive_score
    )
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _build_negative_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect each anchor's score windows for negatives, one below each of its positives."""
    one_percent = col("score").cast("decimal(19, 0)") / 100
    low = ceil(one_percent * config.min_percent)
    high = floor(one_percent * config.max_percent)
    windows = collect_list(_window(low, high, col("vec_id"), col("score")))
    return (
        positives.filter(low <= high).groupBy("anchor_id").agg(windows.alias("windows"))
    )


@dataclass(frozen=True)
class _VectorSpace:
    """The dimension that all vectors are padded to, and the sphere that they are lifted onto."""

    n_dimensions: int
    squared_radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        sizes = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(sizes), self.n_dimensions), np.int64)
        matrix[np.arange(self.n_dimensions) < sizes[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def lifted(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return gnat.lift_to_sphere(self.matrix(vectors), self.squared_radius)

    def windows(self, vectors: pa.Array, windows: pa.Array) -> gnat.ScoreWindows:
        """Flatten the per-anchor window lists into `gnat.ScoreWindows`."""
        anchor_indices = pc.list_parent_indices(windows).to_numpy()
        flat_windows = windows.flatten()
        low, high = (flat_windows.field(bound).to_numpy() for bound in ("low", "high"))
        return gnat.ScoreWindows(self.matrix(vectors), low, high, anchor_indices)


@dataclass(frozen=True)
class _Index:
    """The root of the tree, and the checkpointed rows with their `subtree` and `block`."""

    space: _VectorSpace
    shape: TreeConfig
    root: gnat.SplitPoints
    rows: DataFrame
    n_blocks: list[int]
    n_batches: int

    @classmethod
    def build(cls, df: DataFrame, shape: TreeConfig) -> _Index | None:
        """Build the index, or return None if there are no anchors."""
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        n_anchors, n_dimensions, squared_radius = df.agg(
            count_if("is_anchor"), F.max(F.size("vector")), F.max(squared_norm)
        ).first()
        if n_anchors == 0:
            return None
        if squared_radius > gnat.SCORE_LIMIT / 2:
            raise DataQualityError(
                "a vector is too long for exact scores; choose a smaller scale"
            )
        space = _VectorSpace(n_dimensions, squared_radius)
        sample = df.orderBy(xxhash64("vec_id")).limit(
            gnat.CANDIDATES_PER_POINT * shape.degree
        )
        points = gnat.select_farthest_points(
            space.lifted(sample.toArrow()["vector"]), shape.degree
        )
        assigned_df = checkpoint_to_parquet(
            _with_nearest_split_point(_deduplicate_by_id(df), space, points), "vectors"
        )

        def aggregate_distances(agg_func) -> Column:
            return array(*(agg_func(col("distances")[i]) for i in range(len(points))))

        summary = assigned_df.groupBy("point").agg(
            F.count("*"), aggregate_distances(F.min), aggregate_distances(F.max)
        )
        used_points, sizes, min_distances, max_distances = zip(
            *sorted(summary.collect())
        )
        row_weight = max(n_dimensions / LONG_VECTOR_THRESHOLD, 1)
        n_blocks = [math.ceil(row_weight * size / shape.block_rows) for size in sizes]
        block = pmod(xxhash64("vec_id"), get(lit(n_blocks), "subtree"))
        indexed_df = (
            assigned_df.withColumn(
                "subtree", array_position(lit(list(used_points)), col("point")) - 1
            )
            .withColumn("subtree", col("subtree").cast("int"))
            .withColumn("block", block.cast("int"))
            .drop("point", "distances")
        )
        root = gnat.SplitPoints(
            points, np.transpose(min_distances), np.transpose(max_distances)
        )
        n_batches = math.ceil(row_weight * n_anchors / shape.batch_anchors)
        return cls(space, shape, root, indexed_df, n_blocks, n_batches)

    def search_own_block(self, anchors: DataFrame, count: int) -> DataFrame:
        """Run a same-label `search` restricted to the block that contains each anchor."""
        inputs = (df.withColumn("batch", lit(0)) for df in (self.rows, anchors))
        return self._search_tiles(*inputs, count, same_label=True)

    def search(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` rows in each of the anchors' `windows`, with their `rank`."""
        batch = explode(sequence(lit(0), lit(self.n_batches - 1)))
        return self._search_tiles(
            self.rows.withColumn("batch", batch),
            self.visits(anchors),
            count,
            same_label,
        )

    def visits(self, anchors: DataFrame) -> DataFrame:
        """Replicate each anchor to every block of the subtrees that the root cannot prune."""
        space, root = self.space, self.root

        @arrow_udf("array<int>")
        def find_candidate_subtrees(
            vectors: pa.Array, window_lists: pa.Array
        ) -> pa.Array:
            windows = space.windows(vectors, window_lists)
            ranges = (
                bounds[:, windows.owner] for bounds in root.ranges_from(windows.centres)
            )
            intersects = windows.meet(
                np.arange(len(windows.owner)), *ranges, space.squared_radius
            )
            is_candidate = np.zeros((len(vectors), len(intersects)), bool)
            np.logical_or.at(is_candidate, windows.owner, intersects.T)
            subtrees = np.nonzero(is_candidate)[1].astype(np.int32)
            return pa.ListArray.from_arrays(
                sizes_to_bounds(is_candidate.sum(axis=1)), subtrees
            )

        blocks = sequence(lit(0), get(lit(self.n_blocks), "subtree") - 1)
        batch = pmod(F.hash("anchor_id"), lit(self.n_batches))
        return (
            anchors.withColumn(
                "subtree", explode_outer(find_candidate_subtrees("vector", "windows"))
            )
            .withColumn("block", explode(blocks))
            .withColumn("batch", batch)
        )

    def _search_tiles(
        self, rows: DataFrame, anchors: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        search = partial(_search_tile, self.space, self.shape, count, same_label)
        candidates = rows.select(*_TILE_COLUMNS, "vec_id", "label", "vector")
        # Both sides derive from one table, so re-alias the columns to avoid self-join ambiguity.
        query_columns = (*_TILE_COLUMNS, "anchor_id", "label", "vector", "windows")
        queries = anchors.select(*(col(name).alias(name) for name in query_columns))
        tiles = candidates.groupBy(*_TILE_COLUMNS).cogroup(
            queries.groupBy(*_TILE_COLUMNS)
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            desc("score"), "vec_id"
        )
        return (
            tiles.applyInArrow(lambda block, batch: search(block, batch), _HITS_SCHEMA)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= count)
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    min_row = F.min(struct("label", "vector", "is_anchor")).alias("least")
    return df.groupBy("vec_id").agg(min_row).select("vec_id", "least.*")


def _with_nearest_split_point(
    df: DataFrame, space: _VectorSpace, points: np.ndarray
) -> DataFrame:
    """Add each row's `distances` to the root's split points, and the nearest `point` (1-based)."""

    @arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = gnat.pairwise_distances(space.lifted(vectors), points)
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1) * len(points), distances.ravel()
        )

    nearest_point = array_position("distances", array_min("distances")).cast("int")
    return df.withColumn("distances", compute_distances("vector")).withColumn(
        "point", nearest_point
    )


def _search_tile(
    space: _VectorSpace,
    shape: TreeConfig,
    count: int,
    same_label: bool,
    block: pa.Table,
    batch: pa.Table,
) -> pa.Table:
    """Build the tree for one block of rows and query it with one batch of anchors."""
    block = block.sort_by("vec_id") if len(batch) else block[:0]
    window_lists = batch["windows"].combine_chunks()
    windows = space.windows(batch["vector"], window_lists)
    anchor_indices = windows.owner
    row_ids = block["vec_id"].to_numpy()
    anchor_ids = batch["anchor_id"].to_numpy()[anchor_indices]
    row_labels, anchor_labels = (
        pc.index_in(table["label"], block["label"].unique()).fill_null(-1).to_numpy()
        for table in (block, batch)
    )

    def is_eligible(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        labels_match = anchor_labels[anchor_indices[queries], None] == row_labels[rows]
        return (
            labels_match & (anchor_ids[queries, None] != row_ids[rows])
            if same_label
            else ~labels_match
        )

    tree = gnat.GnatTree(space.matrix(block["vector"]), shape.degree, shape.leaf_rows)
    window_indices, row_indices, scores = tree.search(windows, count, is_eligible)
    matched_windows = window_lists.flatten().take(window_indices)
    return pa.table(
        {
            "anchor_id": anchor_ids[window_indices],
            "positive_id": matched_windows.field("positive_id"),
            "positive_score": matched_windows.field("positive_score"),
            "vec_id": row_ids[row_indices],
            "score": scores,
        }
    )
