"""Find near-duplicate embeddings by collision counting on random projections (Huang et al., 2015).

On a Gaussian projection, two unit vectors at distance d differ by a normal variable with standard
deviation d. They *collide* if one lies in a window centred on the other. Close pairs collide on many
projections and distant pairs on few, so only pairs with enough collisions have their cosine verified.

On a plain projection, a window contains a fixed fraction of all vectors. Each projection is therefore
split into segments by a random hyperplane hash (Charikar, 2002), with one more bit (a *cut*) for each
doubling of the input, and the collision threshold is calibrated to the probability that a close pair
shares a segment. The number of false positives per window then stays roughly constant at any input
size, and only the ranks inside the window are scanned.

Tasks search tiles (pairs of blocks) of bounded size and do not emit a row per pair. A group too large
for a few tiles is partitioned into LSH buckets (*cells*) by further hyperplanes, in as many
independent *bands* as the target recall requires. Every link between near duplicates must be counted,
so a cell with many of them is split into smaller tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from wattshed.errors import SettingsError
from wattshed.llm.groups import find_connected_components
from wattshed.operators.components import find_component_roots
from wattshed.operators.joins import materialize_lookup
from wattshed.sources.folders import checkpoint

MAX_HASH_BITS = 30
MAX_BANDS = 256
# Maximum number of elements (rows x dimensions) in one block.
MAX_BLOCK_ELEMENTS = 1 << 22

# Unrelated vectors rarely match on this many hash bits, but near duplicates often do.
_SIGNATURE_BITS = 16
# Fraction of the false-negative budget allocated to banding; collision counting gets the rest.
_BAND_MISS_FRACTION = 0.1
# Offset between consecutive segments. A unit vector's projection has a standard deviation of 1.
_SEGMENT_LENGTH = 64.0
# Enumerating one rank costs about as much as this many rank comparisons.
_LISTING_COST = 64
_VISITS_AT_ONCE = 1 << 20
_ELEMENTS_PER_BATCH = 1 << 16
_LINKS_SCHEMA = "node long, neighbour long, n_links long"
_GROUP_COLUMNS = ["label", "n_dimensions"]
_CELL_COLUMNS = [*_GROUP_COLUMNS, "band", "cell"]

Collisions = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CollisionSearch:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    `recall` is the probability of finding a pair exactly at `min_cosine`, regardless of table size;
    it is higher for closer pairs. A window extends `window_deviations` times that pair's distance to
    either side. A tile pairs two blocks of about `block_rows` vectors, or fewer if it would contain
    over `tile_pairs` similar pairs. Groups of over `max_blocks` blocks are partitioned into cells.
    """

    min_cosine: float = 0.98
    recall: float = 0.999999
    n_projections: int = 96
    window_deviations: float = 3.0
    block_rows: int = 1 << 15
    tile_pairs: int = 1 << 22
    max_blocks: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            -1 <= self.min_cosine < 1
            and 0 < self.recall < 1
            and self.window_deviations > 0
        ):
            raise SettingsError(
                "the cosine and the recall must be below 1, and windows not empty"
            )
        if not 0 < self.block_rows <= 1 << 16 or not 0 < self.n_projections < 256:
            raise SettingsError(
                "a block takes 1 to 65536 rows, and there may be 1 to 255 projections"
            )
        if self.tile_pairs < 1:
            raise SettingsError("a tile must take at least one pair")
        if self.min_collisions(0) < 1:
            raise SettingsError(
                f"{self.n_projections} projections cannot reach the recall"
            )

    @property
    def window(self) -> float:
        """Half-width of the window centred on a query."""
        return self.window_deviations * math.sqrt(2 - 2 * self.min_cosine)

    def min_collisions(self, n_bits: int) -> int:
        """Return the highest collision threshold that meets the target recall, or 0 if none does."""
        p_collide = math.erf(
            self.window_deviations / math.sqrt(2)
        ) * self._chance_uncut(n_bits)
        target_recall = 1 - (1 - self.recall) * (1 - _BAND_MISS_FRACTION)
        n, tail_prob = self.n_projections, 0.0
        for count in range(n, 0, -1):
            tail_prob += (
                math.comb(n, count) * p_collide**count * (1 - p_collide) ** (n - count)
            )
            if tail_prob >= target_recall:
                return count
        return 0

    def cuts_for(self, n_vectors: int) -> int:
        """Return the number of hash bits for about one vector per segment, capped by the recall."""
        return next(
            n for n in range(n_vectors.bit_length(), -1, -1) if self.min_collisions(n)
        )

    @cached_property
    def bands_by_cuts(self) -> list[int]:
        """Number of bands needed to meet the target recall, indexed by the number of hash bits."""
        log_budget = math.log((1 - self.recall) * _BAND_MISS_FRACTION)
        log_misses = (
            math.log1p(-self._chance_uncut(n)) for n in range(1, MAX_HASH_BITS + 1)
        )
        return [
            1,
            *(
                math.ceil(log_budget / x)
                for x in log_misses
                if x * MAX_BANDS <= log_budget
            ),
        ]

    def project(self, unit_vectors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return each vector's position on every segmented projection, one row per vector."""
        rng = np.random.default_rng(self.seed)
        shape = (unit_vectors.shape[1], self.n_projections)
        projected = unit_vectors @ rng.standard_normal(shape)
        return projected + _SEGMENT_LENGTH * _hyperplane_hash(
            unit_vectors, rng.standard_normal((n_bits, *shape))
        )

    def cells(self, unit_vectors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return each vector's cell (LSH bucket) in every band, one row per vector."""
        shape = n_bits, unit_vectors.shape[1], self.bands_by_cuts[n_bits]
        return _hyperplane_hash(
            unit_vectors, np.random.default_rng([self.seed, 1]).standard_normal(shape)
        )

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's SimHash signature, which its near duplicates tend to share."""
        shape = _SIGNATURE_BITS, unit_vectors.shape[1], 1
        return _hyperplane_hash(
            unit_vectors, np.random.default_rng([self.seed, 2]).standard_normal(shape)
        )[:, 0]

    def _chance_uncut(self, n_bits: int) -> float:
        """Return the probability that a pair at `min_cosine` matches on all `n_bits` hash bits."""
        return (1 - math.acos(self.min_cosine) / math.pi) ** n_bits


def cluster_embeddings(
    embeddings_df: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the row to keep in each cluster.

    Maps each row (`vec_id`, `embedding`, `label`) to (`vec_id`, `n_links`, `component_id`, `kept`).
    Vectors are linked if they have the same label and dimension, and a double-precision cosine
    similarity of at least `search.min_cosine`. `n_links` counts the other rows linked directly,
    `component_id` is the minimum id in the connected component, and the row with that id is `kept`.

    A row has no links and is kept if its id, label or vector is null, or if the vector is empty,
    all zeros, or contains a null or non-finite value. Duplicate rows are preserved and link to each
    other. Other columns are ignored, and empty input gives empty output. Higher-dimensional vectors
    use smaller blocks, so task memory does not grow with the dimension.
    """
    dedup_keys = ["embedding", "label"]
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & _is_finite_nonzero("embedding")
    )
    input_df = embeddings_df.select("vec_id", *dedup_keys)
    grouped = input_df.filter(is_valid).groupBy(*dedup_keys)
    distinct_df = checkpoint(
        grouped.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies"))
        .withColumn("n_dimensions", F.size("embedding"))
        .withColumn("node", monotonically_increasing_id())
    )
    tiles = assign_to_tiles(distinct_df, search).groupBy(*_CELL_COLUMNS, "low", "high")
    edges_df = checkpoint(
        tiles.applyInArrow(lambda tile: _search_tile(search, tile), _LINKS_SCHEMA)
    )
    linked_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_df = linked_df.join(find_connected_components(distinct_df, edges_df), "node")
    # Checkpoint first so that Spark can split the join below when duplicate vectors cause skew.
    clusters_df = checkpoint(
        distinct_df.join(linked_df, "node", "left").select(
            *dedup_keys,
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
            coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    invalid_df = input_df.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    valid_df = (
        input_df.filter(is_valid)
        .join(clusters_df, dedup_keys)
        .select("vec_id", "n_links", "component_id")
    )
    return valid_df.union(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(is_finite & exists(vector_col, lambda x: x != 0), lit(False))


def assign_to_tiles(distinct_df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Replicate each `node` to every tile (`low`, `high`) that includes its block.

    A cell that fits in one tile is a single block, so its vectors are shuffled only once. Signatures
    only estimate the number of similar pairs in a cell; they never exclude a candidate pair.
    """
    cells_df = _assign_cells(distinct_df, search)
    n_blocks = ceil(_n_blocks(search))
    blocks_for_rows = when(n_blocks > 2, n_blocks).otherwise(1)
    blocks_for_pairs = ceil(sqrt(col("n_pairs") / search.tile_pairs))
    block_counts_df = (
        cells_df.groupBy(*_CELL_COLUMNS, "signature")
        .count()
        .groupBy(*_CELL_COLUMNS)
        .agg(F.sum("count").alias("count"), F.sum(F.pow("count", 2)).alias("n_pairs"))
        .select(
            *_CELL_COLUMNS,
            greatest(blocks_for_rows, blocks_for_pairs).alias("n_blocks"),
        )
    )
    return (
        cells_df.join(materialize_lookup(block_counts_df), _CELL_COLUMNS)
        .withColumn("block", pmod(xxhash64("node"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "n_blocks", "signature")
    )


def _n_blocks(search: CollisionSearch) -> Column:
    """Return the fractional number of blocks needed to hold `count` vectors."""
    max_rows = ceil(MAX_BLOCK_ELEMENTS / col("n_dimensions"))
    return col("count") / least(lit(search.block_rows), max_rows)


def _assign_cells(distinct_df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return one row per vector and `band`, with its `cell`, `earlier_cells` and `signature`.

    A group that needs no partitioning has a single band and cell.
    """
    n_blocks = _n_blocks(search)
    target_bits = least(ceil(log2(n_blocks)), lit(len(search.bands_by_cuts) - 1)).cast(
        "int"
    )
    n_bits = (
        when(n_blocks > max(search.max_blocks, 1), target_bits)
        .otherwise(0)
        .alias("n_cuts")
    )
    groups_df = materialize_lookup(
        distinct_df.groupBy(*_GROUP_COLUMNS).count().select(*_GROUP_COLUMNS, n_bits)
    )

    def find_cells(vectors: pa.Array, bit_counts: pa.Array) -> pa.Array:
        return _compute_cells(search, vectors, bit_counts.to_numpy())

    def find_signatures(vectors: pa.Array) -> pa.Array:
        return _compute_signatures(search, vectors)

    return (
        distinct_df.join(groups_df, _GROUP_COLUMNS)
        .withColumn("signature", arrow_udf(find_signatures, "int")("embedding"))
        .withColumn("cells", arrow_udf(find_cells, "array<int>")("embedding", "n_cuts"))
        .select("*", posexplode_outer("cells").alias("band", "cell"))
        .withColumn("earlier_cells", F.slice("cells", 1, col("band")))
        .select(
            *_CELL_COLUMNS,
            "node",
            "embedding",
            "n_copies",
            "earlier_cells",
            "signature",
        )
    )


def _compute_cells(
    search: CollisionSearch, vectors: pa.Array, bit_counts: np.ndarray
) -> pa.Array:
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = np.append(0, np.take(search.bands_by_cuts, bit_counts).cumsum())
    cells = np.zeros(offsets[-1], np.int32)
    for length, n_bits in np.unique(
        np.column_stack([lengths, bit_counts])[bit_counts > 0], axis=0
    ):
        group_rows = np.flatnonzero((lengths == length) & (bit_counts == n_bits))
        group_cells = search.cells(_normalize_vectors(vectors.take(group_rows)), n_bits)
        cells[offsets[group_rows, None] + np.arange(group_cells.shape[1])] = group_cells
    return pa.ListArray.from_arrays(offsets, cells)


def _compute_signatures(search: CollisionSearch, vectors: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(vectors).to_numpy()
    signatures = np.empty(len(vectors), np.int32)
    for length in np.unique(lengths):
        signatures[lengths == length] = search.signatures(
            _normalize_vectors(vectors.filter(lengths == length))
        )
    return pa.array(signatures)


def _hyperplane_hash(unit_vectors: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Hash vectors with one sign bit per hyperplane; `hyperplanes` has shape (bits, dims, hashes)."""
    hashes = np.zeros((len(unit_vectors), hyperplanes.shape[2]), np.int32)
    for normals in hyperplanes:
        hashes <<= 1
        hashes |= unit_vectors @ normals > 0
    return hashes


def _search_tile(search: CollisionSearch, tile: pa.Table) -> pa.Table:
    """Return the link count and component root of each linked vector, both local to this tile."""
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    earlier_cells = pc.list_flatten(tile["earlier_cells"]).to_numpy()
    earlier_cells = earlier_cells.reshape(len(tile), tile["band"][0].as_py())
    n_copies = tile["n_copies"].to_numpy()
    all_rows = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    roots = all_rows
    for left, right in _find_candidate_pairs(search, tile, unit_vectors):
        # Deduplicate across bands: count a pair only in the first band where it shares a cell.
        for cells in earlier_cells.T:
            is_new_pair = cells[left] != cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        is_link = _cosine_similarities(unit_vectors, left, right) >= search.min_cosine
        left, right = left[is_link], right[is_link]
        np.add.at(n_links, left, n_copies[right])
        np.add.at(n_links, right, n_copies[left])
        if (needs_merge := roots[left] != roots[right]).any():
            edges = np.append(all_rows, left[needs_merge]), np.append(
                roots, right[needs_merge]
            )
            roots = find_component_roots(len(tile), *edges)
    nodes = tile["node"].to_numpy()
    links = pa.table({"node": nodes, "neighbour": nodes[roots], "n_links": n_links})
    return links.filter(n_links > 0)


def _find_candidate_pairs(
    search: CollisionSearch, tile: pa.Table, unit_vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs, one row from each block, that meet the collision threshold."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    queries = np.flatnonzero(block == low)
    targets = np.flatnonzero(block == high)
    n_bits = search.cuts_for(len(targets))
    positions = search.project(unit_vectors, n_bits)
    index = SortedProjections(positions[targets].T, search.window)
    for query, target, _ in index.collisions(
        positions[queries].T, search.min_collisions(n_bits)
    ):
        is_pair = (query < target) | (low != high)
        yield queries[query[is_pair]], targets[target[is_pair]]


def _cosine_similarities(
    unit_vectors: np.ndarray, rows: np.ndarray, other: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(rows))
    batch_size = math.ceil(_ELEMENTS_PER_BATCH / unit_vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", unit_vectors[rows[batch]], unit_vectors[other[batch]]
        )
    return cosines


class SortedProjections:
    """An index of vectors sorted along each projection, so a query's window is a range of ranks.

    Vectors and queries are passed with one row per projection.
    """

    def __init__(self, projections: np.ndarray, window: float) -> None:
        projections = np.ascontiguousarray(projections)
        self._order = np.argsort(projections, axis=1).astype(np.uint32)
        self._lines = np.take_along_axis(projections, self._order, axis=1)
        self._n_vectors = projections.shape[1]
        self._window = window

    def windows(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start rank and size of the window for each projection and query."""
        starts, ends = np.empty((2, *queries.shape), np.uint32)
        for i, (projection, centres) in enumerate(zip(self._lines, queries)):
            # Binary search is several times faster when the search keys are sorted.
            order = np.argsort(centres)
            centres = centres[order]
            starts[i, order] = np.searchsorted(projection, centres - self._window)
            ends[i, order] = np.searchsorted(
                projection, centres + self._window, "right"
            )
        ends -= starts
        return starts, ends

    def collisions(
        self, queries: np.ndarray, min_count: int = 1
    ) -> Iterator[Collisions]:
        """Yield bounded batches of (query, vector, count) with at least `min_count` collisions.

        A query with many near duplicates has such dense windows that a full scan of the ranks is
        cheaper than enumerating each window. Both strategies give the same counts.
        """
        starts, sizes = self.windows(queries)
        n_visits = sizes.sum(axis=0, dtype=np.int64)
        is_dense = n_visits * _LISTING_COST > self._order.size
        costs = np.where(is_dense, self._n_vectors, n_visits)
        for count_fn, mask in (self._by_listing, ~is_dense), (
            self._by_testing,
            is_dense,
        ):
            selected = np.flatnonzero(mask & (n_visits > 0))
            batch_ids = costs[selected].cumsum() // _VISITS_AT_ONCE
            for batch in filter(
                len, np.split(selected, np.flatnonzero(np.diff(batch_ids)) + 1)
            ):
                query, vector, counts = count_fn(
                    starts[:, batch], sizes[:, batch], min_count
                )
                yield batch[query], vector, counts

    def _by_listing(
        self, starts: np.ndarray, sizes: np.ndarray, min_count: int
    ) -> Collisions:
        projection, query = np.nonzero(sizes)
        size = sizes[projection, query].astype(np.int64)
        start = projection * self._n_vectors + starts[projection, query]
        flat_indices = np.repeat(start - (size.cumsum() - size), size) + np.arange(
            size.sum()
        )
        pairs = (
            np.repeat(query * self._n_vectors, size) + self._order.ravel()[flat_indices]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        is_candidate = counts >= min_count
        return *np.divmod(pairs[is_candidate], self._n_vectors), counts[is_candidate]

    def _by_testing(
        self, starts: np.ndarray, sizes: np.ndarray, min_count: int
    ) -> Collisions:
        counts = np.zeros((starts.shape[1], self._n_vectors), np.uint8)
        for ranks, start, size in zip(self._ranks, starts, sizes):
            # Unsigned subtraction wraps for ranks before the window, so one test covers both bounds.
            counts += (ranks - start[:, None] < size[:, None]).view(np.uint8)
        candidates = np.nonzero(counts >= min_count)
        return *candidates, counts[candidates]

    @cached_property
    def _ranks(self) -> np.ndarray:
        ranks = np.empty_like(self._order)
        np.put_along_axis(ranks, self._order, np.arange(self._n_vectors), axis=1)
        return ranks


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm, in two steps to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
