"""Detect wind lulls as connected components of calm grid cells in space and time.

The grid is partitioned into tiles of bounded size, and each tile labels its local components (the
`piece_*` columns). A calm cell on a tile's lower boundary is also copied to the adjacent tile as a
halo point (`is_lent`), linking the two tiles' components. Only these cross-tile edges, a tiny
fraction of all edges, go through the distributed connected components algorithm.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wattshed.operators.columns import explode_variants
from wattshed.operators.components import connected_components, find_component_roots
from wattshed.sources.folders import checkpoint
from wattshed.studies.siting import CALM_WIND_THRESHOLD_MS

# Pickle this module by value so executors only need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The distance between neighbours along each axis: one hour in microseconds, and the grid spacing.
_GRID_STEPS = {"micros": 3_600_000_000, "latitude": 0.25, "longitude": 0.25}
_AXES = list(_GRID_STEPS)
_TILE_KEY = ["area_id", *(f"tile_{axis}" for axis in _AXES)]
# Steps per tile along each axis, so that a tile holds at most about half a million cell-hours.
TILE_SHAPE = (512, 32, 32)

_LABELLED_SCHEMA = (
    "area_id bigint, micros bigint, latitude double, longitude double, is_lent boolean, "
    "piece_micros bigint, piece_latitude double, piece_longitude double"
)


def find_lulls(
    cells_df: DataFrame, tile_shape: tuple[int, int, int] = TILE_SHAPE
) -> DataFrame:
    """Return one row per lull with its first cell and hour, last hour and size."""
    calm_df = cells_df.where(
        col("u10") * col("u10") + col("v10") * col("v10") < CALM_WIND_THRESHOLD_MS**2
    )
    points_df = calm_df.select(
        "area_id", unix_micros("valid_time").alias("micros"), *_AXES[1:]
    )
    labelled_df = checkpoint(
        _assign_tiles_with_halo(points_df, tile_shape)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInPandas(_label_batches, _LABELLED_SCHEMA)
    ).select(
        "is_lent",
        struct("area_id", *_AXES).alias("point"),
        struct("area_id", *(col(f"piece_{axis}").alias(axis) for axis in _AXES)).alias(
            "node"
        ),
    )
    core_df = labelled_df.where(~col("is_lent"))
    halo_df = labelled_df.where("is_lent").select(
        "point", col("node").alias("neighbour")
    )
    components_df = connected_components(
        core_df.join(halo_df, "point").select("node", "neighbour")
    )

    def extent_aggs(first_col: str, last_col: str, size: Column) -> list[Column]:
        return [
            F.min(first_col).alias("first"),
            F.max(last_col).alias("last"),
            F.sum(size).alias("size"),
        ]

    return (
        core_df.groupBy("node", "point.latitude", "point.longitude")
        .agg(*extent_aggs("point", "point.micros", lit(1)))
        .join(components_df, "node", "left")
        .groupBy(coalesce("component", "node").alias("system"), "latitude", "longitude")
        .agg(*extent_aggs("first", "last", col("size")))
        .groupBy("system")
        .agg(*extent_aggs("first", "last", col("size")), count("*").alias("n_cells"))
        .select(
            "first.area_id",
            timestamp_micros("first.micros").alias("first_utc"),
            "first.latitude",
            "first.longitude",
            timestamp_micros("last").alias("last_utc"),
            col("size").alias("n_cell_hours"),
            "n_cells",
        )
    )


def _assign_tiles_with_halo(
    points_df: DataFrame, tile_shape: tuple[int, int, int]
) -> DataFrame:
    """Assign each point to its tile, adding a halo copy for any other tile one grid step back."""
    tile_sizes = {
        axis: _GRID_STEPS[axis] * steps for axis, steps in zip(_AXES, tile_shape)
    }

    def tile_index(axis: str, steps_back: int = 0) -> Column:
        return floor((col(axis) - _GRID_STEPS[axis] * steps_back) / tile_sizes[axis])

    own_tile = {f"tile_{axis}": tile_index(axis) for axis in _AXES}
    assignments = [{**own_tile, "is_lent": lit(False)}]
    for axis in _AXES:
        on_boundary = when(tile_index(axis, 1) != tile_index(axis), True)
        assignments.append(
            {**own_tile, f"tile_{axis}": tile_index(axis, 1), "is_lent": on_boundary}
        )
    return points_df.select("*", explode_variants(assignments)).where(
        col("is_lent").isNotNull()
    )


def _label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label batches of points sorted by tile, buffering each batch's possibly incomplete last tile."""
    buffered_pdf = None
    for batch in batches:
        points_pdf = pd.concat([buffered_pdf, batch], ignore_index=True)
        in_last_tile = (points_pdf[_TILE_KEY] == points_pdf[_TILE_KEY].iloc[-1]).all(
            axis=1
        )
        buffered_pdf = points_pdf[in_last_tile]
        if not in_last_tile.all():
            yield _label_connected_components(points_pdf[~in_last_tile])
    if buffered_pdf is not None:
        yield _label_connected_components(buffered_pdf)


def _label_connected_components(points_pdf: pd.DataFrame) -> pd.DataFrame:
    """Label each point with the coordinates of the root of its component within the tile."""
    tile_ids = points_pdf.groupby(_TILE_KEY).ngroup()
    index = pd.MultiIndex.from_frame(points_pdf[_AXES].assign(tile=tile_ids))
    sources, targets = [], []
    for level, step in enumerate(_GRID_STEPS.values()):
        neighbour_idx = index.get_indexer(
            index.set_levels(index.levels[level] + step, level=level)
        )
        sources.append(np.flatnonzero(neighbour_idx >= 0))
        targets.append(neighbour_idx[neighbour_idx >= 0])
    roots = find_component_roots(
        len(points_pdf), np.concatenate(sources), np.concatenate(targets)
    )
    labels = {f"piece_{axis}": points_pdf[axis].to_numpy()[roots] for axis in _AXES}
    return points_pdf[["area_id", *_AXES, "is_lent"]].assign(**labels)
