"""Map grid cells to regions.

A grid has few cells but many hours, so bounding boxes are checked once per distinct cell. Each row
then resolves its regions with a single lookup, regardless of how many boxes its area has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from wattshed.sources.folders import checkpoint

CELL_KEY = ("area_id", "latitude", "longitude")
BOX_EDGES = ("north", "west", "south", "east")

# Broadcast threshold for the index, roughly two million cells.
MAX_INDEX_BYTES = 128 << 20
# Size of an index entry, excluding the region name.
_ENTRY_BYTES = 48


def is_in_box(box_alias: str = "box") -> Column:
    """Check whether a cell is within the aliased table's bounding box, edges included."""
    north, west, south, east = (col(f"{box_alias}.{edge}") for edge in BOX_EDGES)
    return col("latitude").between(south, north) & col("longitude").between(west, east)


def build_cell_region_index(cells: DataFrame, boxes: DataFrame) -> DataFrame:
    """Build a lookup table with one row per distinct cell and containing region."""
    return RegionLookup(boxes).assign(cells.select(*CELL_KEY).distinct())


@dataclass(frozen=True)
class RegionLookup:
    """Region bounding boxes with an optional cell-to-region index.

    Without an index, the boxes are checked for every row. This gives the same result and supports
    streams, whose cells are not known in advance.
    """

    boxes: DataFrame
    index: DataFrame | None = None

    @classmethod
    def indexed(cls, cells: DataFrame, boxes: DataFrame) -> RegionLookup:
        """Eagerly build an index from the cell coordinates. It is valid only for these cells.

        The index is omitted if it is too large to broadcast, as joining it would shuffle all rows.
        """
        index = checkpoint(build_cell_region_index(cells, boxes))
        (n_bytes,) = index.agg(F.sum(octet_length("region") + _ENTRY_BYTES)).first()
        return cls(
            boxes, broadcast(index) if (n_bytes or 0) <= MAX_INDEX_BYTES else None
        )

    def covered(self, cells: DataFrame) -> DataFrame:
        """Return the rows whose cell is within at least one of its area's bounding boxes."""
        if self.index is not None:
            return cells.join(self.index, list(CELL_KEY), "left_semi").select(
                cells.columns
            )
        return cells.alias("cell").join(
            self.boxes.alias("box"), _box_join_condition("box"), "left_semi"
        )

    def assign(self, cells: DataFrame) -> DataFrame:
        """Return each row once per `region` containing its cell, even if the region's boxes overlap."""
        if self.index is not None:
            return cells.join(self.index, list(CELL_KEY)).select(
                *cells.columns, "region"
            )
        is_duplicate_match = (
            _box_join_condition("other")
            & (col("other.region") == col("box.region"))
            & (col("other.box_id") < col("box.box_id"))
        )
        return (
            cells.alias("cell")
            .join(self.boxes.alias("box"), _box_join_condition("box"))
            .join(self.boxes.alias("other"), is_duplicate_match, "left_anti")
            .select("cell.*", "box.region")
        )


def _box_join_condition(box_alias: str) -> Column:
    return (col("cell.area_id") == col(f"{box_alias}.area_id")) & is_in_box(box_alias)
