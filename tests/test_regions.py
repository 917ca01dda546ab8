"""Test the region lookup for grid cells, with and without an index."""

import pytest

from tests import builders as b
from tests.helpers import assert_same_rows, get_physical_plan, values
from wattshed import Dataset
from wattshed.cleaning.regions import RegionLookup, build_cell_region_index


def test_index_has_one_row_per_cell_and_region(dataset_of):
    coordinates = [(50.0, -0.0), (50.0, 0.0), (51.0, 1.0), (52.0, 1.0)]
    data = dataset_of(
        region_boxes=[
            b.box("Both", (51, 0, 50, 1)),
            b.box("Both", (50, 0, 49, 0)),
            b.box("Corner", (51.5, 1, 51, 2)),
            b.box("Elsewhere", area_id=2),
        ],
        weather_cells=[
            b.cell(f"2024-07-06T{hour}:00:00", *lat_lon)
            for hour in (10, 11)
            for lat_lon in coordinates
        ],
    )
    cells = data.raw("weather_cells")
    assert values(build_cell_region_index(cells, data.boxes)) == [
        (1, 50, 0, "Both"),
        (1, 51, 1, "Both"),
        (1, 51, 1, "Corner"),
    ]
    assert RegionLookup.indexed(cells, data.boxes).assign(cells).count() == 8


@pytest.mark.parametrize("step", [RegionLookup.covered, RegionLookup.assign])
def test_indexed_lookup_matches_unindexed_lookup(spark, odd_dir, step):
    data = Dataset(spark, odd_dir)
    cells = data.raw("weather_cells").drop("u10", "v10", "ssrd")
    actual_df = step(RegionLookup.indexed(cells, data.boxes), cells)
    assert "north#" not in get_physical_plan(
        actual_df
    ) and "hashpartitioning" not in get_physical_plan(actual_df)
    assert_same_rows(actual_df, step(RegionLookup(data.boxes), cells))


def test_index_is_skipped_when_too_large_to_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("wattshed.cleaning.regions.MAX_INDEX_BYTES", 100)
    data = Dataset(spark, odd_dir)
    assert RegionLookup.indexed(data.raw("weather_cells"), data.boxes).index is None
