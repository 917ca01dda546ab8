"""Flatten monthly weather archives into tables of grid cells.

Each archive is one row. Its `grids` array has one entry per file and variable, containing three
axes and a flat array of samples in row-major (time, latitude, longitude) order.
"""

from functools import reduce
from operator import and_, mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    nullifzero,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wattshed.functions.measures import all_not_null, finite, wind_speed
from wattshed.operators.columns import explode_variants
from wattshed.sources.feeds import GRID_ALIASES, GRID_VARIABLES
from wattshed.sources.store import Table

ARCHIVE_PROBLEMS = Table("archive_problems", "csv")

# Maximum cells per archive slice, each of which is exploded by a single task (6 MB of samples).
MAX_SLICE_CELLS = 250_000

ARCHIVE_COLUMNS = ("archive_id", "area_id", "month_start")
_AXES = ("times", "latitudes", "longitudes")


def _entry_rejection_reason(entry: Column) -> Column:
    """Return the rejection reason for a grid entry, or null if it is valid."""
    sizes = [array_size(entry[axis]) for axis in _AXES]
    has_valid_axes = reduce(
        and_,
        (
            (size > 0)
            & (size == array_size(array_distinct(array_compact(entry[axis]))))
            for axis, size in zip(_AXES, sizes)
        ),
    )
    expected_samples = reduce(mul, (size.cast("double") for size in sizes))
    return when(~has_valid_axes.eqNullSafe(True), "bad_axis").when(
        ~array_size(entry["samples"]).eqNullSafe(expected_samples), "wrong_sample_count"
    )


def _selected_entry_index(variable: str) -> Column:
    """Return the index of a variable's first valid entry by alias priority, path and position."""

    def build_sort_key(entry: Column, index: Column) -> Column:
        priority = array_position(lit(list(GRID_ALIASES[variable])), entry["var_name"])
        path = entry["file_path"]
        sort_key = struct(priority, path.isNull(), path, index.alias("index"))
        return when((priority > 0) & get("defects", index).isNull(), sort_key)

    return array_min(transform("grids", build_sort_key))["index"]


def _inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Add rejection reasons as `defects`, and one column per variable with its selected entry."""
    return archives_df.withColumn(
        "defects", transform("grids", _entry_rejection_reason)
    ).withColumns(
        {
            variable: get("grids", _selected_entry_index(variable))
            for variable in GRID_VARIABLES
        }
    )


def with_variable_count(archives_df: DataFrame) -> DataFrame:
    """Add `n_variables`, the number of `GRID_VARIABLES` that have a valid entry."""
    count = sum(col(variable).isNotNull().cast("int") for variable in GRID_VARIABLES)
    return _inspect_archives(archives_df).select(
        *archives_df.columns, count.alias("n_variables")
    )


def find_archive_problems(archives_df: DataFrame) -> DataFrame:
    """Return one row for each invalid entry and each variable missing from an archive."""

    def build_problem(path: Column, name: Column, reason: Column) -> Column:
        return struct(
            path.alias("file_path"), name.alias("var_name"), reason.alias("problem")
        )

    entry_problems = zip_with(
        "grids",
        "defects",
        lambda entry, reason: build_problem(
            entry["file_path"], entry["var_name"], reason
        ),
    )
    null_path = lit(None).cast("string")
    missing_variables = array(
        *(
            build_problem(
                null_path, lit(name), when(col(name).isNull(), "variable_missing")
            )
            for name in GRID_VARIABLES
        )
    )
    problems = coalesce(concat(entry_problems, missing_variables), missing_variables)
    return (
        _inspect_archives(archives_df)
        .select(*ARCHIVE_COLUMNS, inline(problems))
        .filter("problem IS NOT NULL")
    )


def _align_axis(axis: str) -> Column:
    """Union the selected entries' coordinates, with each one's index per entry (null if absent)."""

    def lookup_indexes(coordinate: Column) -> Column:
        positions = {
            name: array_position(col(name)[axis], coordinate) for name in GRID_VARIABLES
        }
        indexes = (
            (nullifzero(pos) - 1).cast("int").alias(name)
            for name, pos in positions.items()
        )
        return struct(coordinate.alias("coordinate"), *indexes)

    entry_axes = array_compact(array(*(col(name)[axis] for name in GRID_VARIABLES)))
    coordinates = flatten(entry_axes)
    if axis != "times":
        # Adding zero normalizes -0.0 to 0.0, so the equator or prime meridian is not duplicated.
        coordinates = transform(coordinates, lambda degrees: degrees + 0.0)
    return transform(array_distinct(coordinates), lookup_indexes)


def _time_steps() -> Column:
    """Return each variable's samples per time step, or null where it has no data for that step."""

    def build_step(time: Column) -> Column:
        step_samples = []
        for name in GRID_VARIABLES:
            entry = col(name)
            size = array_size(entry["latitudes"]) * array_size(entry["longitudes"])
            step_samples.append(
                F.slice(entry["samples"], time[name] * size + 1, size).alias(name)
            )
        return struct(time["coordinate"].alias("valid_time"), *step_samples)

    return transform("times", build_step)


def split_into_time_slices(
    archives_df: DataFrame, max_slice_cells: int = MAX_SLICE_CELLS
) -> DataFrame:
    """Split each distinct archive into rows of consecutive time `steps`, numbered by `slice`.

    A slice has at most `max_slice_cells` cells, unless a single time step exceeds that. One shuffle
    both deduplicates the archives and distributes the slices across tasks, with the samples still
    packed in arrays.
    """
    widths = {
        f"{name}_width": array_size(col(name)["longitudes"]) for name in GRID_VARIABLES
    }
    axes = {axis: _align_axis(axis) for axis in _AXES}
    cells_per_step = array_size("latitudes").cast("long") * array_size("longitudes")
    steps_per_slice = greatest(
        floor(try_divide(lit(max_slice_cells), cells_per_step)), lit(1)
    ).cast("int")
    slice_starts = sequence(lit(1), nullifzero(array_size("steps")), steps_per_slice)
    slices = transform(
        slice_starts, lambda start: F.slice("steps", start, steps_per_slice)
    )
    grid_columns = (*ARCHIVE_COLUMNS, *widths, "latitudes", "longitudes")
    return (
        _inspect_archives(archives_df)
        .select(*ARCHIVE_COLUMNS, *GRID_VARIABLES, explode_variants([widths | axes]))
        .select(*grid_columns, explode_variants([{"steps": _time_steps()}]))
        .select(*grid_columns, posexplode(slices).alias("slice", "steps"))
        .dropDuplicates(["archive_id", "slice"])
    )


def _cell_offsets() -> Column:
    """Return each cell's coordinates and its offset into each variable's samples for one step."""

    def build_cell(latitude: Column, longitude: Column) -> Column:
        offsets = (
            (latitude[name] * col(f"{name}_width") + longitude[name]).alias(
                f"{name}_offset"
            )
            for name in GRID_VARIABLES
        )
        return struct(
            latitude["coordinate"].alias("latitude"),
            longitude["coordinate"].alias("longitude"),
            *offsets,
        )

    return flatten(
        transform(
            "latitudes",
            lambda lat: transform("longitudes", lambda lon: build_cell(lat, lon)),
        )
    )


def merge_variables(
    archives_df: DataFrame, max_slice_cells: int = MAX_SLICE_CELLS
) -> DataFrame:
    """Merge the three variables into one row per archive, time and cell in any selected entry.

    Axes are aligned once per archive and samples are then looked up by index. This avoids shuffling
    the cells, which outnumber the archives by orders of magnitude. Large archives are exploded in
    parallel by time slice. Duplicate archives are dropped.
    """
    has_sample = reduce(
        or_, (all_not_null(name, f"{name}_offset") for name in GRID_VARIABLES)
    )
    return (
        split_into_time_slices(archives_df, max_slice_cells)
        .select(
            *ARCHIVE_COLUMNS, "steps", explode_variants([{"places": _cell_offsets()}])
        )
        .select(*ARCHIVE_COLUMNS, "places", inline("steps"))
        .select(*ARCHIVE_COLUMNS, "valid_time", *GRID_VARIABLES, inline("places"))
        .filter(has_sample)
        .select(
            *ARCHIVE_COLUMNS,
            "valid_time",
            "latitude",
            "longitude",
            *(
                finite(get(name, f"{name}_offset")).alias(name)
                for name in GRID_VARIABLES
            ),
        )
        .withColumn("wind_speed", wind_speed(col("u10"), col("v10")))
    )
