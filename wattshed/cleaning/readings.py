"""Clean load, solar and wind readings.

All feeds are first normalised to a common *readings* schema: `kind`, `area_id`, `datetime_utc`,
`region`, `gridconnectiontype`, the four measures, `fetched_at` and `reading_id`. Values are never
imputed or clamped; slightly negative generation is valid.

When a `PartitionPlan` is passed as `spread`, the fact table is partitioned according to that plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_divide

from wattshed.functions.instants import may_be_within_bounds, parse_instant, within
from wattshed.functions.measures import finite
from wattshed.operators.columns import evaluate_once
from wattshed.operators.spread import PartitionPlan, file_partition_keys
from wattshed.operators.versions import (
    VERSION_COLUMNS,
    get_latest_records,
    get_latest_records_partitioned,
)
from wattshed.settings import Bounds

AREA_TIMESTAMP_KEY = ("area_id", "datetime_utc")
SERIES_KEY = ("area_id", "region", "source")
MEASUREMENT_KEY = (*AREA_TIMESTAMP_KEY, "kind", "region", "gridconnectiontype")
MEASURES = ("measured_mw", "dayahead_mw", "capacity_mw", "load_factor")

# Mapping from standard column names to raw column names, per feed kind.
_GENERATION_COLUMNS = {
    "region": "region",
    "measured_mw": "measured",
    "dayahead_mw": "dayaheadforecast",
    "capacity_mw": "monitoredcapacity",
}
_RAW_COLUMNS = {
    "load": {"measured_mw": "totalload", "dayahead_mw": "dayaheadforecast"},
    "solar": {**_GENERATION_COLUMNS, "load_factor": "loadfactor"},
    "wind": {**_GENERATION_COLUMNS, "gridconnectiontype": "gridconnectiontype"},
}


def standardise(raw_df: DataFrame, kind: str, keep_raw: bool = False) -> DataFrame:
    """Map a raw batch or streaming feed to the readings schema without dropping any rows."""
    column_mapping = _RAW_COLUMNS[kind]
    columns = {"kind": lit(kind), "datetime_utc": parse_instant(raw_df["datetime"])}
    for name in ("region", "gridconnectiontype"):
        columns[name] = (
            raw_df[name] if name in column_mapping else lit(None).cast("string")
        )
    for name in MEASURES:
        null_double = lit(None).cast("double")
        columns[name] = (
            finite(raw_df[column_mapping[name]])
            if name in column_mapping
            else null_double
        )
    readings = raw_df.withColumns(columns)
    return (
        readings
        if keep_raw
        else readings.select(*MEASUREMENT_KEY, *MEASURES, *VERSION_COLUMNS)
    )


def standardise_with_prefilter(
    raw_df: DataFrame, kind: str, bounds: Bounds
) -> DataFrame:
    """Standardise a feed, prefiltering by time before parsing. Rows just out of bounds may remain."""
    return standardise(raw_df.filter(may_be_within_bounds("datetime", bounds)), kind)


def with_parse_barrier(readings: DataFrame) -> DataFrame:
    """Force timestamp parsing at this point in the plan so downstream filters do not repeat it."""
    return readings.withColumn("datetime_utc", evaluate_once(col("datetime_utc")))


def filter_to_period(readings: DataFrame, bounds: Bounds) -> DataFrame:
    """Return the readings whose timestamp is within the bounds."""
    return with_parse_barrier(readings).filter(within("datetime_utc", bounds))


def with_area_regions(df: DataFrame, areas: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `coverage_region` and `zoom_region` of each row's area."""
    regions = areas.select("area_id", "coverage_region", "zoom_region")
    return df.join(regions, "area_id", how)


def has_complete_key() -> Column:
    """Check that a reading has a non-null timestamp and, except for load, a non-null region."""
    has_region = (col("kind") == "load") | col("region").isNotNull()
    return col("datetime_utc").isNotNull() & has_region


def has_valid_region() -> Column:
    """Require a region for generation, and reject wind rows that collide with the computed total."""
    is_wind_total = (col("kind") == "wind") & (col("region") == col("coverage_region"))
    return (col("kind") == "load") | (col("region").isNotNull() & ~is_wind_total)


def filter_valid_readings(
    readings: DataFrame, areas: DataFrame, bounds: Bounds
) -> DataFrame:
    """Return all versions of the valid, in-bounds readings, joined with their area's regions."""
    # Region filters, here or downstream, run first so that dropped rows are never parsed.
    return filter_to_period(
        with_area_regions(readings, areas).filter(has_valid_region()), bounds
    )


def build_load_fact(
    valid_readings: DataFrame,
    with_version: bool = False,
    spread: PartitionPlan | None = None,
) -> DataFrame:
    """Return the latest load and its forecast per area and timestamp."""
    load = valid_readings.filter(col("kind") == "load")
    value_columns = ["coverage_region", "measured_mw", "dayahead_mw"]
    return get_latest_records_partitioned(
        load, AREA_TIMESTAMP_KEY, [], value_columns, spread
    ).select(
        *AREA_TIMESTAMP_KEY,
        col("coverage_region").alias("region"),
        col("measured_mw").alias("load_mw"),
        "dayahead_mw",
        *(reversed(VERSION_COLUMNS) if with_version else ()),
    )


def build_solar_fact(
    valid_readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    spread: PartitionPlan | None = None,
) -> DataFrame:
    """Return the latest solar reading per area, timestamp and region.

    Solar regions are nested within the area, so they are never summed. `load_factor` is a
    percentage.
    """
    solar = valid_readings.filter(col("kind") == "solar")
    solar = get_latest_records_partitioned(
        solar, AREA_TIMESTAMP_KEY, ["region"], measures, spread
    )
    return solar.select(
        *AREA_TIMESTAMP_KEY, "region", lit("solar").alias("source"), *measures
    )


def build_wind_fact(
    valid_readings: DataFrame,
    areas: DataFrame | None,
    measures: Sequence[str] = MEASURES,
    spread: PartitionPlan | None = None,
) -> DataFrame:
    """Sum the latest wind readings per region and, if `areas` is given, per area.

    Sums ignore nulls and are null only if all inputs are null. `load_factor` is a fraction.
    """
    additive_measures = [name for name in measures if name != "load_factor"]
    wind = valid_readings.filter(col("kind") == "wind")
    latest = get_latest_records_partitioned(
        wind,
        AREA_TIMESTAMP_KEY,
        ["region", "gridconnectiontype"],
        additive_measures,
        spread,
    )
    if spread is None:
        # Repartition before the explode so each row is shuffled once, not once per total.
        latest = latest.repartition(*AREA_TIMESTAMP_KEY)
    if areas is not None:
        rollup_region = explode(array("region", "coverage_region"))
        latest = with_area_regions(latest, areas).withColumn("region", rollup_region)
    by_region = latest.groupBy(
        *AREA_TIMESTAMP_KEY, "region", *file_partition_keys(spread, AREA_TIMESTAMP_KEY)
    )
    totals = by_region.agg(*(F.sum(name).alias(name) for name in additive_measures))
    if "load_factor" in measures:
        totals = totals.withColumn(
            "load_factor", try_divide("measured_mw", "capacity_mw")
        )
    return totals.select(
        *AREA_TIMESTAMP_KEY, "region", lit("wind").alias("source"), *measures
    )


def build_generation_fact(
    valid_readings: DataFrame,
    areas: DataFrame,
    measures: Sequence[str] = MEASURES,
    spread: PartitionPlan | None = None,
) -> DataFrame:
    """Union the solar and wind facts. Requesting fewer measures reduces the shuffle size.

    `region` includes both area totals and subregions, so summing across it would double-count.
    """
    solar = build_solar_fact(valid_readings, measures, spread)
    return solar.unionByName(build_wind_fact(valid_readings, areas, measures, spread))


def filter_readings_by_region(
    valid_readings: DataFrame, region_column: str
) -> DataFrame:
    """Return the readings that contribute to each area's `coverage_region` or `zoom_region`.

    Filtering before any shuffle is much cheaper than filtering the resulting fact tables.
    """
    is_coverage_region = col(region_column) == col("coverage_region")
    is_additive = col("kind") != "solar"
    return valid_readings.filter(
        (col("region") == col(region_column)) | (is_coverage_region & is_additive)
    )


def get_latest_region_readings(
    readings: DataFrame, measures: Sequence[str] = ("measured_mw",)
) -> DataFrame:
    """Return the latest version of each reading for one region, ready to be summed by `source`."""
    latest = get_latest_records(readings, MEASUREMENT_KEY, measures)
    return latest.select(*AREA_TIMESTAMP_KEY, col("kind").alias("source"), *measures)


def union_load_and_generation(load: DataFrame, generation: DataFrame) -> DataFrame:
    """Append load to the generation fact as a third source."""
    aligned_load = load.withColumnRenamed("load_mw", "measured_mw").withColumn(
        "source", lit("load")
    )
    return generation.unionByName(aligned_load, allowMissingColumns=True)
