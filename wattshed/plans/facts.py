"""Queries for the cleaned fact tables, dimension tables and derived views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wattshed.cleaning import dimensions, readings, views, weather
from wattshed.cleaning.regions import RegionLookup, build_cell_region_index
from wattshed.dataset import Dataset
from wattshed.functions.instants import within
from wattshed.jobs import warehouse, weather_ingest
from wattshed.operators.columns import union_all
from wattshed.plans.inputs import create_scratch_store
from wattshed.settings import DEFAULTS, Settings


def clean_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest load and load forecast per area and timestamp in the period."""
    return Dataset(spark, data_dir, settings).load()


def clean_solar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest solar reading per area, timestamp and region; regions are never summed."""
    return readings.build_solar_fact(
        Dataset(spark, data_dir, settings).admitted(["solar"])
    )


def clean_wind(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the latest wind readings per region and add a total for each area."""
    dataset = Dataset(spark, data_dir, settings)
    return readings.build_wind_fact(dataset.admitted(["wind"]), dataset.areas)


def wind_by_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return wind per region without area totals, so summing rows does not double count."""
    return readings.build_wind_fact(
        Dataset(spark, data_dir, settings).admitted(["wind"]), areas=None
    )


def fact_generation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write solar and wind to one fact table, sorted by timestamp within each area."""
    table = warehouse.TABLES["fact_generation"].fully_sorted()
    generation_df = Dataset(spark, data_dir, settings).generation()
    return create_scratch_store(spark, "generation").publish(table, generation_df)


def sort_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all load, solar and wind values, sorted by area, timestamp, region and source."""
    sort_keys = ("area_id", "datetime_utc", "region", "source")
    return (
        Dataset(spark, data_dir, settings)
        .series()
        .select(*sort_keys, "measured_mw")
        .orderBy(*sort_keys)
    )


def prepare_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest record per cell and hour, with standard column names and wind speed."""
    return Dataset(spark, data_dir, settings).cells()


def filter_utc_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the prepared grid to the period's full UTC days."""
    return prepare_grid(spark, data_dir, settings).filter(
        within("valid_time", settings.utc_bounds)
    )


def cell_region_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each distinct grid cell to every region whose bounding box contains it."""
    dataset = Dataset(spark, data_dir, settings)
    return build_cell_region_index(dataset.raw("weather_cells"), dataset.boxes)


def filter_bbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each row of the prepared grid to every region whose bounding box contains its cell."""
    dataset = Dataset(spark, data_dir, settings)
    return RegionLookup.indexed(dataset.raw("weather_cells"), dataset.boxes).assign(
        dataset.cells()
    )


def spatial_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute latitude-weighted means per region and hour, including hours outside the period."""
    dataset = Dataset(spark, data_dir, settings)
    cells_df = dataset.raw("weather_cells")
    return weather.compute_regional_means_from_raw(
        cells_df, RegionLookup.indexed(cells_df, dataset.boxes)
    )


def regional_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each region's hourly weather series for the period as CSV and return it."""
    series_df = Dataset(spark, data_dir, settings).regional_weather()
    return create_scratch_store(spark, "weather").publish(
        weather_ingest.SERIES, series_df
    )


def sink_weather_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the regional weather as CSV and return the hour count and time range per region."""
    return (
        regional_weather(spark, data_dir, settings)
        .groupBy("area_id", "region")
        .agg(
            count("*").alias("n_hours"),
            F.min("datetime_utc").alias("first_utc"),
            F.max("datetime_utc").alias("last_utc"),
        )
    )


def scan_weather_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the regional weather as CSV and read it back, matching columns by name."""
    store = create_scratch_store(spark, "weather")
    store.publish(
        weather_ingest.SERIES, Dataset(spark, data_dir, settings).regional_weather()
    )
    return weather_ingest.read_series(store)


def clean_weather(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the local period's weather fact from the published series, with radiation in watts."""
    return weather.build_weather_fact(
        scan_weather_csv(spark, data_dir, settings), settings.local_bounds
    )


def fact_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count and time range of each fact table."""
    stats_df = warehouse.describe_tables(Dataset(spark, data_dir, settings).facts())
    return stats_df.select("table_name", "n_rows", "first_utc", "last_utc")


def observed_instants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct timestamps across all fact tables."""
    return dimensions.get_distinct_timestamps(
        Dataset(spark, data_dir, settings).observations()
    )


def dim_datetime(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return local calendar attributes for every timestamp in the fact tables."""
    return dimensions.dim_datetime(
        Dataset(spark, data_dir, settings).observations(), settings.time_zone
    )


def dim_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every region in the fact tables and the feeds available for it."""
    return dimensions.dim_region(Dataset(spark, data_dir, settings).observations())


def dimension_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the region and source dimension members for use as dashboard filter options."""
    dimension_dfs = {
        "region": dim_region(spark, data_dir, settings),
        "source": dimensions.dim_source(spark),
    }
    return union_all(
        df.withColumns({"dimension": lit(name), "member": col(name)})
        for name, df in dimension_dfs.items()
    ).select("dimension", "area_id", "member")


def coverage_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join area-level solar and wind to every load timestamp and add the coverage ratio."""
    return Dataset(spark, data_dir, settings).coverage()


def coverage_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return quarter-hourly coverage with all calendar dimension attributes."""
    ratios_df = coverage_view(spark, data_dir, settings).select(
        *readings.AREA_TIMESTAMP_KEY, "coverage_ratio"
    )
    return dimensions.with_calendar_attributes(ratios_df, settings.time_zone)


def resample_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample solar and wind output to hourly means per region."""
    dataset = Dataset(spark, data_dir, settings)
    return views.resample_hourly(
        dataset.generation(["measured_mw"], dataset.spread("fact_generation"))
    )


def pair_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the zoom region's solar and wind output for timestamps that have both."""
    return Dataset(spark, data_dir, settings).source_pairs()


def weather_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the zoom region's hourly weather to its hourly solar and wind output."""
    return Dataset(spark, data_dir, settings).weather_hourly()
