"""Checks for primary and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from wattshed.cleaning.dimensions import DimensionKeys
from wattshed.cleaning.readings import MEASUREMENT_KEY, has_complete_key
from wattshed.cleaning.weather import CELL_HOUR_KEY
from wattshed.functions.measures import all_not_null
from wattshed.operators.columns import create_literal_df, explode_variants, union_all
from wattshed.quality.strict import fail_on_any
from wattshed.schemas import DIMENSIONS, FOREIGN_KEYS, STAR_SCHEMA
from wattshed.sources.folders import checkpoint


def _count_key_violations(
    df: DataFrame, table_name: Column, key: Sequence[str], is_key_complete: Column
) -> DataFrame:
    key_counts_df = df.groupBy(*key).agg(
        count("*").alias("n"),
        (F.min("reading_id") < F.max("reading_id")).alias("restated"),
    )
    return key_counts_df.groupBy(table_name.alias("table_name"), "area_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_key_complete, 0).otherwise(col("n"))).alias("n_null_key"),
        count_if(is_key_complete).alias("n_keys"),
        count_if(is_key_complete & (col("n") > 1)).alias("n_duplicate_keys"),
        count_if(is_key_complete & col("restated")).alias("n_restated_keys"),
    )


def check_raw_keys(
    readings_df: DataFrame, raw_cells_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Count the null and duplicate keys that would fail a direct load, per raw table and area."""
    feed_name = concat("kind", lit("_readings"))
    readings_report_df = _count_key_violations(
        readings_df, feed_name, MEASUREMENT_KEY, has_complete_key()
    )
    cells_report_df = _count_key_violations(
        raw_cells_df, lit("weather_cells"), CELL_HOUR_KEY, all_not_null(*CELL_HOUR_KEY)
    )
    is_valid = (col("n_null_key") == 0) & (col("n_duplicate_keys") == 0)
    report_df = readings_report_df.unionByName(cells_report_df).withColumn(
        "is_valid", is_valid
    )
    if strict:
        report_df = checkpoint(report_df)
        fail_on_any(
            report_df.filter(~col("is_valid")),
            "null or duplicate keys in the raw feeds",
        )
    return report_df


def require_primary_keys(tables: Mapping[str, DataFrame | Sequence[DataFrame]]) -> None:
    """Raise if a warehouse table has a duplicate key or a null in a required column.

    A table may be passed as partitions with disjoint keys, such as months. Each partition is
    checked independently.
    """

    def find_violations(name: str, df: DataFrame) -> DataFrame:
        schema = STAR_SCHEMA[name]
        return (
            df.groupBy(*schema.key)
            .agg(
                count("*").alias("n_rows"),
                bool_and(all_not_null(*schema.required)).alias("is_filled"),
            )
            .filter((col("n_rows") > 1) | ~col("is_filled"))
            .select(
                lit(name).alias("table_name"), to_json(struct("*")).alias("finding")
            )
        )

    violations_df = union_all(
        find_violations(name, df)
        for name, table in tables.items()
        for df in ([table] if isinstance(table, DataFrame) else table)
    )
    fail_on_any(violations_df, "duplicate keys or nulls in required columns")


def require_foreign_keys(
    referenced_keys: DimensionKeys, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise if a referenced key is missing from its dimension, without rescanning the fact tables."""
    keys_by_dimension = {
        "dim_datetime": referenced_keys.instants,
        "dim_region": referenced_keys.feeds,
        "dim_source": referenced_keys.feeds.filter("is_generation"),
    }
    orphans_df = union_all(
        keys_df.join(dimensions[name], list(DIMENSIONS[name].key), "left_anti").select(
            lit(name).alias("table_name"), to_json(struct("*")).alias("finding")
        )
        for name, keys_df in keys_by_dimension.items()
    )
    fail_on_any(orphans_df, "keys of the facts that their dimension lacks")


def _normalize_dimension_key(key_column: str) -> dict[str, Column]:
    """Project a dimension key onto a common schema so all dimensions can be checked in one pass."""
    dimension_key = DIMENSIONS[FOREIGN_KEYS[key_column]].key
    key_fields = {
        name: (
            col(name)
            if name in dimension_key
            else lit(None).cast(schema.required[name])
        )
        for schema in DIMENSIONS.values()
        for name in schema.key
    }
    return {"key_column": lit(key_column), **key_fields}


def _foreign_key_columns(fact_name: str) -> list[str]:
    return [column for column in FOREIGN_KEYS if column in STAR_SCHEMA[fact_name].key]


def _count_key_usage(fact_name: str, fact_df: DataFrame) -> DataFrame:
    """Count fact rows per foreign key, adding zero counts so an empty table is still reported."""
    key_columns = _foreign_key_columns(fact_name)
    keys_df = fact_df.select(
        explode_variants(map(_normalize_dimension_key, key_columns))
    )
    zero_counts = [{"key_column": column, "count": 0} for column in key_columns]
    usage_df = union_all(
        [
            keys_df.groupBy(*keys_df.columns).count(),
            create_literal_df(fact_df.sparkSession, zero_counts),
        ]
    )
    return usage_df.withColumn("fact_name", lit(fact_name))


def check_foreign_keys(
    facts: Mapping[str, DataFrame],
    dimensions: Mapping[str, DataFrame],
    strict: bool = False,
) -> DataFrame:
    """Count orphaned rows and distinct missing keys per fact table and foreign key column.

    Each fact table is scanned once and aggregated to its distinct keys before the join.
    """
    dimension_keys_df = union_all(
        dimensions[dimension].select(
            explode_variants([_normalize_dimension_key(column)])
        )
        for column, dimension in FOREIGN_KEYS.items()
    )
    join_key = struct(*dimension_keys_df.columns).alias("key")
    orphan_count = when(col("is_known"), 0).otherwise(col("count"))
    report_df = (
        union_all(_count_key_usage(name, fact_df) for name, fact_df in facts.items())
        .select("fact_name", "key_column", "count", join_key)
        .join(
            dimension_keys_df.select(join_key, lit(True).alias("is_known")),
            "key",
            "left",
        )
        .groupBy("fact_name", "key_column")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(orphan_count).alias("n_orphans"),
            count_if(orphan_count > 0).alias("n_missing_keys"),
        )
    )
    if strict:
        report_df = checkpoint(report_df)
        fail_on_any(
            report_df.filter("n_orphans > 0"),
            "fact rows without a match in their dimension",
        )
    return report_df
