"""Small reshaping helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a `select` so that it is evaluated once per row.

    Catalyst inlines an ordinary expression into every downstream filter that references it. It
    does not inline through a generator, and this one yields exactly one row.
    """
    return explode(array(expr))


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """In a `select`, explode each row into one row per variant, with the variant's columns."""
    structs = (
        struct(*(expr.alias(name) for name, expr in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, this starts no Python worker."""
    literals = ({name: lit(value) for name, value in row.items()} for row in rows)
    return spark.range(1, numPartitions=1).select(explode_variants(literals))
