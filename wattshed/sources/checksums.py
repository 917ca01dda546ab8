"""Content checksums for CSV and JSON tables, to detect changes even when file sizes are unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, xxhash64

from wattshed.operators.columns import union_all


def compute_text_checksums(
    spark: SparkSession, table_paths: Mapping[str, list[str]]
) -> dict[str, str]:
    """Compute each table's checksum from its directories: the line count and sum of line hashes.

    A single job reads all tables in splits, and each task emits one partial aggregate row. The sum
    is independent of file layout and location, so a copy has the same checksum. It detects
    accidental changes, not tampering. Data that the file system fails to read counts as missing.
    """
    checksums = dict.fromkeys(table_paths, "0:0")
    reader = spark.read.option("ignoreCorruptFiles", True)
    line_dfs = [
        reader.text(paths).withColumn("name", lit(name))
        for name, paths in table_paths.items()
        if paths
    ]
    if line_dfs:
        hash_sum = F.sum(xxhash64("value").cast("decimal(38, 0)"))
        checksums_df = (
            union_all(line_dfs)
            .groupBy("name")
            .agg(concat_ws(":", count("*"), hash_sum))
        )
        checksums.update(checksums_df.collect())
    return checksums


def find_modified_tables(
    spark: SparkSession,
    table_paths: Mapping[str, list[str]],
    stored_checksums: Mapping[str, str | None],
) -> set[str]:
    """Return tables whose checksum has changed. Tables without a stored checksum are not read."""
    tables_to_check = {
        name: paths for name, paths in table_paths.items() if stored_checksums.get(name)
    }
    return {
        name
        for name, checksum in compute_text_checksums(spark, tables_to_check).items()
        if checksum != stored_checksums[name]
    }
