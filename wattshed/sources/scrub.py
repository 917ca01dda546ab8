"""Detect Parquet corruption that does not change file sizes.

Parquet stores a CRC for every page, but readers do not verify it by default, so a bit flip can
silently change a value. A scrub decodes every page and verifies its CRC. It needs no precomputed
checksums, so it works on any Parquet file written by Spark. Footers have no CRC, so footer
corruption is detected only if it prevents rows from being read.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    col,
    count,
    count_if,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattshed.sources.folders import DATA_FILE_GLOB, Folder

# With these options, a task stops reading a split at its first corrupt page and moves to the next split.
_VERIFY_READ_OPTIONS = {
    "parquet.page.verify-checksum.enabled": "true",
    "ignoreCorruptFiles": "true",
}


def scrub_files(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Return each `file` with its footer row count (`n_rows`) and decoded row count (`n_sound`).

    Files are read in splits, and each task emits one partial aggregate per file. Files with no rows
    or an unreadable footer are omitted.
    """
    df = spark.read.load(list(folders), "parquet", schema, **_VERIFY_READ_OPTIONS)
    by_file = df.select("*", col("_metadata.file_path").alias("_file")).groupBy("_file")
    # Always true, but Spark cannot optimize it away, which forces every column to be decoded.
    is_decoded = bit_count(xxhash64(*(df[name] for name in df.columns))) >= 0
    footer_counts_df = by_file.agg(count("*").alias("n_rows"))
    decoded_counts_df = by_file.agg(count_if(is_decoded).alias("n_sound"))
    return (
        footer_counts_df.join(decoded_counts_df, "_file", "left")
        .fillna(0)
        .withColumnRenamed("_file", "file")
    )


def find_corrupt_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> list[str]:
    """Return the folders of a single table that contain a corrupt or unreadable Parquet file.

    Folders are identified by their last two path segments. Other file formats are ignored.
    """
    file_counts = {
        path: Folder(spark, path).count(f"{DATA_FILE_GLOB}.parquet") for path in folders
    }
    folders = [path for path in folders if file_counts[path]]
    if not folders:
        return []
    folder_key = substring_index(substring_index("file", "/", -3), "/", 2)
    row_counts_match = bool_and(col("n_sound") == col("n_rows"))
    summary_df = (
        scrub_files(spark, folders, schema)
        .groupBy(folder_key)
        .agg(count("*"), row_counts_match)
    )
    stats_by_folder = {unquote(name): stats for name, *stats in summary_df.collect()}

    def is_intact(path: str) -> bool:
        n_scanned, all_decoded = stats_by_folder.get(
            "/".join(path.split("/")[-2:]), (0, True)
        )
        return all_decoded and (
            n_scanned == file_counts[path] or _has_all_footers(spark, path, schema)
        )

    return [path for path in folders if not is_intact(path)]


def _has_all_footers(spark: SparkSession, folder: str, schema: StructType) -> bool:
    """Check that every footer is readable, to distinguish empty files from corrupt ones."""
    try:
        spark.read.load(folder, "parquet", schema, ignoreCorruptFiles=False).count()
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return False
    return True
