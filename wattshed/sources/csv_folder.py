"""Read and write CSV extracts laid out as `<folder>/<area_id>/<kind>/<file name>`.

A folder with files for a single area does not need this layout. In that case the caller supplies
the area, and each file's kind is the first `load`, `solar` or `wind` that appears as a whole word
in its path, as in `export_solar_2024.csv`.

File names are percent-decoded. A name that exceeds the file system's limit is split into nested
folders, with `%` as the continuation marker. Spark ignores names that start with `_` or `.`.
Reading never modifies the folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
    xxhash64,
)

from wattshed.errors import MissingInputError, SettingsError
from wattshed.operators.joins import materialize_lookup
from wattshed.sources import series_csv
from wattshed.sources.feeds import KINDS
from wattshed.sources.folders import Folder, checkpoint, checkpoint_to_parquet

FILE_COLUMNS = ("path", "area_id", "kind", "file_name")

_KIND_PATTERN = "|".join(KINDS)
_PATH_LAYOUT_PATTERN = rf"(?s)^(-?\d+)/({_KIND_PATTERN})/(.+)"
_KIND_WORD_PATTERN = rf"(?i)(?<![a-z])({_KIND_PATTERN})(?![a-z])"
_BYTE_ORDER_MARK_BYTES = 3
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2)\z"
# Split names at this length, leaving room for one more encoded character in the 255-byte limit.
_LONG_NAME_BYTES = 228
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV extracts. If `area_id` is set, all files belong to that area.

    Extracts are typically many small files, and each micro-batch costs a commit plus an output file
    per affected day. Batches are therefore limited by size unless `max_files_per_batch` is set.
    """

    spark: SparkSession
    path: str
    area_id: int | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int = 1 << 30

    def __post_init__(self) -> None:
        if not self._folder.exists(".") or self._folder.is_file("."):
            raise MissingInputError(
                f"there is no folder of CSV extracts at {self.path}"
            )

    def n_bytes(self) -> int:
        """Return the total size of all files in bytes."""
        return self._folder.total_bytes()

    def parse(self, lenient: bool = False) -> DataFrame:
        """Parse the files like `series_csv.parse_files`, keyed by this module's `FILE_COLUMNS`.

        `path` is relative to the folder. A file whose area or kind cannot be derived from its path
        is not parsed and gets the status `misplaced`. A file containing only a byte-order mark is
        `empty`. Files ending in `.gz` or `.bz2` are decompressed.

        Large files are read in parallel, one split per task. The header layout and each split's
        line offset are then joined to the lines, using a broadcast join unless there are too many
        splits. The files are read once, eagerly, so later downloads cannot change the result.
        """
        text_df = self._reader().text(self._pattern, lineSep="\n")
        return self._parse(_with_file_metadata(text_df), lenient, text_df.inputFiles())

    def stream(self) -> DataFrame:
        """Stream the lines of new files for `parse_batch`. Each micro-batch contains whole files.

        Each path is read only once, so a file must be complete when it gets its final name.
        Download to a temporary name starting with `_` or `.`, then rename it.
        """
        if self.max_files_per_batch is None:
            rate_limit = {"maxBytesPerTrigger": self.max_bytes_per_batch}
        else:
            rate_limit = {"maxFilesPerTrigger": self.max_files_per_batch}
        reader = self.spark.readStream.options(
            **rate_limit,
            recursiveFileLookup=True,
            # By default, Spark skips files more than a week older than the newest file it has seen.
            maxFileAge="36500d",
        )
        return _with_file_metadata(reader.text(self._pattern, lineSep="\n"))

    def parse_batch(self, batch_df: DataFrame, lenient: bool = False) -> DataFrame:
        """Parse an unmodified micro-batch from `stream` like `parse`, omitting zero-byte files."""
        # Coalesce because Spark packs only a few files per task, however small they are, and each
        # task writes its own output file.
        n_tasks = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self._parse(batch_df.coalesce(n_tasks), lenient, uris=[])

    def _parse(self, raw_df: DataFrame, lenient: bool, uris: list[str]) -> DataFrame:
        # Row IDs are consecutive within a split because a single task reads it sequentially.
        lines_df = checkpoint_to_parquet(
            raw_df.withColumn("row", monotonically_increasing_id()), "lines"
        )
        splits_df = checkpoint(
            self._described(_compute_split_layouts(lines_df, lenient))
        )
        valid_splits_df = materialize_lookup(
            splits_df.filter(col("status") == "ok").drop("n_bytes")
        )
        line_no = col("row") + col("line_offset")
        line = make_valid_utf8("line")
        has_crlf = line.endswith("\r") & (line_no <= col("n_ended_lines"))
        numbered_df = lines_df.join(valid_splits_df, ["uri", "split"]).withColumns(
            {
                "line_no": line_no.cast("int"),
                "line": when(has_crlf, left(line, length(line) - 1)).otherwise(line),
            }
        )
        invalid_df = splits_df.filter((col("status") != "ok") & (col("split") == 0))
        skipped_df = invalid_df.select(*FILE_COLUMNS, "status").unionByName(
            self._without_lines(uris, splits_df)
        )
        return series_csv.parse_lines(numbered_df, FILE_COLUMNS, lenient).unionByName(
            skipped_df.withColumn("line_no", lit(1)), allowMissingColumns=True
        )

    def downloads(self) -> DataFrame:
        """Return the files as `series_files` rows for ingestion. Each must fit in a task's memory.

        `fetched_at` is the file's modification time. A modified file counts as a new download and
        replaces the previously ingested one. Misplaced files are excluded.
        """
        binary_df = self._reader().load(self._pattern, "binaryFile")
        files_df = self._placed(binary_df.withColumn("uri", col("_metadata.file_path")))
        return files_df.filter(~_is_misplaced()).select(
            xxhash64("area_id", "path", "modificationTime", "length").alias("file_id"),
            "area_id",
            "kind",
            "file_name",
            lit(True).alias("forced"),
            col("modificationTime").alias("fetched_at"),
            make_valid_utf8(col("content").cast("string")).alias("body"),
        )

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _pattern(self) -> str:
        """The folder path with glob metacharacters escaped."""
        return "".join(
            f"\\{char}" if char in "\\*?[]{}" else char for char in self._folder.path
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _placed(self, files_df: DataFrame) -> DataFrame:
        """Derive `FILE_COLUMNS` from each file's `uri`."""
        depth = urlparse(quote(self._folder.full_path, safe=":/")).path.count("/")
        relative_path = regexp_replace(
            "uri", f"^[^/]*(//[^/]*)?(/[^/]*){{{depth}}}/", ""
        )
        if self.area_id is None:
            area_id, kind, name = (
                regexp_extract("path", _PATH_LAYOUT_PATTERN, group)
                for group in (1, 2, 3)
            )
        else:
            area_id, name = lit(self.area_id), col("path")
            kind = lower(regexp_extract("path", _KIND_WORD_PATTERN, 1))
        return files_df.withColumn("path", _percent_decode(relative_path)).withColumns(
            {
                "area_id": area_id.try_cast("long"),
                "kind": nullif(kind, lit("")),
                "file_name": _percent_decode(regexp_replace(name, r"%(/|\z)", "")),
            }
        )

    def _described(self, files_df: DataFrame) -> DataFrame:
        status = when(_is_misplaced(), "misplaced").otherwise(col("status"))
        return self._placed(files_df).withColumn("status", status)

    def _without_lines(self, uris: list[str], splits_df: DataFrame) -> DataFrame:
        """Return the empty files, which produce no rows and appear only in Spark's file listing."""
        uri_table = pa.table({"uri": pa.array(uris, pa.string())})
        files_df = self.spark.createDataFrame(uri_table).withColumn(
            "status", lit("empty")
        )
        return (
            self._described(files_df)
            .join(splits_df, "path", "left_anti")
            .select(*FILE_COLUMNS, "status")
        )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each `line` of a text source with its file URI, file size and split offset."""
    return text_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size").alias("n_bytes"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def _is_misplaced() -> Column:
    return col("area_id").isNull() | col("kind").isNull()


def _percent_decode(text: Column) -> Column:
    """Percent-decode a string, preserving plus signs. Invalid encodings are returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _compute_split_layouts(lines_df: DataFrame, lenient: bool) -> DataFrame:
    """Return each split's header layout and the `line_offset` that maps `row` to a line number."""
    file_window = Window.partitionBy("uri")
    cumulative_lines = F.sum("n_lines").over(file_window.orderBy("split"))
    # The reader strips line feeds and the byte-order mark, so only the file size shows whether the
    # last line has a trailing newline.
    size_diff = col("n_bytes") - F.sum(col("line_bytes") + col("n_lines")).over(
        file_window
    )
    is_unterminated = size_diff.isin(-1, _BYTE_ORDER_MARK_BYTES - 1) & ~col(
        "uri"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    splits_df = materialize_lookup(
        lines_df.groupBy("uri", "n_bytes", "split")
        .agg(
            F.min("row").alias("first_row"),
            count("*").alias("n_lines"),
            F.sum(octet_length("line")).alias("line_bytes"),
        )
        .withColumn(
            "line_offset", cumulative_lines - col("n_lines") + 1 - col("first_row")
        )
        .withColumn(
            "n_ended_lines",
            F.sum("n_lines").over(file_window) - is_unterminated.cast("int"),
        )
    )
    first_rows_df = splits_df.filter(col("split") == 0).select(
        col("first_row").alias("row")
    )
    header = regexp_replace(make_valid_utf8("line"), r"\r\z", "")
    headers_df = lines_df.join(first_rows_df, "row", "left_semi").select("uri", "line")
    return splits_df.join(
        series_csv.with_header_layout(headers_df, header, lenient).drop("line"), "uri"
    )


def write_files(extracts_df: DataFrame, path: str) -> int:
    """Write each `body` unchanged to `<area_id>/<kind>/<file_name>` under a new folder.

    Files are written on the executors, and task retries are idempotent. Rows whose kind is not
    load, solar or wind are skipped. Returns the number of files written.
    """
    folder = Folder(extracts_df.sparkSession, path)
    if folder.exists("."):
        raise SettingsError(f"{path} exists already; choose a new folder")
    folder.create()
    uri = quote(folder.full_path, safe=":/")

    def encode_file_name(name: str) -> str:
        """Escape a name to prevent path traversal, hidden files and compression suffixes."""
        stem = name.removesuffix(".csv") or name
        parts = [""]
        for position, char in enumerate(stem, 1):
            if len(parts[-1]) >= _LONG_NAME_BYTES:
                parts.append("")
            needs_escape = char == "." or (
                char == "_" and (not parts[-1] or position == len(stem))
            )
            parts[-1] += f"%{ord(char):X}" if needs_escape else quote(char, safe="")
        return "%/".join(parts) + name[len(stem) :] or "%"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for area_id, kind, name, body in zip(*batch.columns):
                file_path = f"{root}/{area_id}/{kind}/{encode_file_name(name.as_py())}"
                fs.create_dir(file_path.rpartition("/")[0])
                with fs.open_output_stream(file_path, compression=None) as stream:
                    stream.write(body.as_buffer() or b"")
            yield batch.select(["area_id"])

    files_df = extracts_df.filter(col("kind").isin(*KINDS)).select(
        "area_id", "kind", "file_name", "body"
    )
    return files_df.mapInArrow(write_partition, "area_id long").count()
