"""File system helpers for Spark-compatible storage, shared scratch space and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from wattshed.errors import ConcurrentWriteError, SettingsError

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
# Matches the data files that Spark writes.
DATA_FILE_GLOB = "part-*"


class Folder:
    """A folder accessed via the Hadoop FileSystem API, on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._entry("."))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a regular file."""
        return self._fs.isFile(self._entry(name))

    def matches(self, pattern: str) -> list[str]:
        """List the sorted entries matching a glob, fetched in bulk to limit Py4J round trips."""
        return sorted(self._names(self._glob(pattern), pattern))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob."""
        return len(self._glob(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob."""
        statuses = self._glob(pattern)
        return dict(
            zip(
                self._names(statuses, pattern), (status.getLen() for status in statuses)
            )
        )

    def total_bytes(self, name: str = ".") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def changed_before(self, pattern: str, cutoff: datetime) -> list[str]:
        """List the entries matching a glob that were last modified before `cutoff`."""
        statuses = self._glob(pattern)
        cutoff_ms = 1000 * cutoff.timestamp()
        entries = zip(self._names(statuses, pattern), statuses)
        return sorted(
            name for name, status in entries if status.getModificationTime() < cutoff_ms
        )

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._entry(pattern)) or []

    def _names(self, statuses, pattern: str) -> list[str]:
        if not statuses:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in listing.split("\n")]

    def last_match(self, pattern: str) -> str | None:
        """Return the last name matching a glob. Hadoop sorts matches, so only one is fetched."""
        matches = self._fs.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Rename an entry. Raise if the target already exists or the rename fails."""
        self._fs.mkdirs(self._entry(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._entry(name), self._entry(target)
        ):
            raise ConcurrentWriteError(
                f"{name} could not be moved to {self.path_of(target)}"
            )

    def publish_text(self, name: str, text: str) -> bool:
        """Write a small text file atomically unless it already exists. Return True on success."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._fs.rename(temp_path, self._entry(name))


class ScratchFolder(Folder):
    """A newly created scratch folder with a unique name, which makes it safe to delete."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__(spark, new_scratch_path(spark, purpose))
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._hadoop_path(self.path), True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder that is accessible to all executors.

    `spark.checkpoint.dir` may be unset only in local mode, which falls back to a temporary
    folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattshed-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/wattshed-{purpose}-{uuid.uuid4().hex[:12]}"


def list_scratch_folders(spark: SparkSession, cutoff: datetime) -> list[str]:
    """List the scratch folders, across all runs, that were last modified before `cutoff`.

    A retention job can delete them as long as no run that started before `cutoff` is still active.
    """
    folder = Folder(spark, get_shared_folder(spark))
    return list(map(folder.path_of, folder.changed_before("wattshed-*", cutoff)))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    # SparkContext reads this setting only at startup, so later changes must be applied explicitly.
    if f"{urlparse(folder).path}/" not in f"{sc.getCheckpointDir()}/":
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is much smaller and supports column pruning."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
