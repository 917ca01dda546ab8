"""Tests for detecting and repairing Parquet corruption that leaves file sizes unchanged."""

import shutil
import struct
from pathlib import Path

import pytest

from tests import builders as b
from tests.helpers import values
from wattshed.cli import main
from wattshed.errors import MissingInputError
from wattshed.jobs.corrections import build_with_history
from wattshed.jobs.refresh import OutputPaths
from wattshed.jobs.repair import repair_warehouse
from wattshed.jobs.warehouse import TABLES, Warehouse
from wattshed.sources.scrub import find_corrupt_folders, scrub_files
from wattshed.sources.store import Store, Table

LOAD_MW, WRONG_MW = 1234.5678, 8765.4321


def overwrite(file: Path, content: bytes) -> None:
    assert content != file.read_bytes() and len(content) == file.stat().st_size
    file.write_bytes(content)
    # Remove the .crc sidecar file, since object stores do not have one.
    file.with_name(f".{file.name}.crc").unlink()


def corrupt_stored_value(file: Path, original_value: float = LOAD_MW) -> None:
    overwrite(
        file,
        file.read_bytes().replace(
            *(struct.pack("<d", x) for x in (original_value, WRONG_MW)), 1
        ),
    )


def test_detects_corrupt_pages_and_footers_but_accepts_empty_files(spark, tmp_path):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id AS file", "id + 0.123D AS mw"
    )
    folders = {
        name: tmp_path / f"{name} 100%" for name in ("sound", "empty", "page", "footer")
    }
    small_row_group_options = {"parquet.block.size": 4096, "compression": "none"}
    df.write.options(**small_row_group_options).parquet(str(folders["sound"]))
    df.limit(0).write.parquet(str(folders["empty"]))
    (bad_page_file,), (bad_footer_file,) = (
        shutil.copytree(folders["sound"], folders[name]).glob("part-*")
        for name in ("page", "footer")
    )
    corrupt_stored_value(bad_page_file, 2000.123)
    overwrite(bad_footer_file, bad_footer_file.read_bytes()[:-8] + bytes(8))
    paths = list(map(str, folders.values()))
    corrupt_counts, intact_counts = values(
        scrub_files(spark, paths, df.schema), "n_sound", "n_rows"
    )
    assert (
        0 < corrupt_counts[0] <= 2000
        and corrupt_counts[1] == 3000
        and intact_counts == (3000, 3000)
    )
    assert find_corrupt_folders(spark, paths, df.schema) == paths[2:]


def test_skips_non_parquet_formats_and_missing_folders(spark, store):
    df = store.publish(Table("digits", "csv"), spark.range(3))
    assert store.damaged(deep=True) == [] == values(scrub_files(spark, [], df.schema))


def test_corrupt_value_is_detected_and_restored_from_intact_history(
    spark, dataset_of, tmp_path
):
    loads = [b.load(f"2024-{month}-06T10:00:00", LOAD_MW) for month in ("05", "07")]
    paths = OutputPaths(str(tmp_path))
    build_with_history(paths.warehouse, dataset_of(load_readings=loads), ["fact_load"])
    store = Store(spark, paths.warehouse)
    may_partition, july_partition = store.locations(TABLES["fact_load"])

    def read_loads() -> list[tuple]:
        return values(Warehouse(spark, paths.warehouse).table("fact_load"), "load_mw")

    corrupt_stored_value(*Path(july_partition).glob("part-*"))
    assert read_loads() == [(LOAD_MW,), (WRONG_MW,)] and store.damaged() == []
    assert main(["verify", paths.warehouse, "--deep"]) == 1
    assert main(["repair", paths.root, "--deep"]) == 0
    assert read_loads() == [(LOAD_MW,), (LOAD_MW,)]
    assert store.committed().locations(TABLES["fact_load"])[0] == may_partition

    corrupt_stored_value(
        next(Path(paths.warehouse).glob("fact_load_history/*/*/part-*"))
    )
    with pytest.raises(
        MissingInputError, match="can restore [^,]*fact_load_history[^,]*;"
    ):
        repair_warehouse(spark, paths.warehouse, deep=True)
