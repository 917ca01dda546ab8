"""Repair corrupt monthly warehouse partitions from the history tables, without the raw feeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattshed.errors import MissingInputError
from wattshed.jobs.corrections import (
    REGION_BOXES_TABLE,
    HISTORY_TABLES,
    derive_fact,
    list_facts_with_history,
)
from wattshed.jobs.warehouse import AREAS, TABLES, Warehouse, stage_dimensions
from wattshed.schemas import DIMENSIONS, FACTS
from wattshed.session import run_concurrently
from wattshed.settings import Settings
from wattshed.sources.store import Store, Table


def repair_warehouse(spark: SparkSession, root: str, deep: bool = False) -> list[str]:
    """Rebuild each dimension and monthly fact partition that has a missing or wrong-sized file.

    Other partitions are read only if a dimension needs their keys. The rebuilt rows match the
    originals, so exports stay valid. Fails without making changes if any corrupt data cannot be
    re-derived. A `deep` repair reads every file first, so it also detects corrupt files of the
    expected size. Returns the directories that were replaced.
    """
    store = Store(spark, root)
    config = _StoredConfig(store, Warehouse(spark, root).settings)
    corrupt_paths = store.damaged(deep)
    if not corrupt_paths:
        return []
    facts_with_history = list_facts_with_history(store)
    recoverable_paths = {
        path
        for name in (*DIMENSIONS, *facts_with_history)
        for path in store.locations(TABLES[name])
    }
    if unrecoverable := ", ".join(
        path for path in corrupt_paths if path not in recoverable_paths
    ):
        raise MissingInputError(
            f"nothing that is stored can restore {unrecoverable}; build it again"
        )

    def restore_fact(fact_name: str) -> list[str]:
        if months := _find_corrupt_partitions(store, TABLES[fact_name], corrupt_paths):
            fact_df = derive_fact(
                config, fact_name, store.read(HISTORY_TABLES[fact_name], months)
            )
            store.overwrite(
                TABLES[fact_name], FACTS[fact_name].conform(fact_df), months
            )
        return months

    restored_months = run_concurrently(
        spark, {fact_name: partial(restore_fact, fact_name) for fact_name in FACTS}
    )
    dimensions_intact = not any(
        _find_corrupt_partitions(store, TABLES[name], corrupt_paths)
        for name in DIMENSIONS
    )
    stage_dimensions(
        store, config.settings.time_zone, restored_months if dimensions_intact else None
    )
    store.commit()
    return corrupt_paths


def _find_corrupt_partitions(
    store: Store, table: Table, corrupt_paths: list[str]
) -> list[str]:
    """Return the table's partitions that contain any of the corrupt directories."""
    partitions = store.partitions(table)
    return [
        partition
        for partition in partitions
        if set(store.locations(table, [partition])) & set(corrupt_paths)
    ]


@dataclass(frozen=True)
class _StoredConfig:
    """The areas, region bounding boxes and settings used to build the fact tables."""

    store: Store
    settings: Settings

    @property
    def areas(self) -> DataFrame:
        return self.store.read(AREAS)

    @property
    def boxes(self) -> DataFrame:
        return self.store.read(REGION_BOXES_TABLE)
