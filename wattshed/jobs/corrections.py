"""Incrementally merge late and corrected readings into the warehouse.

The fact tables store wind only as sums and weather only as means, so correcting one series or cell
requires the others. To support merges, the warehouse keeps each fact's raw rows in a history table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wattshed.cleaning.readings import (
    AREA_TIMESTAMP_KEY,
    build_generation_fact,
    build_load_fact,
)
from wattshed.cleaning.regions import RegionLookup
from wattshed.cleaning.weather import (
    compute_regional_means_from_raw,
    filter_relevant_cells,
    build_weather_fact,
)
from wattshed.dataset import Dataset
from wattshed.errors import MissingInputError, SettingsError
from wattshed.functions.measures import has_changed
from wattshed.jobs.incremental import (
    AffectedScopes,
    append_to_log,
    monthly_partitioned_table,
    filter_new_rows,
)
from wattshed.jobs.warehouse import (
    AREA_CHANGES,
    AREAS,
    TABLES,
    Warehouse,
    select_area_regions,
    buckets_of,
    stage_dimensions,
    stage_warehouse,
)
from wattshed.operators.columns import union_all
from wattshed.operators.spread import PartitionPlan
from wattshed.quality.strict import fail_on_any
from wattshed.schemas import FACTS
from wattshed.session import run_concurrently
from wattshed.settings import Settings
from wattshed.sources.feeds import REQUIRED_COLUMNS, SOURCES
from wattshed.sources.store import PARTITION_COLUMN, Store, Table

HISTORY_TABLES = {
    name: monthly_partitioned_table(
        f"{name}_history", "datetime_utc", AREA_TIMESTAMP_KEY
    )
    for name in FACTS
}
REGION_BOXES_TABLE = Table("region_boxes")

# Up to this bucket count (about 30 GB of input), a single task can clean an entire bucket.
MAX_WHOLE_BUCKETS = 128


class FactContext(Protocol):
    """Reference data and settings needed to derive a fact table from its history."""

    areas: DataFrame
    boxes: DataFrame
    settings: Settings


def region_boxes(data: Dataset) -> DataFrame:
    """Select the weather bounding box columns that the warehouse stores."""
    return data.boxes.select(*REQUIRED_COLUMNS["region_boxes"])


def get_raw_fact_rows(
    data: Dataset, fact: str, regions: RegionLookup | None = None
) -> DataFrame:
    """Return all versions of a fact's raw rows. Pass `regions` to avoid re-indexing the grid."""
    if fact == "fact_load":
        return data.admitted(["load"]).drop("zoom_region")
    if fact == "fact_generation":
        return data.admitted(SOURCES).drop("coverage_region", "zoom_region")
    cells = data.raw("weather_cells").select(*REQUIRED_COLUMNS["weather_cells"])
    regions = regions or RegionLookup.indexed(cells, data.boxes)
    relevant_cells = filter_relevant_cells(cells, regions, data.settings.utc_bounds)
    return relevant_cells.withColumnRenamed("valid_time", "datetime_utc")


def derive_fact(
    context: FactContext,
    fact: str,
    history: DataFrame,
    spread: PartitionPlan | None = None,
    regions: RegionLookup | None = None,
) -> DataFrame:
    """Compute fact rows from the complete history of their areas and timestamps."""
    if fact == "fact_load":
        return build_load_fact(history, spread=spread)
    if fact == "fact_generation":
        return build_generation_fact(history, context.areas, spread=spread)
    cells = history.withColumnRenamed("datetime_utc", "valid_time")
    series = compute_regional_means_from_raw(
        cells, regions or RegionLookup.indexed(cells, context.boxes), spread
    )
    return build_weather_fact(series, context.settings.local_bounds)


def list_facts_with_history(store: Store) -> list[str]:
    """List the fact tables that have a history table and therefore support merges."""
    return store.notes.get(
        "history", list(FACTS) if store.notes.get("has_history") else []
    )


def build_with_history(
    root: str, data: Dataset, facts: Collection[str] = tuple(FACTS)
) -> Warehouse:
    """Rebuild the warehouse from a dataset, storing the history needed for later merges.

    Only the raw tables for the selected facts are read; the other fact tables are empty.
    """
    store = Store(data.spark, root)
    _stage_with_history(store, data, facts)
    store.commit(history=list(facts))
    return Warehouse(data.spark, root)


def add_history(root: str, data: Dataset) -> None:
    """Rebuild an existing warehouse with history tables so that it supports merges.

    The dataset must contain all rows to date: the rebuild fails if an existing key would be lost.
    """
    existing = Warehouse(data.spark, root)
    store = Store(data.spark, root)
    _stage_with_history(store, replace(data, settings=existing.settings), FACTS)
    missing_keys = union_all(
        existing.table(fact)
        .join(store.read(TABLES[fact]), list(schema.key), "left_anti")
        .select(lit(fact).alias("table_name"), *schema.key)
        for fact, schema in FACTS.items()
    )
    message = (
        f"the warehouse at {root} keeps no history, and the input lacks rows behind it"
    )
    fail_on_any(missing_keys, message, MissingInputError)
    store.commit(history=list(FACTS))


def _get_bucketed_history(store: Store, history: Table) -> tuple[Table, PartitionPlan]:
    """Return the history table bucketed like its fact table, and the matching partition plan."""
    return replace(history, bucket_by=AREA_TIMESTAMP_KEY), PartitionPlan(
        store.n_buckets, True
    )


def _stage_with_history(store: Store, data: Dataset, facts: Collection[str]) -> None:
    store.n_buckets = buckets_of(data, facts)
    if "fact_weather" in facts:
        store.overwrite(REGION_BOXES_TABLE, region_boxes(data))
    plan_tasks = {fact: partial(data.spread, fact, store.n_buckets) for fact in facts}
    plans = run_concurrently(data.spark, plan_tasks)
    # Bucketing the history like its fact table lets the fact be derived without a shuffle.
    bucket_fits_task = store.n_buckets <= MAX_WHOLE_BUCKETS
    bucketed_facts = [
        fact for fact in facts if bucket_fits_task and plans[fact].is_even
    ]

    def write_history_and_derive(fact: str) -> DataFrame:
        history, plan, regions = HISTORY_TABLES[fact], plans[fact], None
        if fact in bucketed_facts:
            history, plan = _get_bucketed_history(store, history)
        if fact == "fact_weather":
            regions = RegionLookup.indexed(data.raw("weather_cells"), data.boxes)
        store.overwrite(history, get_raw_fact_rows(data, fact, regions))
        slices = store.slices(history)
        return union_all(
            derive_fact(data, fact, slice_df, plan, regions) for slice_df in slices
        )

    fact_dfs = run_concurrently(
        data.spark, {fact: partial(write_history_and_derive, fact) for fact in facts}
    )
    stage_warehouse(
        store, fact_dfs, data.areas, data.settings, store.n_buckets, bucketed_facts
    )


@dataclass(frozen=True)
class MergeResult:
    """Store snapshots from before and after a merge, and each merged fact's affected scopes."""

    before: Store
    after: Store
    touched: dict[str, AffectedScopes]

    def generation_changes(self) -> DataFrame:
        """Return the generation rows that were `inserted`, or `updated` to a different MW value."""
        affected = self.touched["fact_generation"]
        key = list(FACTS["fact_generation"].key)

        def read_measured_mw(snapshot: Store, alias: str) -> DataFrame:
            partitions_df = snapshot.read(
                TABLES["fact_generation"], affected.partitions
            )
            affected_df = partitions_df.join(
                affected.scopes, list(AREA_TIMESTAMP_KEY), "left_semi"
            )
            return affected_df.select(*key, col("measured_mw").alias(alias))

        old_df = read_measured_mw(self.before, "old_mw").withColumn(
            "action", lit("updated")
        )
        action = coalesce("action", lit("inserted")).alias("action")
        return (
            read_measured_mw(self.after, "new_mw")
            .join(old_df, key, "left")
            .filter(col("action").isNull() | has_changed("old_mw", "new_mw"))
            .select(*key, action, "old_mw", "new_mw")
        )


def merge_into_warehouse(
    root: str, data: Dataset, facts: Collection[str] | None = None
) -> MergeResult:
    """Merge a dataset's readings and grid cells, producing the same facts as a full rebuild.

    Merges into the selected facts (by default, all with a history table) and reads only their raw
    tables. Uses the warehouse's period and time zone. Previously merged rows are skipped, and
    monthly partitions without new rows are not rewritten. All tables change in a single commit,
    after the dimensions are extended and the keys validated. New areas are added, but modified
    areas require a rebuild.
    """
    data = replace(data, settings=Warehouse(data.spark, root).settings)
    store = Store(data.spark, root)
    before = Store(data.spark, root)
    facts = facts or list_facts_with_history(store) or FACTS
    if missing_history := ", ".join(
        sorted(set(facts) - set(list_facts_with_history(store)))
    ):
        raise MissingInputError(
            f"the warehouse at {root} keeps no history of {missing_history}"
        )
    area_tables = {AREAS: select_area_regions(data.areas)}
    if "fact_weather" in list_facts_with_history(store):
        area_tables[REGION_BOXES_TABLE] = region_boxes(data)
    require_unchanged_areas(store, area_tables)

    def merge_fact(fact: str) -> AffectedScopes:
        history = HISTORY_TABLES[fact]
        incoming_df = get_raw_fact_rows(data, fact)
        plan = None
        if store.has_buckets(history) and data.spread(fact, store.n_buckets).is_even:
            history, plan = _get_bucketed_history(store, history)
        id_columns = [
            name for name in ("kind", "reading_id") if name in incoming_df.columns
        ]
        new_df = filter_new_rows(
            store, history, AREA_TIMESTAMP_KEY, id_columns, incoming_df
        )
        affected = append_to_log(store, history, AREA_TIMESTAMP_KEY, new_df)
        if affected.partitions:
            fact_df = FACTS[fact].conform(derive_fact(data, fact, affected.rows, plan))
            store.upsert(TABLES[fact], fact_df, affected.scopes, affected.partitions)
        return affected

    affected_by_fact = run_concurrently(
        data.spark, {fact: partial(merge_fact, fact) for fact in facts}
    )
    if months := {
        fact: affected.partitions
        for fact, affected in affected_by_fact.items()
        if affected.partitions
    }:
        stage_dimensions(store, data.settings.time_zone, months)
        area_tables[AREA_CHANGES] = area_changes(
            store, (affected.scopes for affected in affected_by_fact.values())
        )
    store.overwrite_all(area_tables)
    store.commit()
    return MergeResult(before, store, affected_by_fact)


def area_changes(store: Store, affected_scopes: Iterable[DataFrame]) -> DataFrame:
    """Return each area's last-modified version, using the pending commit for affected areas."""
    version = lit(store.version + 1).cast("long").alias("version")
    changes = [df.select("area_id", version) for df in affected_scopes]
    if store.has(AREA_CHANGES):
        changes.append(store.read(AREA_CHANGES))
    return union_all(changes).groupBy("area_id").agg(F.max("version").alias("version"))


def find_redefined_areas(
    store: Store, area_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return existing areas whose regions or boxes differ from those used to build their facts."""
    differences = (
        store.read(table)
        .unionByName(df)
        .groupBy(*df.columns)
        .count()
        .filter("count = 1")
        for table, df in area_tables.items()
    )
    return store.read(AREAS).join(union_all(differences), "area_id", "left_semi")


def require_unchanged_areas(
    store: Store, area_tables: Mapping[Table, DataFrame]
) -> None:
    """Raise `SettingsError` if an existing area was redefined."""
    message = "areas whose regions or boxes changed need a rebuild, or a backfill of all their days"
    fail_on_any(find_redefined_areas(store, area_tables), message, SettingsError)
