"""Reconcile the warehouse against its feeds, and backfill selected days or areas.

A merge only adds readings. It cannot handle a source deleting readings or reusing an ID with new
content, nor changes to an area's regions or bounding boxes. These jobs re-read the subset of the
feeds selected by `Dataset.between` and `Dataset.of_areas`. The filters are pushed down to the
feed scans, and warehouse reads are pruned to the relevant month partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    equal_null,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.dataset import Dataset
from wattshed.errors import MissingInputError, SettingsError
from wattshed.functions.measures import has_changed
from wattshed.jobs import corrections
from wattshed.jobs.corrections import (
    REGION_BOXES_TABLE,
    HISTORY_TABLES,
    list_facts_with_history,
)
from wattshed.jobs.incremental import month_partition_range
from wattshed.jobs.warehouse import (
    AREA_CHANGES,
    AREAS,
    TABLES,
    Warehouse,
    select_area_regions,
    stage_dimensions,
)
from wattshed.operators.columns import explode_variants, union_all
from wattshed.operators.joins import materialize_lookup
from wattshed.operators.spread import PartitionPlan, file_partition_keys
from wattshed.quality.strict import fail_on_any
from wattshed.schemas import FACTS
from wattshed.session import run_concurrently
from wattshed.sources.buckets import estimate_task_count
from wattshed.sources.folders import checkpoint_to_parquet
from wattshed.sources.store import PARTITION_COLUMN, Store, Table


def reconcile(root: str, dataset: Dataset) -> DataFrame:
    """Return the differences between the warehouse and the feeds, without modifying either.

    The result has one row per area, timestamp, region, `source` and `measure`, with its
    `stored_value` and `feed_value`. The `status` is `missing` if the fact row is only in the feeds,
    `extra` if it is only in the warehouse, and otherwise `changed`. Rounding noise is ignored.
    """
    store, dataset = Store(dataset.spark, root), _with_stored_settings(root, dataset)

    def reconcile_fact(fact: str) -> DataFrame:
        partition_plan = (
            dataset.spread(fact, store.n_buckets) if store.n_buckets else None
        )
        return _diff_fact(
            store, dataset, fact, dataset.fact(fact, store.n_buckets), partition_plan
        )

    facts = list_facts_with_history(store) or FACTS
    diffs_by_fact = run_concurrently(
        dataset.spark, {fact: partial(reconcile_fact, fact) for fact in facts}
    )
    return union_all(diffs_by_fact.values())


def backfill(root: str, dataset: Dataset, allow_removal: bool = False) -> DataFrame:
    """Sync a subset of the warehouse to match a full rebuild, and return the `reconcile` diff.

    Only month partitions with differences are rewritten, and the next export update recomputes only
    the affected areas. History tables are also reloaded, so later merges build on them. All changes
    are applied in one commit, and the job is idempotent.

    Expired feed data is indistinguishable from rows deleted at the source, so the job fails instead
    of deleting stored rows unless `allow_removal` is set. An area's regions or bounding boxes may
    change only if all of its days are reloaded.
    """
    store = Store(dataset.spark, root)
    dataset = _with_stored_settings(root, dataset)
    area_tables = _merge_area_tables(store, dataset)
    if dataset.days:
        corrections.require_unchanged_areas(store, area_tables)
    redefined_areas_df = corrections.find_redefined_areas(store, area_tables)
    stage_fact = partial(_stage_fact_backfill, store, dataset, allow_removal)
    facts = list_facts_with_history(store) or FACTS
    diffs_by_fact = run_concurrently(
        dataset.spark, {fact: partial(stage_fact, fact) for fact in facts}
    )
    diff_df = union_all(diffs_by_fact.values())
    changed_months = {
        fact: TABLES[fact].partitions_of(df) for fact, df in diffs_by_fact.items()
    }
    if any(changed_months.values()):
        # A deleted row may be its region's last, which requires checking the keys of all months.
        has_no_deletes = diff_df.filter(col("status") == "extra").isEmpty()
        stage_dimensions(
            store,
            dataset.settings.time_zone,
            changed_months if has_no_deletes else None,
        )
    area_changes_df = corrections.area_changes(store, [diff_df, redefined_areas_df])
    store.overwrite_all({**area_tables, AREA_CHANGES: area_changes_df})
    store.commit()
    return diff_df


def fact_source_column(fact: str) -> Column:
    """Return the `source` column for a fact table: load, solar, wind or weather."""
    source = (
        col("source")
        if "source" in FACTS[fact].key
        else lit(fact.removeprefix("fact_"))
    )
    return source.alias("source")


def _with_stored_settings(root: str, dataset: Dataset) -> Dataset:
    """Return a copy of the dataset that uses the warehouse's period and time zone."""
    if dataset.fetched_since:
        raise SettingsError(
            "all rows of the chosen days are needed, not only those fetched lately"
        )
    return replace(dataset, settings=Warehouse(dataset.spark, root).settings)


def _merge_area_tables(store: Store, dataset: Dataset) -> Mapping[Table, DataFrame]:
    """Combine the selected areas' current regions and boxes with the stored rows of other areas."""
    tables = {AREAS: select_area_regions(dataset.areas)}
    if "fact_weather" in list_facts_with_history(store):
        tables[REGION_BOXES_TABLE] = corrections.region_boxes(dataset)
    if dataset.area_ids is None:
        return tables
    is_other_area = ~col("area_id").isin(sorted(dataset.area_ids))
    return {
        table: df.unionByName(store.read(table).filter(is_other_area))
        for table, df in tables.items()
    }


def _stage_fact_backfill(
    store: Store, dataset: Dataset, allow_removal: bool, fact: str
) -> DataFrame:
    """Stage a reload of the selected subset of a fact and its history, and return the fact's diff."""

    def upsert_changes(table: Table, source_df: DataFrame, diff_df: DataFrame) -> None:
        if not allow_removal:
            message = f"the feeds lack rows that {table.name} holds, and removal is not allowed"
            fail_on_any(
                diff_df.filter(col("status") == "extra"), message, MissingInputError
            )
        changed_keys_df = materialize_lookup(
            diff_df.select(*AREA_TIMESTAMP_KEY).distinct()
        )
        if months := table.partitions_of(changed_keys_df):
            updates_df = source_df.join(
                changed_keys_df, list(AREA_TIMESTAMP_KEY), "left_semi"
            ).select(source_df.columns)
            store.upsert(table, updates_df, changed_keys_df, months)

    if fact in list_facts_with_history(store):
        raw_df = checkpoint_to_parquet(
            corrections.get_raw_fact_rows(dataset, fact), "received"
        )
        history_diff_df = _diff_history(
            _read_stored_subset(store, HISTORY_TABLES[fact], dataset), raw_df
        )
        upsert_changes(
            HISTORY_TABLES[fact],
            raw_df,
            checkpoint_to_parquet(history_diff_df, "unmatched"),
        )
        rebuilt_df = corrections.derive_fact(dataset, fact, raw_df)
    else:
        rebuilt_df = dataset.fact(fact, store.n_buckets)
    rebuilt_df = checkpoint_to_parquet(FACTS[fact].conform(rebuilt_df), "reloaded")
    partition_plan = (
        _get_bucket_partitioning(store.n_buckets) if store.n_buckets else None
    )
    fact_diff_df = checkpoint_to_parquet(
        _diff_fact(store, dataset, fact, rebuilt_df, partition_plan), "differences"
    )
    upsert_changes(TABLES[fact], rebuilt_df, fact_diff_df)
    return fact_diff_df


def _get_bucket_partitioning(n_buckets: int) -> PartitionPlan:
    """Plan one task per bucket, or one per small group of files if the buckets are too large."""
    if n_buckets <= corrections.MAX_WHOLE_BUCKETS:
        return PartitionPlan(n_buckets, True)
    return PartitionPlan(estimate_task_count(n_buckets), True, n_buckets)


def _read_stored_subset(store: Store, table: Table, dataset: Dataset) -> DataFrame:
    months = store.partitions(table)
    if dataset.days:
        first_month, last_month = month_partition_range(dataset.day_bounds)
        months = [month for month in months if first_month <= month <= last_month]
    return dataset.narrowed(store.scan(table, partitions=months).drop(PARTITION_COLUMN))


def _diff_fact(
    store: Store,
    dataset: Dataset,
    fact: str,
    rebuilt_df: DataFrame,
    partition_plan: PartitionPlan | None,
) -> DataFrame:
    """Diff rebuilt rows against the stored subset of a fact. Keys must be unique on each side.

    A join would shuffle both sides on the full key. Instead, they are unioned and aggregated using
    the `partition_plan` that one side already follows, so only the other side is shuffled.
    """
    schema = FACTS[fact]

    def partition_by_file(df: DataFrame) -> DataFrame:
        return partition_plan.gather(df, AREA_TIMESTAMP_KEY) if partition_plan else df

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return partition_by_file(schema.conform(df)).withColumn("side", lit(side))

    def aggregate_side(side: str) -> Column:
        # Spark aggregates numeric columns much faster than structs.
        is_side = col("side") == side
        measures = (
            F.max(when(is_side, col(name))).alias(name) for name in schema.measures
        )
        return when(bool_or(is_side), struct(*measures)).alias(side)

    old, new = col("old"), col("new")
    unpivoted_measures = explode_variants(
        {"measure": lit(name), "stored_value": old[name], "feed_value": new[name]}
        for name in schema.measures
    )
    tagged_dfs = tag_side(
        _read_stored_subset(store, TABLES[fact], dataset), "old"
    ), tag_side(rebuilt_df, "new")
    # Repartitioning the union moves no data, but keeps Spark aware of the existing partitioning.
    return (
        partition_by_file(union_all(tagged_dfs))
        .groupBy(*schema.key, *file_partition_keys(partition_plan, AREA_TIMESTAMP_KEY))
        .agg(aggregate_side("old"), aggregate_side("new"))
        .select(
            *AREA_TIMESTAMP_KEY,
            "region",
            fact_source_column(fact),
            _diff_status_column(),
            unpivoted_measures,
        )
        .filter(
            (col("status") != "changed") | has_changed("stored_value", "feed_value")
        )
    )


def _diff_history(history_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the readings that are `missing` from, `extra` in or `changed` in a history table.

    Partial aggregation deduplicates the readings before the shuffle.
    """
    key_cols = [
        *AREA_TIMESTAMP_KEY,
        *(name for name in ("kind", "reading_id") if name in raw_df.columns),
    ]
    value_cols = raw_df.drop(*key_cols).columns
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*value_cols, *map(isnull, value_cols))
    return (
        union_all(
            [history_df.withColumn("old", row_hash), raw_df.withColumn("new", row_hash)]
        )
        .groupBy(key_cols)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~equal_null("old", "new"))
        .select(*key_cols, _diff_status_column())
    )


def _diff_status_column() -> Column:
    unmatched_status = when(isnull("old"), "missing").when(isnull("new"), "extra")
    return unmatched_status.otherwise("changed").alias("status")
