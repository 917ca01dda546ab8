"""Test the physical plan properties that queries need to scale to very large inputs."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tests.helpers import assert_same_rows, get_physical_plan
from wattshed import Dataset, Period, Settings
from wattshed.functions.instants import within
from wattshed.jobs.analysis import build_report_inputs
from wattshed.jobs.series_ingest import build_extract_rows
from wattshed.plans import facts, ingestion, inputs, quality, reports, studies
from wattshed.reports.catalog import REPORTS

JANUARY_SETTINGS = Settings(Period(date(2024, 1, 1), date(2024, 1, 31)))


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query, mode: str = "simple") -> str:
        df: DataFrame = query(spark, odd_dir)
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.coverage_percent_ranks,
        reports.weather_ranks,
        quality.month_completeness,
        quality.check_foreign_keys,
        quality.series_gaps,
        facts.weather_hourly,
        studies.weather_lag_correlation,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, query):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan_of(query)
    )


def test_coverage_uses_two_shuffles_and_parses_each_feed_once(plan_of):
    plan = plan_of(facts.coverage_view)
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("as timestamp_ntz") == 3
    assert "SortMergeJoin" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_max", plan_of(facts.clean_load)
    )


def test_coverage_prunes_unused_measure_columns(plan_of):
    read_schemas = re.findall(
        "ReadSchema: .*", plan_of(facts.coverage_view, "formatted")
    )
    assert len(set(read_schemas)) == 4
    assert sum("reading_id" in schema for schema in read_schemas) == 3
    assert not re.search("forecast|capacity|loadfactor", "".join(read_schemas))


def test_period_filter_is_pushed_down_to_weather_scan(plan_of):
    plan = plan_of(facts.weather_hourly, "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(valid_time.*LessThan\(valid_time", plan
    )


@pytest.mark.parametrize(
    "query", [ingestion.filter_period, ingestion.filter_regions, facts.coverage_view]
)
def test_period_filter_is_pushed_down_to_every_feed_as_string_range(plan_of, query):
    plan = plan_of(partial(query, settings=JANUARY_SETTINGS), "formatted")
    pushed_filters = (
        r"GreaterThanOrEqual\(datetime,2023-12-30\), LessThan\(datetime,2024-02-01~\)"
    )
    assert len(re.findall(f"PushedFilters: .*{pushed_filters}", plan)) == 3


def test_predicate_pushdown_does_not_change_results(spark, odd_dir):
    parsed_df = Dataset(spark, odd_dir).readings()
    expected = build_extract_rows(
        parsed_df.where(within("datetime_utc", JANUARY_SETTINGS.local_bounds))
    )
    assert not expected.isEmpty()
    assert_same_rows(
        ingestion.filter_period(spark, odd_dir, JANUARY_SETTINGS), expected
    )


@pytest.mark.parametrize(
    "query", [facts.filter_bbox, facts.spatial_mean, facts.weather_hourly]
)
def test_plan_has_no_per_row_bounding_box_check(plan_of, query):
    assert not re.search("north#|LeftAnti", plan_of(query, "formatted"))


def test_top_ramps_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .*Partial", plan_of(studies.residual_ramps))


def test_archive_cells_are_never_shuffled(plan_of):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#\w+, \d+\)|Exchange",
        plan_of(ingestion.merge_grid_variables),
    )
    assert shuffles == [("archive_id", "slice")]


def test_rank_correlations_add_one_shuffle_to_the_hourly_view(plan_of):
    hourly_plan, ranked_plan = (
        plan_of(query) for query in (facts.weather_hourly, reports.weather_sensitivity)
    )
    assert ranked_plan.count("Exchange hash") == hourly_plan.count("Exchange hash") + 1


def test_summer_peaks_checkpoints_only_summer_rows(spark, odd_dir, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(inputs, "checkpoint", lambda df: checkpoints.append(df) or df)
    reports.summer_peaks(spark, odd_dir)
    (df,) = checkpoints
    assert {ts.month for ts in df.toArrow()["datetime_utc"].to_pylist()} == {7, 8}


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (facts.sort_series, ["area_id", "datetime_utc", "region", "source"]),
        (reports.order_categories, ["area_id", "axis", "category_order"]),
    ],
)
def test_sorted_queries_return_rows_in_order(spark, odd_dir, query, order):
    keys = [
        tuple(row.values())
        for row in query(spark, odd_dir).toArrow().select(order).to_pylist()
    ]
    assert keys == sorted(keys) != []


def test_report_prunes_unused_columns_of_shared_view(spark, odd_dir):
    df = REPORTS["coverage_daily_ma7"].compute(
        build_report_inputs(Dataset(spark, odd_dir))
    )
    assert (
        "ReadSchema: struct<area_id:bigint,coverage_ratio:double,date_local:date>"
        in get_physical_plan(df)
    )
