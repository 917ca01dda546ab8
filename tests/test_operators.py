"""Test the skew-resistant operators against single-machine reference implementations."""

import itertools
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, unix_seconds

from tests.helpers import (
    find_connected_components,
    collect_as_map,
    collect_records,
    utc,
)
from wattshed.errors import ConvergenceError
from wattshed.functions.instants import HOUR, QUARTER_HOUR
from wattshed.operators import joins, sequences
from wattshed.operators.components import connected_components
from wattshed.operators.iteration import iterate_until_converged
from wattshed.operators.order_statistics import (
    lower_tail_limit,
    quantiles,
    aggregate_with_order_statistics,
    upper_tail_limit,
)
from wattshed.operators.ranking import (
    RankSpec,
    compute_percent_ranks,
    compute_ranks,
    top_n_per_group,
    with_range_buckets,
)
from wattshed.operators.versions import get_latest_records

START = utc("2024-01-01T00:00:00")
PARAMETRIZE_MAX_SORTED = pytest.mark.parametrize(
    "max_sorted", [10_000, 5], ids=["sorted", "narrowed"]
)


@pytest.fixture(scope="module")
def groups() -> dict[str, list]:
    rng = Random(3)
    return {
        "spread": [rng.gauss(0, 100) for _ in range(901)],
        "mostly_zero": [0.0] * 300 + [-0.0, None] + [rng.random() for _ in range(100)],
        "narrow_with_spike": [50 + rng.random() * 1e-9 for _ in range(200)] + [1e12],
        "constant": [7.0] * 30,
        "eleven": [float(n) for n in range(11)],
        "thirty_one": [float(n) for n in range(31)],
        "lone": [4.0],
        "no_values": [None, None],
    }


@pytest.fixture(scope="module")
def grouped_rows(spark, groups):
    rows = [
        (name, i, x) for name, values in groups.items() for i, x in enumerate(values)
    ]
    return spark.createDataFrame(rows, "name string, i int, x double")


def drop_nulls(values: list) -> list[float]:
    return [value for value in values if value is not None]


def count_smaller(value: float | None, values: list) -> int:
    return sum(value is None or other < value for other in drop_nulls(values))


def test_get_latest_records_selects_whole_row_by_fetch_time_then_id(spark):
    later = START + HOUR
    df = spark.createDataFrame(
        [
            ("a", START, 9, 1.0),
            ("a", later, 2, None),
            ("a", later, 1, 3.0),
            ("a", later, 2, None),
        ],
        "key string, fetched_at timestamp, reading_id bigint, x double",
    )
    assert collect_records(get_latest_records(df, ["key"], ["x"])) == [
        {"key": "a", "fetched_at": later, "reading_id": 2, "x": None}
    ]


@PARAMETRIZE_MAX_SORTED
def test_quantiles_are_exact(groups, grouped_rows, max_sorted):
    levels = [0, 0.1, 0.5, 0.77, 1]
    summary = aggregate_with_order_statistics(
        grouped_rows.withColumn("y", -col("x")),
        ["name"],
        {"q": quantiles("x", *levels), "mirrored": quantiles("y", 0.9)},
        count("*").alias("n"),
        max_sorted=max_sorted,
    )
    actual = {row["name"]: row for row in collect_records(summary)}
    assert actual.pop("no_values") == {
        "name": "no_values",
        "n": 2,
        "q": [None] * 5,
        "mirrored": [None],
    }
    assert len(actual) == len(groups) - 1
    for name, row in actual.items():
        assert row["n"] == len(groups[name])
        assert row["q"] == pytest.approx(
            np.quantile(drop_nulls(groups[name]), levels), rel=1e-14
        )
        assert row["mirrored"] == pytest.approx([-row["q"][1]])


@PARAMETRIZE_MAX_SORTED
def test_tail_limits_select_the_same_rows_as_percent_ranks(
    groups, grouped_rows, max_sorted
):
    levels = dict(enumerate([0.1, 0.3, 0.7, 0.9]))
    stats = {f"low{n}": lower_tail_limit("x", level) for n, level in levels.items()}
    stats |= {f"high{n}": upper_tail_limit("x", level) for n, level in levels.items()}
    for row in collect_records(
        aggregate_with_order_statistics(
            grouped_rows, ["name"], stats, max_sorted=max_sorted
        )
    ):
        values = drop_nulls(groups[row["name"]])
        for value in values:
            rank = count_smaller(value, values) / max(len(values) - 1, 1)
            for n, level in levels.items():
                assert (value <= row[f"low{n}"][0]) == (rank <= level)
                assert (value > row[f"high{n}"][0]) == (rank >= level)


def test_ranks_count_smaller_rows_and_put_nulls_last(groups, grouped_rows):
    rank_specs = {"pooled": RankSpec(col("x")), "own": RankSpec(col("x"), ("name",))}
    all_values = list(itertools.chain(*groups.values()))
    assert collect_records(
        compute_ranks(grouped_rows, ["name", "i"], rank_specs), "name", "i"
    ) == [
        {
            "name": name,
            "i": i,
            "pooled": 1 + count_smaller(value, all_values),
            "own": 1 + count_smaller(value, values),
        }
        for name, values in sorted(groups.items())
        for i, value in enumerate(values)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(allow_nan=False) | st.sampled_from([0.0, 1.0]), min_size=1
    )
)
def test_percent_ranks_match_reference_for_arbitrary_doubles(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, x double")
    actual = collect_as_map(
        compute_percent_ranks(df, ["i"], {"pct": RankSpec(df.x)}), "i", "pct"
    )
    denominator = max(len(values) - 1, 1)
    assert actual == {
        i: count_smaller(x, values) / denominator for i, x in enumerate(values)
    }


def test_top_n_per_group_keeps_all_rows_of_small_groups(grouped_rows):
    top_df = top_n_per_group(
        grouped_rows.filter("name IN ('eleven', 'lone')"), ["name"], [desc("x")], 2, "n"
    )
    assert [(row["n"], row["x"]) for row in collect_records(top_df, "name", "n")] == [
        (1, 10),
        (2, 9),
        (1, 4),
    ]


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple]]:
    """Time series with long constant runs, long outages, missing rows and unaligned timestamps."""
    rng, result = Random(5), {}
    for key in range(4):
        timestamp, value, result[key] = START, 1.0, []
        for _ in range(400):
            timestamp += timedelta(
                minutes=rng.choices([15, 7.5, 30, 500], [40, 2, 1, 1])[0]
            )
            value = (
                rng.choice([1.0, 2.0, None]) if rng.random() < 0.05 + key / 8 else value
            )
            result[key].append((timestamp, value))
    return result


@pytest.fixture(scope="module")
def series_rows(spark, series):
    rows = [(key, *row) for key, points in series.items() for row in points]
    return spark.createDataFrame(rows, "key int, at timestamp, x double")


PARAMETRIZE_SLICE_LENGTH = pytest.mark.parametrize(
    "slice_length", [QUARTER_HOUR, 2 * HOUR, 10_000 * HOUR]
)


@PARAMETRIZE_SLICE_LENGTH
def test_find_runs_is_independent_of_slice_length(series, series_rows, slice_length):
    expected = []
    for key, points in series.items():
        runs = [[points[0]]]
        for previous, point in itertools.pairwise(points):
            if (
                point[1] is None
                or point[1] != previous[1]
                or point[0] - previous[0] > QUARTER_HOUR
            ):
                runs.append([])
            runs[-1].append(point)
        expected += [
            (key, run[0][0], run[-1][0], len(run), run[0][1])
            for run in runs
            if len(run) >= 3
        ]

    def is_same_run(earlier, later):
        return sequences.max_gap_rule(QUARTER_HOUR)(earlier, later) & (
            earlier("x") == later("x")
        )

    runs = sequences.find_runs(
        series_rows, ["key"], "at", is_same_run, {"x": F.min}, 3, slice_length
    )
    assert [
        tuple(run.values()) for run in collect_records(runs, "key", "first_utc")
    ] == expected


@PARAMETRIZE_SLICE_LENGTH
def test_find_gaps_is_independent_of_slice_length(series, series_rows, slice_length):
    expected = []
    for key, points in series.items():
        non_null_points = [
            (index, ts) for index, (ts, value) in enumerate(points) if value is not None
        ]
        expected += [
            (key, earlier, later, j - i - 1)
            for (i, earlier), (j, later) in itertools.pairwise(non_null_points)
            if later - earlier > QUARTER_HOUR
        ]
    gaps = sequences.find_gaps(
        series_rows, ["key"], "at", "x", QUARTER_HOUR, slice_length
    )
    assert [
        tuple(gap.values()) for gap in collect_records(gaps, "key", "last_seen")
    ] == expected


def test_time_range_window_spans_slice_boundaries(series, series_rows):
    def count_in_range(window):
        return {"n": count("*").over(window.rangeBetween(-1800, 1800))}

    counts_df = sequences.with_time_range_window(
        series_rows, ["key"], "at", HOUR / 2, count_in_range
    )
    assert [row["n"] for row in collect_records(counts_df, "key", "at")] == [
        sum(abs(other_ts - ts) <= HOUR / 2 for other_ts, _ in points)
        for points in series.values()
        for ts, _ in points
    ]


def test_forward_fill_spans_slice_boundaries(series, series_rows):
    hour = floor(unix_seconds("at") / 3600)
    filled_df = sequences.forward_fill(
        series_rows, ["key"], ["at"], hour, "x", "before"
    )
    assert [row["before"] for row in collect_records(filled_df, "key", "at")] == [
        next(
            (value for _, value in reversed(points[:index]) if value is not None), None
        )
        for points in series.values()
        for index in range(len(points))
    ]


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = Random(2)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(200)]
        + [(7, 7)]
    )
    edges += [(rng.randrange(2000, 2100), rng.randrange(2100, 2200)) for _ in range(90)]
    graph = spark.createDataFrame(edges, "node int, neighbour int")
    members = {}
    for node, component in collect_as_map(
        connected_components(graph), "node", "component"
    ).items():
        members.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in members.items())
    assert sorted(map(sorted, members.values())) == find_connected_components(
        set(itertools.chain(*edges)), edges
    )


def test_iteration_stops_updating_converged_groups_and_raises_after_max_passes(spark):
    def increment(state):
        return state.withColumn("n", col("n") + 1).withColumn(
            "is_done", col("n") >= col("id")
        )

    initial_state = spark.range(3).withColumns({"n": lit(0), "is_done": col("id") == 0})
    assert collect_as_map(
        iterate_until_converged(initial_state, increment), "id", "n"
    ) == {0: 0, 1: 1, 2: 2}
    with pytest.raises(ConvergenceError):
        iterate_until_converged(initial_state, increment, max_passes=2)


def test_connected_components_can_finish_contracted_graph_in_single_task(spark):
    chains = (
        spark.range(300)
        .filter("id % 100 > 0")
        .selectExpr("id AS node", "id - 1 AS neighbour")
    )
    actual = collect_as_map(
        connected_components(chains, max_edges_in_task=100), "node", "component"
    )
    assert sorted(actual) == list(range(300))
    assert len(set(actual.values())) == 3
    assert all(node // 100 == component // 100 for node, component in actual.items())


def test_broadcast_if_small_respects_row_limit(spark):
    df = spark.range(3)
    assert joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS) is not df
    assert joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS + 1) is df


def test_narrow_value_range_is_ranked_exactly_without_bucket_skew(spark):
    session, num_rows = spark.newSession(), 40_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(num_rows).withColumn(
        "x", 10_000 + floor(col("id") / 2) * 20 / num_rows
    )
    max_bucket_size = (
        with_range_buckets(df, ["x"])
        .groupBy("bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < num_rows / 4
    ranked_df = compute_ranks(df, ["id"], {"rank": RankSpec(col("x"))})
    assert ranked_df.filter("rank = id - id % 2 + 1").count() == num_rows
