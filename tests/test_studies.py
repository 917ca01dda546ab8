"""Tests for studies with no SQL equivalent, against brute-force results or stated guarantees."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    find_connected_components,
    run_reference_sql,
    to_sorted_pandas,
    collect_records,
    utc,
)
from wattshed import Dataset
from wattshed.functions.instants import HOUR
from wattshed.plans import studies
from wattshed.studies import decomposition, interconnection, lulls


def reference_lulls(cells: list[dict]) -> list[tuple]:
    calm_points = {
        (cell["area_id"], cell["valid_time"], cell["latitude"], cell["longitude"])
        for cell in cells
        if None not in (cell["u10"], cell["v10"])
        and cell["u10"] ** 2 + cell["v10"] ** 2 < 4
    }
    edges = [
        ((area, ts, lat, lon), neighbor)
        for area, ts, lat, lon in calm_points
        for neighbor in [
            (area, ts + HOUR, lat, lon),
            (area, ts, lat + 0.25, lon),
            (area, ts, lat, lon + 0.25),
        ]
        if neighbor in calm_points
    ]
    return [
        (
            *component[0],
            component[-1][1],
            len(component),
            len({point[2:] for point in component}),
        )
        for component in find_connected_components(calm_points, edges)
    ]


def test_lulls_match_reference_on_sample_data(spark, sample_dir):
    actual = sorted(
        tuple(row.values())
        for row in collect_records(studies.calm_weather_systems(spark, sample_dir))
    )
    assert actual == reference_lulls(
        collect_records(Dataset(spark, sample_dir).cells())
    )


def test_lulls_are_merged_across_tile_boundaries(spark):
    rng = np.random.default_rng(4)
    coordinates = [-0.5, -0.25, 0.0, 0.125, 0.25, 0.375, 0.5, 0.75]
    points = itertools.product([1, 2], range(14), coordinates, coordinates)
    start = utc("2024-01-01T00:00:00")
    cells_df = spark.createDataFrame(
        [
            (area, start + hour * HOUR, lat, lon, rng.uniform(0, 5), 0.0)
            for area, hour, lat, lon in points
        ],
        "area_id long, valid_time timestamp, latitude double, longitude double, "
        "u10 double, v10 double",
    )
    actual = sorted(
        tuple(row.values())
        for row in collect_records(lulls.find_lulls(cells_df, (3, 2, 2)))
    )
    assert actual == reference_lulls(collect_records(cells_df))


@pytest.mark.parametrize("block_size", [3, 100])
def test_complementary_areas_match_pairwise_correlation(spark, block_size):
    rng = np.random.default_rng(1)
    wide_pdf = pd.DataFrame(rng.random((30, 14))).mask(rng.random((30, 14)) < 0.4)
    wide_pdf[0] = [0.1] * 15 + rng.random(15).tolist()
    wide_pdf.loc[15:, 1] = np.nan
    wide_pdf[2], wide_pdf[3], wide_pdf[4] = 0.3, 1 - wide_pdf[5], 1 - wide_pdf[5]
    wide_pdf[6] = [0.2, 0.4] + [np.nan] * 28
    daily_df = spark.createDataFrame(
        [
            (area, date(2024, 1, 1) + timedelta(day), coverage)
            for (day, area), coverage in wide_pdf.stack().dropna().items()
        ],
        "area_id long, date_local date, coverage double",
    )
    actual = collect_records(
        interconnection.find_complementary_areas(daily_df, block_size=block_size),
        "area_id",
    )
    assert [row["area_id"] for row in actual] == list(wide_pdf.columns)
    for row in actual:
        partners = []
        for other_area_id in wide_pdf.columns.drop(row["area_id"]):
            overlap_pdf = wide_pdf[[row["area_id"], other_area_id]].dropna()
            if len(overlap_pdf) >= 7 and overlap_pdf.nunique().min() > 1:
                partners.append(
                    (
                        round(overlap_pdf.corr().iloc[0, 1], 9),
                        other_area_id,
                        len(overlap_pdf),
                    )
                )
        assert row["n_partners"] == len(partners)
        best_partner = (
            row["best_correlation"],
            row["best_area_id"],
            row["n_shared_days"],
        )
        assert best_partner == pytest.approx(
            min(partners, default=(None, None, None)), abs=1e-8
        )
        expected_mean = (
            np.mean([partner[0] for partner in partners]) if partners else None
        )
        assert row["mean_correlation"] == pytest.approx(expected_mean, abs=1e-8)


def test_robust_decomposition_recovers_known_components_despite_spikes_and_gaps(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(3 * 365 * 24)
    years = hours / (365.25 * 24)
    components_pdf = pd.DataFrame(
        {
            "datetime_utc": utc("2023-09-01T00:00:00") + pd.to_timedelta(hours, "h"),
            "trend": 0.3 + 0.04 * years,
            "yearly_cycle": 0.08 * np.cos(2 * np.pi * years),
            "daily_cycle": (0.1 + 0.05 * years) * np.sin(2 * np.pi * hours / 24),
            "spike": np.where(rng.random(len(hours)) < 0.01, 5.0, 0.0),
            "noise": rng.normal(0, 0.01, len(hours)),
        }
    )[(rng.random(len(hours)) > 0.1) & (hours // 240 % 9 != 4)].reset_index(drop=True)
    observed_pdf = components_pdf.assign(
        area_id=1, coverage_ratio=components_pdf.sum(axis=1, numeric_only=True)
    )
    fit_pdf = to_sorted_pandas(
        decomposition.decompose_robust_stl(spark.createDataFrame(observed_pdf), "UTC"),
        "hour_utc",
    )

    for component in ("trend", "yearly_cycle", "daily_cycle"):
        assert (
            fit_pdf[component] - components_pdf[component]
        ).abs().mean() < 0.01, component
    spikes_pdf = fit_pdf[components_pdf["spike"] > 0]
    assert spikes_pdf["remainder"].min() > 4.8
    assert spikes_pdf["weight"].max() < 0.01


def assert_quantile_estimates(
    values: pd.Series, estimates: dict[float, float], tolerance: float
) -> None:
    for quantile, estimate in estimates.items():
        assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
        assert (values < estimate - 1e-9).sum() <= (quantile + tolerance) * len(
            values
        ) + 1
        assert (values <= estimate + 1e-9).sum() >= (quantile - tolerance) * len(
            values
        ) - 1


def test_merged_sketches_estimate_monthly_yearly_and_overall_quantiles(
    spark, sample_dir
):
    cells_pdf = run_reference_sql("prepare_grid", sample_dir).dropna(
        subset="wind_speed"
    )
    spans_pdf = pd.concat(
        cells_pdf.assign(span=cells_pdf["valid_time"].dt.strftime(fmt))
        for fmt in ("%Y-%m", "%Y", "all")
    )
    speeds_by_group = dict(list(spans_pdf.groupby(["area_id", "span"])["wind_speed"]))
    for row in collect_records(studies.approx_wind_speed_rollup(spark, sample_dir)):
        values = speeds_by_group.pop((row["area_id"], row["span"]))
        assert row["n_values"] == len(values)
        assert_quantile_estimates(
            values, {0.5: row["p50_ms"], 0.9: row["p90_ms"], 0.99: row["p99_ms"]}, 0.01
        )
    assert not speeds_by_group


def test_approx_distinct_counts_are_within_five_percent(spark, sample_dir):
    cells_by_area = dict(
        list(
            to_sorted_pandas(Dataset(spark, sample_dir).raw("weather_cells")).groupby(
                "area_id"
            )
        )
    )
    for row in collect_records(studies.approx_grid_profile(spark, sample_dir)):
        cells_pdf = cells_by_area.pop(row["area_id"])
        assert (row["n_rows"], row["last_utc"]) == (
            len(cells_pdf),
            cells_pdf["valid_time"].max(),
        )
        for estimate_col, key_cols in [
            ("approx_times", ["valid_time"]),
            ("approx_cells", ["latitude", "longitude"]),
            ("approx_cell_hours", ["valid_time", "latitude", "longitude"]),
        ]:
            assert row[estimate_col] == pytest.approx(
                len(cells_pdf.drop_duplicates(key_cols)), rel=0.05, abs=2
            )
    assert not cells_by_area
