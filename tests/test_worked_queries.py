"""Tests for catalog queries on six quarter-hours and two grid cells, with hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests import builders as b
from tests.builders import OTHER, WHOLE, ZOOM
from tests.helpers import collect_records, values
from wattshed.plans.catalog import QUERIES

# Area-wide (load, solar, wind). Local time is 14:00 on Saturdays in summer, and 18:00 on a
# Monday in winter. The coverage ratios are 0.6, 0.8, 0.4, 0.9, 0.05 and null.
POWERS = {
    "2024-07-06T12:00:00": (100, 40, 20),
    "2024-07-06T12:15:00": (100, 60, 20),
    "2024-07-13T12:00:00": (150, 20, 40),
    "2025-07-05T12:00:00": (100, 80, 10),
    "2025-01-06T17:00:00": (200, 0, 10),
    "2025-01-06T17:15:00": (None, 0, 30),
}
# (wind speed, radiation) in the zoom region's cell. The other cell has no radiation and low wind.
WEATHER = {"2024-07-06T12:00:00": (5.5, 360_000), "2024-07-13T12:00:00": (3.0, 72_000)}
# (solar, wind) generation in the zoom region.
ZOOM_GENERATION = {
    "2024-07-06T12:00:00": (4, 1),
    "2024-07-06T12:15:00": (6, 3),
    "2024-07-13T12:00:00": (2, 8),
}

# Query name -> (filter condition, columns to select, expected rows).
EXPECTED_RESULTS = {
    "filter_regions": (
        "kind = 'wind'",
        "region measured_mw",
        [(ZOOM, 1), (ZOOM, 3), (ZOOM, 8)],
    ),
    "pair_sources": ("true", "solar_mw wind_mw", [(2, 8), (4, 1), (6, 3)]),
    "resample_hourly": (
        "region = 'South' AND source = 'solar'",
        "n_rows mean_mw",
        [(1, 2), (2, 5)],
    ),
    "month_completeness": (
        "is_complete",
        "month_start n_times n_u10 n_ssrd",
        [(date(2024, 7, 1), 2, 4, 4)],
    ),
    "fact_row_counts": (
        "first_utc = '2024-07-06T12:00:00Z'",
        "table_name n_rows",
        [("fact_generation", 6 + 3 + 6 + 3 + 6), ("fact_load", 6), ("fact_weather", 4)],
    ),
    "dimension_members": (
        "true",
        "member",
        [(OTHER,), (ZOOM,), (WHOLE,), ("solar",), ("wind",)],
    ),
    "coverage_by_season": (
        "true",
        "season n_qh mean_coverage median_coverage p10_coverage p90_coverage mean_wind_mw",
        [
            ("summer", 4, 0.675, 0.7, 0.46, 0.87, 22.5),
            ("winter", 2, 0.05, 0.05, 0.05, 0.05, 20),
        ],
    ),
    "coverage_by_hour_season": (
        "true",
        "season hour mean_coverage mean_load_mw mean_solar_mw",
        [("summer", 14, 0.675, 112.5, 50), ("winter", 18, 0.05, 200, 0)],
    ),
    "coverage_by_weekend": (
        "true",
        "is_weekend mean_coverage median_coverage",
        [(False, 0.05, 0.05), (True, 0.675, 0.7)],
    ),
    "coverage_heatmap": (
        "true",
        "season_order h00 h14 h18",
        [(1, None, None, 5), (3, None, 67.5, None)],
    ),
    "hourly_profile": (
        "is_marked",
        "position season stacked_mw",
        [(1, "winter", 20), (2, "summer", 72.5)],
    ),
    "complementarity_by_season": (
        "true",
        "season corr_solar_wind solar_share_of_renewable",
        [("summer", -900 / math.sqrt(2000 * 475), 95 / 144), ("winter", None, 0)],
    ),
    "mix_long": (
        "source = 'wind'",
        "season chart_value",
        [("summer", 49 / 144), ("winter", 1)],
    ),
    "complementarity_regional": (
        "true",
        "n_pairs corr_solar_wind",
        [(3, -10 / math.sqrt(8 * 26))],
    ),
    "weather_sensitivity_by_season": (
        "true",
        "season n_hours corr_solar_ssrd_day corr_wind_speed",
        [("summer", 2, 1, -1)],
    ),
    "weather_corr_long": ("true", "source chart_value", [("solar", 1), ("wind", -1)]),
    "peak_comparison_long": (
        "source = 'solar'",
        "load_class mean_mw",
        [("offpeak", 60), ("peak", 20)],
    ),
    "stress_hour_profile": (
        "true",
        "hour n_stress share_of_stress",
        [(14, 0, 0), (18, 1, 1)],
    ),
    "stress_episodes": (
        "true",
        "n_qh min_coverage peak_residual_mw residual_mwh",
        [(1, 0.05, 190, 47.5)],
    ),
    "coverage_year_over_year": (
        "month = 7",
        "year mean_coverage coverage_change renewable_ratio",
        [(2024, 0.6, None, None), (2025, 0.9, 0.3, 1.35)],
    ),
    "residual_duration_curve": (
        "exceeded_pct IN (0, 10, 50, 100)",
        "exceeded_pct load_mw residual_mw",
        [(0, 200, 190), (10, 180, 150), (50, 100, 40), (100, 100, 10)],
    ),
    "storm_sensitivity": (
        "true",
        "speed_bin mean_mw share_of_best",
        [(3, 8, 1), (5, 2, 0.25)],
    ),
    "cell_output_correlation": (
        "true",
        "latitude n_solar corr_solar_ssrd corr_wind_speed",
        [(50, 2, 1, -1), (60, 2, None, None)],
    ),
    "cell_resource_map": (
        "true",
        "latitude mean_ssrd_w_m2 mean_speed_ms p90_speed_ms share_dark_calm",
        [(50, 60, 4.25, 5.25, 0), (60, 0, 1, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    zoom_wind = {ts: wind for ts, (_, wind) in ZOOM_GENERATION.items()}
    raw_dir = b.write_raw_tables(
        tmp_path_factory.mktemp("worked-queries"),
        areas=[b.area(wind_regions=[ZOOM])],
        region_boxes=[b.box(WHOLE), b.box(ZOOM, (51, 3, 49, 5))],
        load_readings=[b.load(ts, load) for ts, (load, _, _) in POWERS.items()],
        solar_readings=[b.solar(ts, solar) for ts, (_, solar, _) in POWERS.items()]
        + [b.solar(ts, solar, ZOOM) for ts, (solar, _) in ZOOM_GENERATION.items()],
        wind_readings=[b.wind(ts, wind) for ts, wind in zoom_wind.items()]
        + [
            b.wind(ts, totals[2] - zoom_wind.get(ts, 0), OTHER)
            for ts, totals in POWERS.items()
        ],
        weather_cells=[
            b.cell(ts, u10=u, v10=0, ssrd=ssrd) for ts, (u, ssrd) in WEATHER.items()
        ]
        + [b.cell(ts, 60, u10=0, v10=1, ssrd=0) for ts in WEATHER],
    )

    def run_query(name: str) -> list[tuple]:
        condition = EXPECTED_RESULTS[name][0]
        columns = EXPECTED_RESULTS[name][1].split()
        df = QUERIES[name](spark, raw_dir).filter(condition).select(columns)
        return [tuple(row.values()) for row in collect_records(df, *columns)]

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [
        pytest.approx(row, abs=1e-9) for row in EXPECTED_RESULTS[name][2]
    ]


def test_decomposition_separates_trend_daily_cycle_and_remainder(spark, tmp_path):
    hours = ["2024-07-01T00", "2024-07-01T12", "2024-07-02T00", "2024-07-02T12"]
    solar_by_ts = {f"{hour}:00:00": mw for hour, mw in zip(hours, [10, 50, 30, 70])}
    raw_dir = b.write_raw_tables(
        tmp_path,
        load_readings=[b.load(ts, 100) for ts in solar_by_ts],
        solar_readings=[b.solar(ts, mw) for ts, mw in solar_by_ts.items()],
        wind_readings=[b.wind(ts, 0) for ts in solar_by_ts],
    )
    components_df = QUERIES["coverage_decomposition"](spark, raw_dir)
    assert values(components_df, "trend") == [pytest.approx((0.4,))] * 4
    assert values(components_df, "coverage", "daily_cycle", "remainder") == [
        (0.1, -0.2, -0.1),
        (0.3, -0.2, 0.1),
        (0.5, 0.2, -0.1),
        (0.7, 0.2, 0.1),
    ]


def test_import_sharing_allocates_flows_pro_rata(spark, tmp_path):
    # Every area has a load of 100, so its trade limit is 10. Supply limits the traded volume in
    # the first interval, and demand limits it in the second.
    surpluses = {"00": [30, -15, -6], "15": [10, 5, -3], "30": [-20]}
    rows = [
        (f"2024-07-01T12:{minute}:00", area_id, 50 + surplus)
        for minute, area_surpluses in surpluses.items()
        for area_id, surplus in enumerate(area_surpluses)
    ]
    raw_dir = b.write_raw_tables(
        tmp_path,
        areas=[b.area(area_id) for area_id in range(3)],
        load_readings=[b.load(ts, 100, area_id=area_id) for ts, area_id, _ in rows],
        solar_readings=[b.solar(ts, mw, area_id=area_id) for ts, area_id, mw in rows],
        wind_readings=[b.wind(ts, 0, area_id=area_id) for ts, area_id, _ in rows],
    )
    trades = collect_records(
        QUERIES["import_sharing"](spark, raw_dir), "datetime_utc", "area_id"
    )
    assert [row["flow_mw"] for row in trades] == [-10, 6.25, 3.75, -2, -1, 3, 0]
    assert [row["unmet_mw"] for row in trades] == [0, 8.75, 2.25, 0, 0, 0, 20]
