"""Tests for studies and chart tables on small inputs with hand-calculated expected results."""

import math

import pytest

from tests import builders as b
from tests.helpers import collect_as_map, collect_single_row, collect_records, utc
from wattshed.cleaning.views import with_basic_calendar, with_coverage_ratio
from wattshed.functions.instants import HOUR
from wattshed.quality import audits
from wattshed.reports import charts, headlines
from wattshed.studies import adequacy, flexibility, trends, weather_response

TIME_ZONE = "Europe/Brussels"
NOON = "2024-07-06T10:00:00"


@pytest.fixture
def view_of(spark):
    """Return a factory that builds one area's coverage view from {timestamp: (load, solar, wind)}."""

    def build_view(readings: dict[str, tuple]):
        rows = [
            (1, utc(ts), *(None if mw is None else float(mw) for mw in mw_values))
            for ts, mw_values in readings.items()
        ]
        schema = "area_id long, datetime_utc timestamp, load_mw double, solar_mw double, wind_mw double"
        return with_basic_calendar(
            with_coverage_ratio(spark.createDataFrame(rows, schema)), TIME_ZONE
        )

    return build_view


@pytest.fixture
def hourly_of(spark):
    """Return a factory for consecutive hourly rows with the same values for solar and wind."""

    def build_hourly(weather: list[float], output: list[float]):
        rows = [
            (1, utc(NOON) + i * HOUR, x, x, y, y)
            for i, (x, y) in enumerate(zip(weather, output))
        ]
        value_fields = (
            "ssrd_w_m2 double, wind_speed_ms double, solar_mw double, wind_mw double"
        )
        return spark.createDataFrame(
            rows, f"area_id long, datetime_utc timestamp, {value_fields}"
        )

    return build_hourly


def index_by_quarter_hour(start: str, *readings: tuple) -> dict[str, tuple]:
    return dict(zip(b.quarter_hour_timestamps(start, len(readings)), readings))


def values(df, order_by: str, *columns: str) -> list[tuple]:
    return [
        tuple(row[name] for name in columns)
        for row in collect_records(df, *order_by.split())
    ]


def test_forecast_error(dataset_of):
    readings = zip(b.quarter_hour_timestamps(NOON, 3), [100, 300, 50], [103, 299, None])
    data = dataset_of(
        load_readings=[
            b.load(ts, mw, dayaheadforecast=forecast) for ts, mw, forecast in readings
        ]
    )
    errors = collect_single_row(
        trends.compute_forecast_error(
            data.series(["measured_mw", "dayahead_mw"]), TIME_ZONE
        )
    )
    assert list(errors.values())[3:] == pytest.approx(
        ["summer", 2, 1, 2, math.sqrt(5), 2 / 200]
    )


def test_energy_rollup(dataset_of):
    # The first timestamp is still June in UTC, but already July in local time.
    readings = {
        "2024-06-30T22:00:00": (8, 10),
        NOON: (4, 0),
        "2025-01-06T10:00:00": (2, 30),
    }
    rows = [
        b.solar(ts, mw, monitoredcapacity=capacity)
        for ts, (mw, capacity) in readings.items()
    ]
    rollup_df = trends.compute_energy_rollup(
        dataset_of(solar_readings=rows).generation(), TIME_ZONE
    )
    assert values(
        rollup_df, "span", "span", "n_qh", "energy_mwh", "peak_mw", "capacity_factor"
    ) == [
        ("2024", 2, 3, 8, 8 / 10),
        ("2024-07", 2, 3, 8, 8 / 10),
        ("2025", 1, 0.5, 2, 2 / 30),
        ("2025-01", 1, 0.5, 2, 2 / 30),
        ("all", 3, 3.5, 8, 10 / 40),
    ]


def test_revision_audit(dataset_of):
    ts1, ts2, ts3 = b.quarter_hour_timestamps(NOON, 3)
    early_fetch = {"fetched_at": utc(NOON) + HOUR}
    rows = [
        b.load(ts1, 10, **early_fetch),
        b.load(ts1, 14),
        b.load(ts2, 5, **early_fetch),
    ]
    rows += [b.load(ts2, None), *[b.load(ts3, 7)] * 2]
    audit = collect_single_row(
        audits.audit_revisions(dataset_of(load_readings=rows).readings())
    )
    assert list(audit.values()) == ["load", b.DEFAULT_AREA_ID, 3, 2, 1, 1, 4, 4]


def test_residual_ramps(view_of):
    coverage_df = view_of(
        index_by_quarter_hour(
            NOON, *((100, solar, 0) for solar in [50, 40, 45, 20, 25])
        )
    )
    ramps_df = adequacy.find_steepest_ramps(coverage_df)
    assert values(
        ramps_df, "horizon_minutes place", "horizon_minutes", "start_utc", "ramp_mw"
    ) == [
        (15, utc("2024-07-06T10:30:00"), 25),
        (15, utc(NOON), 10),
        (60, utc(NOON), 25),
    ]


def test_winter_evening_flex_need(view_of):
    # The first row is 15 minutes before the evening window starts.
    december = index_by_quarter_hour(
        "2023-12-20T14:45:00", (100, 0, 0), (100, 0, 10), (100, 0, 70)
    )
    january = index_by_quarter_hour("2024-01-20T18:30:00", (100, 0, 0), (100, 0, 20))
    flex_need = collect_single_row(
        adequacy.compute_winter_evening_flex_need(view_of(december | january))
    )
    assert list(flex_need.values()) == pytest.approx([1, 2024, 2, 15, 19, 20, 50])


def test_lag_correlation_detects_one_hour_lag(hourly_of):
    hourly_df = hourly_of([1.0, 5.0, 2.0, 9.0, 3.0], [7.0, 2.0, 10.0, 4.0, 18.0])
    solar_df = weather_response.compute_lag_correlation(hourly_df).filter(
        "source = 'solar'"
    )
    by_lag = {
        row["lag_hours"]: (row["n_pairs"], row["correlation"])
        for row in collect_records(solar_df)
    }
    assert by_lag[1] == pytest.approx((4, 1))
    assert by_lag[0] == pytest.approx((5, -37 / math.sqrt(40 * 156.8)))
    assert (by_lag[-4], by_lag[6]) == ((1, None), (0, None))


def test_density_assigns_edges_to_upper_bin_and_maximum_to_last_bin(hourly_of):
    hourly_df = hourly_of([0.0, 0.9, 1.0, 42.0, 7.0], [5.0, 5.0, 5.0, 5.0, None])
    bins_df = charts.weather_output_density(hourly_df).filter("source = 'wind'")
    assert values(bins_df, "x_bin", "x_bin", "y_bin", "n_hours") == [
        (1, 1, 2),
        (2, 1, 1),
        (42, 1, 1),
    ]


def test_recommendation_metrics(spark):
    def make_report(columns: str, *rows: tuple):
        return spark.createDataFrame(
            [(1, *row) for row in rows], ["area_id", *columns.split()]
        )

    hourly_rows = [
        ("winter", 15, 0.9),
        ("winter", 16, 0.1),
        ("winter", 19, 0.3),
        ("summer", 14, 0.6),
    ]
    reports = {
        "coverage_by_hour_season": make_report(
            "season hour mean_coverage", *hourly_rows
        ),
        "stress_by_hour": make_report("hour n_stress", (8, 4), (17, 5), (19, 1)),
        "summer_peaks": make_report("solar_mw_peak solar_mw_offpeak", (450.0, 150.0)),
        "stress_overall": make_report(
            "share_stress mean_coverage_stress", (0.01, 0.02)
        ),
        "complementarity_overall": make_report("corr_solar_wind", (-0.2,)),
    }
    metrics = collect_single_row(headlines.recommendation_metrics(reports))
    assert list(metrics.values()) == pytest.approx(
        [1, 0.2, 0.6, 6 / 10, 3, 0.01, 0.02, -0.2]
    )


def test_risk_index_scores_levels_and_missing_reasons(view_of):
    readings = {
        "2024-01-01T00:00:00": (100, 0, 120),  # fully covered
        "2024-01-02T00:00:00": (0, 0, 5),  # zero load
        "2024-01-03T00:00:00": (100, 0, 50),  # no previous hour
        "2024-01-03T01:00:00": (100, 0, 50),  # same values, no ramp
        "2024-01-03T02:00:00": (100, 0, 45),  # half the maximum ramp
        "2024-01-03T03:00:00": (100, 0, 45),  # same values, no ramp
        "2024-01-03T04:00:00": (100, 0, -1),  # every risk component at its maximum
        "2024-01-04T00:00:00": (None, None, 1),
        "2024-01-05T00:00:00": (100, 1, None),
    }
    scored_df = adequacy.compute_risk_index(view_of(readings))
    scores, levels, reasons = zip(
        *values(scored_df, "datetime_utc", *scored_df.columns[-3:])
    )
    expected = [
        0,
        0,
        50 / 3,
        50 * 0.8 / 3,
        55 * (0.8 * 2 / 3 + 0.1),
        55 * 0.8 * 2 / 3,
        100,
    ]
    assert scores == pytest.approx([*expected, None, None])
    assert levels == (*["low"] * 6, "critical", None, None)
    assert reasons == (*[None] * 7, "missing_load", "missing_wind")


def test_storage_dispatch_respects_power_capacity_and_state_of_charge(view_of):
    surplus = index_by_quarter_hour(NOON, (100, 54, 0), *[(100, 90, 0)] * 17)
    deficit = index_by_quarter_hour(
        "2025-01-06T22:00:00", (100, 0, 48), *[(100, 0, 20)] * 17
    )
    dispatch_df = flexibility.simulate_storage_dispatch(view_of(surplus | deficit))
    assert values(dispatch_df, "datetime_utc", "flow_mw", "stored_mwh", "unmet_mw") == [
        (-4, 1, 0),
        *((-10, 1 + 2.5 * n, 0) for n in range(1, 16)),
        (-6, 40, 0),
        (0, 40, 0),
        (2, 39.5, 0),
        *((10, 39.5 - 2.5 * n, 20) for n in range(1, 16)),
        (8, 0, 22),
        (0, 0, 30),
    ]


def test_demand_shift_flattens_residual_load_within_limits(view_of):
    readings = index_by_quarter_hour(
        NOON, *((100, solar, 0) for solar in [0, 48, 52, 100]), (0, 5, 0)
    )
    schedule_df = flexibility.compute_demand_shift_schedule(
        view_of(readings | {"2024-07-06T22:00:00": (80, 0, 0)})
    )
    shifted_loads = [
        row["shifted_load_mw"] for row in collect_records(schedule_df, "datetime_utc")
    ]
    assert shifted_loads == pytest.approx([90, 98, 102, 110, 80])


def test_solar_buildout_adds_surplus_and_wind_buildout_raises_evening_coverage(view_of):
    winter = index_by_quarter_hour(
        "2024-01-20T15:30:00", (100, 0, 10), (100, 0, 10), (100, 0, 30)
    )
    coverage_df = view_of({"2024-07-06T12:00:00": (100, 80, 0), **winter})
    scenarios_df = flexibility.simulate_buildout_scenarios(coverage_df, [100, 200])
    metrics = values(scenarios_df, "solar_pct wind_pct", *scenarios_df.columns[4:])
    assert metrics[:3] == [
        pytest.approx(row)
        for row in [
            (0.2, 0.8, 67.5, 0, 90),
            (0.4, 0.8, 55, 0, 80),
            (0.2, 1.6, 62.5, 15, 90),
        ]
    ]
    assert collect_as_map(
        scenarios_df.filter("wind_pct = 200"), "solar_pct", "surplus_mwh"
    ) == {100: 0, 200: 15}
