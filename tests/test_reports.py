"""Test the standard reports against hand-calculated results for twelve quarter-hours."""

from dataclasses import replace

import pytest

from tests import builders as b
from tests.builders import OTHER, ZOOM
from tests.helpers import collect_as_map, collect_single_row, collect_records
from wattshed import Dataset, Thresholds
from wattshed.reports import peaks, stress
from wattshed.reports.catalog import REPORTS, ReportInputs

# Area-wide (load, solar, wind) in MW, keyed by timestamp.
POWERS = {
    **dict.fromkeys(
        b.quarter_hour_timestamps("2024-07-15T08:00:00", 9), (8000, 1000, 800)
    ),
    "2024-07-15T10:15:00+00:00": (12000, 6000, 400),
    "2024-07-15T20:00:00+00:00": (7000, 20, 900),
    "2024-01-15T17:00:00+00:00": (13000, 5, 80),
}
# Scale factor per timestamp. The zoom region's generation and weather are proportional to it.
ZOOM_HOURS = {f"2024-07-15T{7 + scale:02d}:00:00+00:00": scale for scale in (1, 2, 3)}


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


def assert_report_metrics(report_df, **expected):
    assert collect_single_row(report_df.select(*expected)) == approx(expected)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> ReportInputs:
    raw_dir = b.write_raw_tables(
        tmp_path_factory.mktemp("worked"),
        load_readings=[b.load(ts, load) for ts, (load, _, _) in POWERS.items()],
        solar_readings=[b.solar(ts, solar) for ts, (_, solar, _) in POWERS.items()]
        + [b.solar(ts, 10 * scale, ZOOM) for ts, scale in ZOOM_HOURS.items()],
        wind_readings=[
            b.wind(ts, wind - 10 * ZOOM_HOURS.get(ts, 0), OTHER)
            for ts, (_, _, wind) in POWERS.items()
        ]
        + [b.wind(ts, 10 * scale) for ts, scale in ZOOM_HOURS.items()],
        weather_cells=[
            b.cell(ts, u10=scale, v10=0, ssrd=360_000 * scale)
            for ts, scale in ZOOM_HOURS.items()
        ],
    )
    data = Dataset(spark, raw_dir)
    return ReportInputs.prepare(
        data.coverage(), data.weather_hourly(), data.source_pairs(), Thresholds()
    )


@pytest.fixture
def report(inputs):
    return lambda name: REPORTS[name].compute(inputs)


def test_coverage_overall(report):
    assert_report_metrics(
        report("coverage_overall"),
        n_qh=12,
        mean_coverage=0.224692,
        median_coverage=0.225,
        p10_coverage=0.140786,
        p90_coverage=0.225,
        min_coverage=0.006538,
        max_coverage=0.533333,
        share_above_mid=1 / 12,
        share_above_high=0,
    )


def test_moving_average_spans_missing_days(report):
    days = collect_records(report("coverage_daily_ma7"), "date_local")
    assert [day["coverage"] for day in days] == approx([0.006538, 0.244524])
    assert [day["coverage_ma7"] for day in days] == approx([0.006538, 0.125531])


def test_summer_solar_is_higher_at_peak_than_offpeak(report):
    assert_report_metrics(
        report("summer_peaks"),
        solar_mw_peak=6000,
        solar_mw_offpeak=902,
        wind_mw_offpeak=810,
        load_mw_offpeak=7900,
        coverage_peak=0.533333,
        coverage_offpeak=0.215643,
        corr_solar_load=0.998795,
    )


def test_correlation_is_null_for_single_row_season(report):
    by_season = collect_as_map(
        report("solar_load_corr_by_season"), "season", "corr_solar_load"
    )
    assert by_season["winter"] is None


def test_daily_peaks_coincide(report):
    coincidence = report("summer_daily_peak_coincidence")
    assert_report_metrics(
        coincidence, n_days=1, share_same_hour=1, mean_hour_max_load=12
    )


def test_empty_hour_bands_are_omitted(report):
    bands = collect_as_map(report("summer_hour_band"), "hour_band", "mean_coverage")
    assert bands == approx({"midday": 0.276389, "other": 0.206286})


def test_generation_correlates_with_weather(report):
    assert_report_metrics(
        report("weather_sensitivity"),
        n_hours=3,
        corr_solar_ssrd=1,
        corr_wind_speed=1,
        spearman_wind_speed=1,
    )


def test_solar_and_wind_are_negatively_correlated(report):
    complementarity = report("complementarity_overall")
    assert_report_metrics(
        complementarity, corr_solar_wind=-0.283276, solar_share_of_renewable=0.501505
    )


def test_winter_evening_is_flagged_as_stress_overall_but_not_within_season(report):
    overall = report("stress_overall")
    assert_report_metrics(
        overall, n_stress=1, mean_coverage_stress=0.006538, mean_hour_stress=18
    )
    stressed_hours = report("stress_by_hour").filter("n_stress > 0")
    assert collect_as_map(stressed_hours, "hour", "is_evening") == {18: True}
    shares = collect_as_map(report("stress_by_season"), "season", "share_stress")
    assert shares == {"summer": 0, "winter": 0}


def test_custom_thresholds_are_applied(inputs):
    thresholds = Thresholds(
        coverage_mid_threshold=0.1,
        stress_load_quantile=0.05,
        stress_renewable_quantile=0.5,
    )
    overall = REPORTS["coverage_overall"].compute(
        replace(inputs, thresholds=thresholds)
    )
    assert_report_metrics(overall, share_above_mid=11 / 12)
    assert_report_metrics(
        stress.overall(stress.flag_stress(inputs.view, thresholds)), n_stress=10
    )


def test_constant_load_has_no_peak_and_ties_resolve_to_earliest_hour(dataset_of):
    timestamps = b.quarter_hour_timestamps("2024-07-15T08:00:00", 20)
    view = dataset_of(
        load_readings=[b.load(ts, 500) for ts in timestamps],
        solar_readings=[b.solar(ts, mw) for mw, ts in enumerate(timestamps)],
        wind_readings=[b.wind(ts, 1) for ts in timestamps],
    ).coverage()
    assert_report_metrics(
        peaks.summer_peaks(view),
        load_mw_peak=None,
        load_mw_offpeak=500,
        corr_solar_load=None,
    )
    assert_report_metrics(
        peaks.daily_peak_hours(view), hour_max_load=10, hour_max_solar=14
    )
