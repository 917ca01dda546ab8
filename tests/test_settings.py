from datetime import date

import pytest

from tests.helpers import utc
from wattshed import Period, Settings, Thresholds
from wattshed.errors import SettingsError


def test_default_period_runs_between_local_midnights():
    assert Settings().local_bounds == (
        utc("2023-08-31T22:00:00"),
        utc("2026-08-31T22:00:00"),
    )
    assert Settings().utc_bounds == (
        utc("2023-09-01T00:00:00"),
        utc("2026-09-01T00:00:00"),
    )


def test_bounds_handle_dst_transition():
    bounds = Period(date(2024, 3, 1), date(2024, 3, 31)).bounds("Europe/Brussels")
    assert bounds == (utc("2024-02-29T23:00:00"), utc("2024-03-31T22:00:00"))


@pytest.mark.parametrize("end", [date(2024, 1, 1), date(2023, 12, 31)])
def test_period_must_start_before_it_ends(end):
    with pytest.raises(SettingsError, match="before"):
        Period(date(2024, 1, 1), end)


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("peak_load_quantile", 1),
        ("stress_load_quantile", 0),
        ("stress_renewable_quantile", float("nan")),
        ("coverage_mid_threshold", 1.5),
        ("coverage_high_threshold", 0),
        ("coverage_high_threshold", "high"),
        ("daytime_ssrd_w_m2", -1),
    ],
)
def test_thresholds_must_be_in_range(name, value):
    with pytest.raises(SettingsError, match=name):
        Thresholds(**{name: value})


def test_toml_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'time_zone = "UTC"\n[period]\nstart = 2024-01-01\nend = "2024-06-30"\n'
        "[thresholds]\npeak_load_quantile = 0.8\n"
    )
    assert Settings.from_toml(path) == Settings(
        Period(date(2024, 1, 1), date(2024, 6, 30)),
        "UTC",
        Thresholds(peak_load_quantile=0.8),
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "not toml",
        'time_zone = "Mars/Olympus"',
        "typo = 1",
        '[period]\nstart = "soon"',
    ],
)
def test_invalid_or_missing_file_raises_settings_error(tmp_path, text):
    path = tmp_path / "settings.toml"
    if text is not None:
        path.write_text(text)
    with pytest.raises(SettingsError, match="settings.toml"):
        Settings.from_toml(path)


def test_history_ends_two_thirds_through_period():
    assert Settings().history_end.isoformat() == "2025-08-31T22:00:00+00:00"
    april_settings = Settings(Period(date(2019, 4, 1), date(2019, 4, 30)), "UTC")
    assert april_settings.history_end.isoformat() == "2019-04-21T00:00:00+00:00"
    assert Settings.from_dict(april_settings.to_dict()) == april_settings
