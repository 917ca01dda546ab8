"""Settings for the analysis period, time zone and thresholds, validated on construction."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, time, timedelta
from importlib.resources.abc import Traversable
from pathlib import Path
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from wattshed.errors import SettingsError

Bounds = tuple[datetime, datetime]


def local_days_to_utc_bounds(
    start_date: date, end_date: date, time_zone: str
) -> Bounds:
    """Convert an inclusive range of local dates to a half-open range of UTC timestamps."""

    def local_midnight_to_utc(day: date) -> datetime:
        return datetime.combine(day, time(), ZoneInfo(time_zone)).astimezone(UTC)

    return local_midnight_to_utc(start_date), local_midnight_to_utc(
        end_date + timedelta(days=1)
    )


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    start: date = date(2023, 9, 1)
    end: date = date(2026, 8, 31)

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise SettingsError(
                f"period start {self.start} must be before its end {self.end}"
            )

    def bounds(self, time_zone: str) -> Bounds:
        """Return the half-open range of UTC timestamps that the dates span in `time_zone`."""
        return local_days_to_utc_bounds(self.start, self.end, time_zone)

    @property
    def first_month(self) -> date:
        """First day of the month in which the period starts."""
        return self.start.replace(day=1)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds shared by all reports."""

    peak_load_quantile: float = 0.9
    stress_load_quantile: float = 0.9
    stress_renewable_quantile: float = 0.1
    coverage_mid_threshold: float = 0.5
    coverage_high_threshold: float = 1.0
    daytime_ssrd_w_m2: float = 10.0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if isinstance(value, bool) or not isinstance(value, int | float):
                raise SettingsError(f"{name} must be a number, not {value!r}")
            is_fraction = name.endswith("_quantile") or name == "coverage_mid_threshold"
            if is_fraction and not 0 < value < 1:
                raise SettingsError(
                    f"{name} must lie strictly between 0 and 1, not {value}"
                )
        if not self.coverage_high_threshold > 0:
            raise SettingsError("coverage_high_threshold must be above 0")
        if not self.daytime_ssrd_w_m2 >= 0:
            raise SettingsError("daytime_ssrd_w_m2 must not be negative")


@dataclass(frozen=True)
class Settings:
    """The analysis period, local time zone and report thresholds."""

    period: Period = Period()
    time_zone: str = "Europe/Brussels"
    thresholds: Thresholds = Thresholds()

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, OSError, TypeError, ValueError) as error:
            raise SettingsError(f"unknown time zone {self.time_zone!r}") from error

    @property
    def local_bounds(self) -> Bounds:
        """Period bounds aligned to local days, used to filter electricity time series."""
        return self.period.bounds(self.time_zone)

    @property
    def utc_bounds(self) -> Bounds:
        """Period bounds aligned to UTC days, matching how weather data is published."""
        return self.period.bounds("UTC")

    @property
    def history_end(self) -> datetime:
        """Start of the period's last third. Model training and alert limits use earlier data."""
        n_days = (self.period.end - self.period.start).days + 1
        cutoff_date = self.period.end - timedelta(days=n_days // 3 - 1)
        return datetime.combine(
            cutoff_date, time(), ZoneInfo(self.time_zone)
        ).astimezone(UTC)

    def to_dict(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        dates = {name: day.isoformat() for name, day in asdict(self.period).items()}
        return {**asdict(self), "period": dates}

    @classmethod
    def from_dict(cls, values: Mapping) -> Settings:
        """Build settings from the `to_dict` format, using defaults for missing keys."""
        values = dict(values)
        dates = dict(values.pop("period", {}))
        period = Period(
            **{name: date.fromisoformat(str(day)) for name, day in dates.items()}
        )
        return cls(
            period=period,
            thresholds=Thresholds(**values.pop("thresholds", {})),
            **values,
        )

    @classmethod
    def from_notes(cls, metadata: Mapping) -> Settings:
        """Build settings from a store's commit metadata, ignoring unrelated keys."""
        return cls.from_dict(
            {name: metadata[name] for name in cls().to_dict() if name in metadata}
        )

    @classmethod
    def from_toml(cls, path: str | Traversable) -> Settings:
        """Read `time_zone`, `[period]` and `[thresholds]`, using defaults for missing keys."""
        try:
            file = Path(path) if isinstance(path, str) else path
            return cls.from_dict(tomllib.loads(file.read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"bad settings in {path}: {error}") from error


DEFAULTS = Settings()
