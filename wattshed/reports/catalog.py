"""Registry of the standard reports and their shared inputs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattshed.operators.order_statistics import get_max_group_sizes
from wattshed.reports import complementarity, coverage, peaks, sensitivity, stress
from wattshed.session import run_concurrently
from wattshed.settings import Thresholds
from wattshed.sources.folders import checkpoint_to_parquet


class MaxGroupSizes(NamedTuple):
    """Maximum coverage row counts per area, per area and season, and per area and day type."""

    area: int
    season: int
    day_type: int

    @classmethod
    def of(cls, coverage_df: DataFrame) -> MaxGroupSizes:
        """Eagerly compute the group sizes shared by all reports that calculate quantiles."""
        groupings = ["area_id"], ["area_id", "season"], ["area_id", "is_weekend"]
        return cls(*get_max_group_sizes(coverage_df, *groupings))


@dataclass(frozen=True)
class ReportInputs:
    """Inputs and thresholds shared by all reports."""

    view: DataFrame
    flagged: DataFrame
    largest: MaxGroupSizes
    hourly: DataFrame
    pairs: DataFrame
    thresholds: Thresholds

    @classmethod
    def prepare(
        cls,
        coverage_df: DataFrame,
        hourly_df: DataFrame,
        pairs_df: DataFrame,
        thresholds: Thresholds,
        view_is_stored: bool = False,
    ) -> ReportInputs:
        """Compute the coverage view, its group sizes and stress thresholds, and hourly weather once.

        The views are checkpointed to Parquet because the reports scan them about twenty times,
        reading only a few columns each time.
        """

        def prepare_coverage() -> tuple[DataFrame, DataFrame, MaxGroupSizes]:
            stored_df = (
                coverage_df
                if view_is_stored
                else checkpoint_to_parquet(coverage_df, "coverage")
            )
            max_sizes = MaxGroupSizes.of(stored_df)
            return (
                stored_df,
                stress.flag_stress(stored_df, thresholds, largest_group=max_sizes.area),
                max_sizes,
            )

        actions = {
            "view": prepare_coverage,
            "hourly": lambda: checkpoint_to_parquet(hourly_df, "hourly"),
        }
        results = run_concurrently(coverage_df.sparkSession, actions)
        return cls(*results["view"], results["hourly"], pairs_df, thresholds)

    def under(self, thresholds: Thresholds) -> ReportInputs:
        """Return inputs with the same views and stress flags for the given thresholds."""
        if thresholds == self.thresholds:
            return self
        flagged_df = stress.flag_stress(
            self.view, thresholds, largest_group=self.largest.area
        )
        return replace(self, flagged=flagged_df, thresholds=thresholds)


@dataclass(frozen=True)
class Report:
    """A report definition: its compute function and its key columns other than `area_id`.

    `for_headlines` marks a report that the headline metrics need even if it is not on the
    dashboard. `depends_on` lists every threshold field that can affect the output.
    """

    compute: Callable[[ReportInputs], DataFrame]
    keys: tuple[str, ...] = ()
    on_dashboard: bool = True
    for_headlines: bool = False
    depends_on: tuple[str, ...] = ()

    def is_same_under(self, left: Thresholds, right: Thresholds) -> bool:
        """Return whether two sets of thresholds match on every field this report depends on."""
        return all(
            getattr(left, name) == getattr(right, name) for name in self.depends_on
        )


_SEASON_KEY = ("season",)
_COVERAGE_THRESHOLD_FIELDS = ("coverage_mid_threshold", "coverage_high_threshold")
_DAYTIME_THRESHOLD_FIELDS = ("daytime_ssrd_w_m2",)
_PEAK_THRESHOLD_FIELDS = ("peak_load_quantile",)
_STRESS_THRESHOLD_FIELDS = ("stress_load_quantile", "stress_renewable_quantile")

REPORTS = {
    "coverage_overall": Report(
        lambda inputs: coverage.overall(
            inputs.view, inputs.thresholds, inputs.largest.area
        ),
        depends_on=_COVERAGE_THRESHOLD_FIELDS,
    ),
    "coverage_by_season": Report(
        lambda inputs: coverage.by_season(inputs.view, inputs.largest.season),
        _SEASON_KEY,
    ),
    "coverage_by_hour_season": Report(
        lambda inputs: coverage.by_hour_season(inputs.view), ("season", "hour")
    ),
    "coverage_by_weekend": Report(
        lambda inputs: coverage.by_weekend(inputs.view, inputs.largest.day_type),
        ("is_weekend",),
        on_dashboard=False,
    ),
    "coverage_daily_ma7": Report(
        lambda inputs: coverage.daily_ma7(inputs.view), ("date_local",)
    ),
    "weather_sensitivity": Report(
        lambda inputs: sensitivity.overall(inputs.hourly, inputs.thresholds),
        depends_on=_DAYTIME_THRESHOLD_FIELDS,
    ),
    "weather_sensitivity_by_season": Report(
        lambda inputs: sensitivity.by_season(inputs.hourly, inputs.thresholds),
        _SEASON_KEY,
        depends_on=_DAYTIME_THRESHOLD_FIELDS,
    ),
    "summer_peaks": Report(
        lambda inputs: peaks.summer_peaks(
            inputs.view, inputs.thresholds, inputs.largest.season
        ),
        depends_on=_PEAK_THRESHOLD_FIELDS,
    ),
    "solar_load_corr_by_season": Report(
        lambda inputs: peaks.load_correlation_by_season(inputs.view), _SEASON_KEY
    ),
    "summer_daily_peak_coincidence": Report(
        lambda inputs: peaks.daily_peak_coincidence(inputs.view),
        on_dashboard=False,
        for_headlines=True,
    ),
    "summer_hour_band": Report(
        lambda inputs: peaks.summer_hour_band(inputs.view), ("hour_band",)
    ),
    "stress_overall": Report(
        lambda inputs: stress.overall(inputs.flagged),
        depends_on=_STRESS_THRESHOLD_FIELDS,
    ),
    "stress_by_season": Report(
        lambda inputs: stress.by_season(
            inputs.view, inputs.thresholds, inputs.largest.season
        ),
        _SEASON_KEY,
        depends_on=_STRESS_THRESHOLD_FIELDS,
    ),
    "stress_by_hour": Report(
        lambda inputs: stress.by_hour(inputs.flagged),
        ("hour",),
        depends_on=_STRESS_THRESHOLD_FIELDS,
    ),
    "complementarity_overall": Report(
        lambda inputs: complementarity.overall(inputs.view)
    ),
    "complementarity_by_season": Report(
        lambda inputs: complementarity.by_season(inputs.view), _SEASON_KEY
    ),
    "complementarity_regional": Report(
        lambda inputs: complementarity.regional(inputs.pairs), on_dashboard=False
    ),
}
