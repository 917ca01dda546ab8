"""Test fits against simple reference solvers and trained models on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import (
    run_reference_sql,
    to_sorted_pandas,
    collect_as_map,
    collect_records,
    utc,
)
from wattshed.errors import ModelWarning
from wattshed.functions.instants import HOUR
from wattshed.models import (
    day_types,
    load_forecast,
    power_curve,
    regression,
    stress_risk,
    weibull,
)
from wattshed.plans import models

HISTORY_END = utc("2025-08-31T22:00:00")
KEY_COLUMNS = ["area_id", "datetime_utc"]


def bisect(increasing_fn, low: float, high: float) -> float:
    for _ in range(70):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_fn(middle) < 0 else (low, middle)
    return low


def fit_weibull_by_bisection(speeds: np.ndarray) -> tuple:
    speeds = speeds[speeds > 0]
    if len(speeds) < 24 or np.ptp(speeds) < 0.1:
        return len(speeds), np.nan, np.nan
    logs = np.log(speeds / speeds.max())

    def score(log_shape: float) -> float:
        shape = np.exp(log_shape)
        return np.average(logs, weights=np.exp(shape * logs)) - logs.mean() - 1 / shape

    shape = np.exp(bisect(score, -10, 20))
    return len(speeds), shape, speeds.max() * np.exp(shape * logs).mean() ** (1 / shape)


def assert_weibull_fits(fits, cells: pd.DataFrame) -> None:
    positive_speed_cells = cells[cells["wind_speed"] > 0]
    by_cell = positive_speed_cells.groupby(["area_id", "latitude", "longitude"])[
        "wind_speed"
    ]
    expected = [
        (*cell, *fit_weibull_by_bisection(speeds.to_numpy()))
        for cell, speeds in by_cell
    ]
    actual = to_sorted_pandas(fits, "area_id", "latitude", "longitude")
    assert actual["area_id"].tolist() == [row[0] for row in expected]
    np.testing.assert_allclose(actual.to_numpy(), expected, rtol=1e-9)


def test_weibull_fit_matches_reference_on_sample_data(spark, sample_dir):
    fits = models.wind_weibull_fit(spark, sample_dir)
    assert_weibull_fits(fits, run_reference_sql("prepare_grid", sample_dir))


def test_weibull_fit_matches_reference_on_edge_cases(spark):
    typical_speeds = 6 * np.random.default_rng(0).weibull(2, 500)
    samples = [
        typical_speeds,
        2 * typical_speeds,
        [30.0] * 999 + [29.8],
        [1.0] * 999 + [80.0],
        [5.0] * 500 + [1e-9],
        np.logspace(-6, 3, 40),
        [0.0] * 30 + [*typical_speeds[:23]],
        np.linspace(5, 5.09, 50),
    ]
    cells = pd.concat(
        pd.DataFrame(
            {"area_id": area, "latitude": 0.0, "longitude": 0.0, "wind_speed": speeds}
        )
        for area, speeds in enumerate(samples)
    )
    assert_weibull_fits(weibull.fit_weibull(spark.createDataFrame(cells)), cells)


def huber_loss(residuals: np.ndarray, delta: float) -> float:
    return np.where(
        abs(residuals) <= delta, residuals**2 / 2, delta * (abs(residuals) - delta / 2)
    ).mean()


def min_huber_loss(x: np.ndarray, y: np.ndarray, delta: float) -> float:
    def compute_residuals(slope: float) -> np.ndarray:
        detrended = y - slope * x
        return detrended - bisect(
            lambda a: np.clip(a - detrended, -delta, delta).sum(),
            detrended.min(),
            detrended.max(),
        )

    slope = bisect(
        lambda b: -(
            np.clip(compute_residuals(b), -delta, delta) * (x - x.mean())
        ).sum(),
        -1e4,
        1e4,
    )
    return huber_loss(compute_residuals(slope if np.ptp(x) and delta else 0), delta)


def assert_minimizes_huber_loss(fits, hourly_pdf: pd.DataFrame) -> None:
    valid_pdf = hourly_pdf[
        (hourly_pdf["ssrd_w_m2"] > 10) & hourly_pdf["solar_mw"].notna()
    ]
    rows_by_area = {
        area: rows for area, rows in valid_pdf.groupby("area_id") if len(rows) >= 8
    }
    for fit in collect_records(fits):
        x, y = rows_by_area.pop(fit["area_id"])[["ssrd_w_m2", "solar_mw"]].to_numpy().T
        delta = 0.1 * abs(y).mean()
        assert (fit["n_hours"], fit["delta_mw"]) == pytest.approx((len(x), delta))
        recomputed_loss = huber_loss(y - fit["intercept_mw"] - fit["slope"] * x, delta)
        assert fit["mean_loss"] == pytest.approx(recomputed_loss, rel=1e-9, abs=1e-9)
        assert fit["mean_loss"] == pytest.approx(
            min_huber_loss(x, y, delta), rel=1e-8, abs=1e-9
        )
    assert not rows_by_area


def test_robust_fit_minimizes_huber_loss_on_edge_cases(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(20, 800, 60)
    y_outliers = 2 * x + rng.normal(0, 5, 60) + np.where(np.arange(60) < 3, 9000, 0)
    samples = [
        (x, y_outliers),
        (x, 3 * x - 7),
        (x, 0 * x),
        (0 * x + 100.1, y_outliers),
        (x[:7], x[:7]),
    ]
    samples += [(x[:n], 100 * rng.standard_cauchy(n)) for n in range(8, 40)]
    samples += [(x[:n], rng.choice([0.0, 500.0], n)) for n in range(8, 40)]
    hourly_pdf = pd.concat(
        pd.DataFrame({"area_id": area, "ssrd_w_m2": radiation, "solar_mw": output})
        for area, (radiation, output) in enumerate(samples)
    )
    fits = regression.fit_robust_solar(spark.createDataFrame(hourly_pdf))
    assert_minimizes_huber_loss(fits, hourly_pdf)
    assert collect_as_map(fits, "area_id", "slope")[0] == pytest.approx(2, abs=0.05)


def test_least_squares_recovers_coefficients_and_returns_null_for_degenerate_input(
    spark,
):
    radiation, speed = np.random.default_rng(0).uniform(1, 9, (2, 30))
    linear_pdf = pd.DataFrame(
        {"area_id": 1, "ssrd_w_m2": radiation, "wind_speed_ms": speed, "wind_mw": 0.1}
    )
    linear_pdf["solar_mw"] = 5 + 2 * radiation - 3 * speed
    hourly_pdf = pd.concat(
        [linear_pdf, linear_pdf.assign(area_id=2, wind_speed_ms=2 * radiation)]
    )
    fits = regression.fit_least_squares(spark.createDataFrame(hourly_pdf))
    solved, *undetermined = (
        tuple(row.values())[3:] for row in collect_records(fits, "area_id", "source")
    )
    assert solved == pytest.approx((5, 2, -3, 1))
    assert undetermined == [(None,) * 4] * 3


def test_power_curve_outperforms_constant_baseline(spark, sample_dir):
    predictions = to_sorted_pandas(models.wind_power_curve_model(spark, sample_dir))
    assert (predictions["datetime_utc"] >= HISTORY_END).all()
    assert not predictions.duplicated(KEY_COLUMNS).any()
    assert predictions["predicted_factor"].between(0, 1).all()
    actual = predictions["actual_factor"]
    baseline_mae = (actual - actual.median()).abs().mean()
    assert (actual - predictions["predicted_factor"]).abs().mean() < 0.3 * baseline_mae


def test_power_curve_fits_known_areas_and_generalizes_to_unseen_areas(spark, store):
    schema = "area_id long, wind_speed_ms double, actual_factor double"
    train_df = spark.createDataFrame([(1, 5.0, 0.2), (2, 5.0, 0.6)] * 500, schema)
    test_df = spark.createDataFrame(
        [(1, 5.1, None), (2, 5.0, None), (3, 5.0, None), (4, 99.0, None)], schema
    )

    def get_predictions() -> dict:
        return collect_as_map(
            power_curve.predict(store.committed(), test_df),
            "area_id",
            "predicted_factor",
        )

    power_curve.train(store, train_df.limit(0))
    assert set(get_predictions().values()) == {None}
    power_curve.train(store, train_df)
    assert get_predictions() == pytest.approx(
        {1: 0.2, 2: 0.6, 3: 0.4, 4: 0.4}, abs=0.01
    )


def test_load_forecast_outperforms_area_mean_baseline(spark, sample_dir):
    loads = run_reference_sql("clean_load", sample_dir, *KEY_COLUMNS).query(
        "load_mw > 0"
    )
    is_train = loads["datetime_utc"] < HISTORY_END
    train_stats = (
        loads[is_train]
        .groupby("area_id")["load_mw"]
        .agg(["size", "mean"])
        .query("size >= 48")
    )
    expected = loads[~is_train].join(train_stats, on="area_id", how="inner")

    predictions = to_sorted_pandas(
        models.load_forecast_model(spark, sample_dir), *KEY_COLUMNS
    )
    assert predictions["load_mw"].tolist() == expected["load_mw"].tolist()
    assert predictions["baseline_mw"].tolist() == pytest.approx(
        expected["mean"].tolist()
    )
    assert (predictions["predicted_mw"] > 0).all()
    ratios = predictions[["predicted_mw", "baseline_mw"]].div(
        predictions["load_mw"], axis=0
    )
    mape = (ratios - 1).abs().mean()
    assert mape["predicted_mw"] < 0.4 * mape["baseline_mw"]


def test_load_forecast_uses_only_loads_at_least_two_days_old(spark, store):
    start = utc("2024-01-01T00:00:00")
    rows = [(1, start + n * HOUR, 100.0 + 10 * (n // 240 % 2)) for n in range(24 * 80)]
    loads = spark.createDataFrame(
        rows, "area_id long, datetime_utc timestamp, load_mw double"
    )
    load_forecast.train(store, loads)
    cutoff = start + (24 * 69 + 5) * HOUR
    masked_loads = loads.withColumn(
        "load_mw", when(loads.datetime_utc <= lit(cutoff), loads.load_mw)
    )
    full_forecast, masked_forecast = (
        to_sorted_pandas(load_forecast.predict(store, df), *KEY_COLUMNS)
        for df in (loads, masked_loads)
    )
    is_close = np.isclose(
        full_forecast["predicted_mw"], masked_forecast["predicted_mw"], rtol=1e-12
    )
    assert is_close[full_forecast["datetime_utc"] <= cutoff + 48 * HOUR].all()
    assert not is_close.all()


@pytest.mark.filterwarnings("ignore:the stress model is not fitted")
def test_stress_risk_falls_back_to_forecasts_without_positive_labels(spark, store):
    df = spark.createDataFrame(
        [(120.0, 0.0, 1.0, 100.0, 10.0, False), (50.0, 30.0, 30.0, 100.0, 10.0, False)],
        "load_dayahead_mw double, solar_dayahead_mw double, wind_dayahead_mw double, "
        "load_limit_mw double, renewable_limit_mw double, is_stress boolean",
    )
    stress_risk.train(store, df)
    risks = collect_as_map(stress_risk.predict(store, df), "load_dayahead_mw", "risk")
    assert risks[50] < 0.01 < 0.5 < risks[120]


def test_cluster_days_limits_clusters_to_distinct_profiles_and_stores_centroids(
    spark, store
):
    levels = [0.9, 0.1, 0.1]
    profiles = spark.createDataFrame(
        [
            (1, date(2024, 1, 1) + timedelta(n), [level] * 24, level)
            for n, level in enumerate(levels)
        ],
        "area_id long, date_local date, profile array<double>, mean_coverage double",
    )
    days = collect_records(day_types.cluster_days(store, profiles), "date_local")
    assert [day["day_type"] for day in days] == [2, 1, 1]
    assert collect_as_map(
        store.committed().read(day_types.CENTROIDS), "day_type", "n_days"
    ) == {1: 2, 2: 1}


def test_models_warn_at_speed_and_iteration_limits(spark, store):
    schema = "area_id long, wind_speed_ms double, actual_factor double"
    high_wind_df = spark.createDataFrame(
        [(1, 5.0, 0.2), (1, 45.0, 0.0), (1, 55.0, 0.0)], schema
    )
    with pytest.warns(ModelWarning, match="1 training hours are faster than 50"):
        power_curve.train(store, high_wind_df, max_speed_ms=50)

    profiles = np.random.default_rng(0).random((40, 24)).tolist()
    days = [
        (area, date(2024, 1, 1), profile, 0.5) for area, profile in enumerate(profiles)
    ]
    schema = (
        "area_id long, date_local date, profile array<double>, mean_coverage double"
    )
    with pytest.warns(ModelWarning, match="KMeans used all 1 iterations"):
        day_types.cluster_days(
            store, spark.createDataFrame(days, schema), max_iterations=1
        )


def test_stress_model_warns_when_unfitted_or_not_converged(spark, store):
    df = spark.range(20).select(
        (col("id") * 10.0).alias("load_dayahead_mw"),
        *(lit(5.0).alias(f"{source}_dayahead_mw") for source in ("solar", "wind")),
        *(lit(100.0).alias(f"{measure}_limit_mw") for measure in ("load", "renewable")),
        (col("id") >= 10).alias("is_stress"),
    )
    with pytest.warns(ModelWarning, match="used all 1 iterations"):
        stress_risk.train(store, df, max_iterations=1)
    with pytest.warns(ModelWarning, match="not fitted"):
        stress_risk.train(store, df.where("is_stress"))
    with pytest.warns(ModelWarning, match="not fitted"):
        stress_risk.predict(store.committed(), df)
