"""Forecast quarter-hourly load two days ahead.

    ln(load) = area level + seasonality + persistence * recent deviation from the first two terms

Seasonality is shared by all areas, so an area with a few days of history still gets a full-year
profile. It is fitted on data centred on each area's means, so that an area's size is not confounded
with the seasons in which it was observed.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    exp,
    from_utc_timestamp,
    log,
    sin,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.functions.instants import DAY, to_seconds, time_bucket_index
from wattshed.functions.local_time import local_date
from wattshed.functions.measures import clamp
from wattshed.models.linear import INTERCEPT, fit_coefficients, linear_score
from wattshed.operators.columns import create_literal_df
from wattshed.operators.joins import materialize_lookup
from wattshed.settings import DEFAULTS
from wattshed.sources.store import Store, Table

COEFFICIENTS = Table("load_coefficients")
AREA_LEVELS = Table("area_load_levels")

MIN_TRAINING_ROWS = 48

_DAILY_HARMONICS = 4
_DAYS_PER_YEAR = 365.25
_RIDGE_PENALTY = 1e-3
# Lag to the latest UTC day that ends at least 48 hours before every timestamp of the forecast day.
_LEAD_DAYS = 3
_DAILY_DECAY = 0.85
# Caps the contribution of a single spike to the daily deviation.
_MAX_DEVIATION = 0.25


def select_training_examples(load: DataFrame) -> DataFrame:
    """Select the rows of the load fact table that have a positive load."""
    return load.filter(col("load_mw") > 0).select(*AREA_TIMESTAMP_KEY, "load_mw")


def _with_calendar_features(
    df: DataFrame, time_zone: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Add calendar features, daily Fourier terms, and their season and weekend interactions.

    Returns the DataFrame and its feature columns by name.
    """
    days = unix_seconds(from_utc_timestamp("datetime_utc", time_zone)) / to_seconds(DAY)
    weekday = F.weekday(local_date("datetime_utc", time_zone))
    base_features = {
        "midwinter": cos(days * (math.tau / _DAYS_PER_YEAR)),
        "midspring": sin(days * (math.tau / _DAYS_PER_YEAR)),
        "weekend": (weekday >= 5).cast("double"),
        "sunday": (weekday == 6).cast("double"),
    }
    fourier_terms = {
        f"{trig_func.__name__}{harmonic}": trig_func(days % 1 * (math.tau * harmonic))
        for harmonic in range(1, _DAILY_HARMONICS + 1)
        for trig_func in (sin, cos)
    }
    interactions = {
        f"{term}_{base_feature}": col(term) * col(base_feature)
        for term in fourier_terms
        for base_feature in ("midwinter", "weekend")
    }
    features = {
        name: col(name) for name in [*base_features, *fourier_terms, *interactions]
    }
    return (
        df.withColumns({**base_features, **fourier_terms}).withColumns(interactions),
        features,
    )


def _daily_deviations(expected: DataFrame) -> DataFrame:
    """Compute the mean `deviation` from `log_expected` per area and UTC day.

    `recent` is the latest deviation available at forecast time, decayed by its age.
    """
    residual = clamp(
        log("load_mw") - col("log_expected"), -_MAX_DEVIATION, _MAX_DEVIATION
    )
    window = Window.partitionBy("area_id").orderBy("day")
    window = window.rangeBetween(Window.unboundedPreceding, -_LEAD_DAYS)
    observed = when(col("deviation").isNotNull(), struct("day", "deviation"))
    latest = F.max(observed).over(window)
    decayed = latest["deviation"] * F.pow(
        _DAILY_DECAY, col("day") - latest["day"] - _LEAD_DAYS
    )
    return (
        expected.groupBy("area_id", "day")
        .agg(avg(residual).alias("deviation"))
        .withColumn("recent", zeroifnull(decayed))
    )


def _with_expected_log_load(
    df: DataFrame, levels: DataFrame, seasonality: Column
) -> DataFrame:
    return df.join(levels, "area_id").withColumns(
        {
            "log_expected": col("level") + seasonality,
            "day": time_bucket_index("datetime_utc", DAY),
        }
    )


def train(
    store: Store, training: DataFrame, time_zone: str = DEFAULTS.time_zone
) -> None:
    """Fit and store the model for the areas that have enough training examples."""
    df, features = _with_calendar_features(
        training.withColumn("log_load", log("load_mw")), time_zone
    )
    columns_to_average = ["load_mw", "log_load", *features]
    means = struct(*(avg(name).alias(name) for name in columns_to_average))
    area_means = materialize_lookup(
        df.groupBy("area_id")
        .agg(count("*").alias("n_rows"), means.alias("mean"))
        .filter(col("n_rows") >= MIN_TRAINING_ROWS)
    )
    mean = {name: col(f"mean.{name}") for name in columns_to_average}

    seasonal_coefs = dict.fromkeys([*features, INTERCEPT], 0.0)
    if not area_means.isEmpty():
        seasonal_coefs = fit_coefficients(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
            df.join(area_means, "area_id"),
            {name: feature - mean[name] for name, feature in features.items()},
            col("log_load") - mean["log_load"],
        )
    level = mean["log_load"] - linear_score(
        seasonal_coefs, {name: mean[name] for name in features}
    )
    levels = store.overwrite(
        AREA_LEVELS,
        area_means.select(
            "area_id", mean["load_mw"].alias("baseline_mw"), level.alias("level")
        ),
    )

    daily = _daily_deviations(
        _with_expected_log_load(df, levels, linear_score(seasonal_coefs, features))
    )
    slope = try_divide(
        F.sum(daily.deviation * daily.recent), F.sum(daily.recent * daily.recent)
    )
    persistence = daily.agg(zeroifnull(clamp(slope, 0, 1))).first()[0]
    coefficients = create_literal_df(
        store.spark, [{**seasonal_coefs, "persistence": persistence}]
    )
    store.publish(COEFFICIENTS, coefficients, time_zone=time_zone)


def predict(store: Store, df: DataFrame) -> DataFrame:
    """Add `baseline_mw` and `predicted_mw`, keeping only the areas in the stored model.

    Pass historical loads together with the timestamps to forecast, whose `load_mw` may be null.
    Each forecast uses only loads from at least 48 hours before its timestamp.
    """
    coefficients = store.read(COEFFICIENTS).first().asDict()
    with_calendar, features = _with_calendar_features(df, store.notes["time_zone"])
    seasonality = linear_score(coefficients, features)
    expected = _with_expected_log_load(
        with_calendar, store.read(AREA_LEVELS), seasonality
    )
    log_predicted = col("log_expected") + coefficients["persistence"] * col("recent")
    return expected.join(_daily_deviations(expected), ["area_id", "day"]).select(
        *df.columns, "baseline_mw", exp(log_predicted).alias("predicted_mw")
    )
