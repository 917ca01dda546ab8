"""Predict the probability of stress per quarter-hour from the operator's day-ahead forecasts.

The features measure how far the forecasts breach the area's limits, normalised by the size of
those limits, so a single logistic regression works for areas of every size.
"""

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, tanh, try_divide, zeroifnull

from wattshed.cleaning.readings import AREA_TIMESTAMP_KEY
from wattshed.cleaning.views import covered
from wattshed.errors import ModelWarning
from wattshed.functions.measures import all_not_null
from wattshed.models.linear import INTERCEPT, fit_coefficients, linear_score
from wattshed.operators.columns import create_literal_df
from wattshed.operators.joins import materialize_lookup
from wattshed.reports.stress import breaches_limits
from wattshed.sources.store import Store, Table

COEFFICIENTS = Table("stress_risk_coefficients")

MAX_ITERATIONS = 100

_FORECAST_COLUMNS = ("load_dayahead_mw", "solar_dayahead_mw", "wind_dayahead_mw")
# Each margin yields a narrow and a wide tanh feature; their weights capture typical forecast error.
_STEP_WIDTHS = {
    "load": {"sharp": 0.01, "gentle": 0.05},
    "output": {"sharp": 0.1, "gentle": 0.5},
}
_L2_PENALTY = 1e-4
_NOT_FITTED_MESSAGE = (
    "the stress model is not fitted, as its training rows lacked a class"
)


def examples(forecast_view_df: DataFrame, limits_df: DataFrame) -> DataFrame:
    """Return the rows that have coverage, all three forecasts and limits, labelled `is_stress`."""
    return (
        covered(forecast_view_df)
        .filter(all_not_null(*_FORECAST_COLUMNS))
        .join(materialize_lookup(limits_df), "area_id")
        .select(
            *AREA_TIMESTAMP_KEY,
            *_FORECAST_COLUMNS,
            "load_limit_mw",
            "renewable_limit_mw",
            breaches_limits().alias("is_stress"),
        )
    )


def _build_features() -> dict[str, Column]:
    def relative_excess(value: Column, baseline: Column) -> Column:
        return zeroifnull(try_divide(value - baseline, F.abs(value) + F.abs(baseline)))

    load, solar, wind = map(col, _FORECAST_COLUMNS)
    margins = {
        "load": relative_excess(load, col("load_limit_mw")),
        "output": relative_excess(col("renewable_limit_mw"), solar + wind),
    }
    return {
        f"{margin_name}_{step_name}": tanh(margin / width)
        for margin_name, margin in margins.items()
        for step_name, width in _STEP_WIDTHS[margin_name].items()
    }


def train(
    store: Store, training_df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> None:
    """Fit and store the model, warning if the fit reaches `max_iterations`.

    Fitting requires examples of both classes. If one is missing, warn and store fallback
    coefficients that take the forecasts at face value, with `is_fitted` set to false.
    """
    features = _build_features()
    is_fitted = training_df.select("is_stress").distinct().count() == 2
    if is_fitted:
        estimator = LogisticRegression(
            regParam=_L2_PENALTY, maxIter=max_iterations, tol=1e-4
        )
        coefficients = fit_coefficients(
            estimator, training_df, features, col("is_stress")
        )
    else:
        warnings.warn(_NOT_FITTED_MESSAGE, ModelWarning, stacklevel=2)
        coefficients = {**dict.fromkeys(features, 1.5), INTERCEPT: -4.0}
    store.publish(
        COEFFICIENTS,
        create_literal_df(store.spark, [{**coefficients, "is_fitted": is_fitted}]),
    )


def predict(store: Store, df: DataFrame) -> DataFrame:
    """Add `risk` from the stored model, using only forecasts and limits, never measured values."""
    coefficients = store.read(COEFFICIENTS).first().asDict()
    if not coefficients["is_fitted"]:
        warnings.warn(_NOT_FITTED_MESSAGE, ModelWarning, stacklevel=2)
    return df.withColumn(
        "risk", 1 / (1 + exp(-linear_score(coefficients, _build_features())))
    )
