"""Linear models trained with MLlib, stored as a table and applied as a column expression."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from wattshed.errors import warn_if_max_iterations_reached

INTERCEPT = "intercept"


def fit_coefficients(
    estimator: Estimator, df: DataFrame, features: Mapping[str, Column], label: Column
) -> dict[str, float]:
    """Fit `estimator` and return its coefficients by feature name, plus the intercept."""
    examples = df.select(
        array_to_vector(array(*features.values())).alias("features"),
        label.cast("double").alias("label"),
    )
    model = estimator.fit(examples)
    name = type(estimator).__name__
    warn_if_max_iterations_reached(
        name, model.summary.totalIterations, estimator.getMaxIter()
    )
    return {
        **dict(zip(features, map(float, model.coefficients))),
        INTERCEPT: model.intercept,
    }


def linear_score(
    coefficients: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    """Return the intercept plus the sum of each feature multiplied by its coefficient."""
    terms = (feature * coefficients[name] for name, feature in features.items())
    return sum(terms, lit(coefficients[INTERCEPT]))
