"""Exceptions and warnings raised by the library."""

import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class WattshedError(Exception):
    """Base class for all library errors."""


class SettingsError(WattshedError, ValueError):
    """A setting is missing, malformed or out of range."""


class MissingInputError(WattshedError):
    """A required table, file or column does not exist."""


class DataQualityError(WattshedError):
    """A strict data quality check found violations."""


class ConcurrentWriteError(WattshedError):
    """Another writer committed to a store first."""


class ReportError(WattshedError):
    """A named report could not be computed."""


class ConvergenceError(WattshedError):
    """An iterative fit did not settle."""


class ModelWarning(UserWarning):
    """A model is usable, but its fit reached a limit or had insufficient training data."""


def warn_if_max_iterations_reached(
    fit_name: str, n_iterations: int, max_iterations: int
) -> None:
    """Warn if a fit stopped at its iteration limit, since it may not have converged."""
    if n_iterations >= max_iterations:
        warnings.warn(
            f"{fit_name} used all {max_iterations} iterations",
            ModelWarning,
            stacklevel=3,
        )


@contextmanager
def failing_as_report(report_name: str) -> Iterator[None]:
    """Re-raise any Spark exception as a `ReportError` that names the failed report."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise ReportError(f"report {report_name!r} failed: {error}") from error
