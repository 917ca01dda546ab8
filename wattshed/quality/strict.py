"""Helpers for raising errors on data quality violations."""

from pyspark.sql import DataFrame

from wattshed.errors import DataQualityError, WattshedError
from wattshed.sources.folders import checkpoint, new_scratch_path

MAX_ERROR_EXAMPLES = 20


def fail_on_any(
    violations: DataFrame, problem: str, error: type[WattshedError] = DataQualityError
) -> None:
    """If there are any violations, write them all to the shared scratch directory and raise."""
    checkpointed_df = checkpoint(violations)
    if not checkpointed_df.isEmpty():
        path = new_scratch_path(checkpointed_df.sparkSession, "violations")
        checkpointed_df.write.parquet(path)
        raise_on_violations(checkpointed_df, path, problem, error)


def raise_on_violations(
    violations_df: DataFrame,
    path: str,
    problem: str,
    error: type[WattshedError] = DataQualityError,
) -> None:
    """Raise if a stored violations table is not empty, reporting its count, path and sample rows."""
    if count := violations_df.count():
        examples = "; ".join(
            str(row.asDict()) for row in violations_df.take(MAX_ERROR_EXAMPLES)
        )
        raise error(f"{problem}: {count} in all, listed in {path} (such as {examples})")
