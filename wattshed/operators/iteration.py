"""Fit one small model per group by iterative aggregation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattshed.errors import ConvergenceError
from wattshed.operators.columns import union_all
from wattshed.operators.joins import broadcast_if_small
from wattshed.sources.folders import checkpoint

MAX_ITERATIONS = 100


def iterate_until_converged(
    state_df: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Apply `update_fn` to `state_df` (one row per group) until `is_done` is true for every row.

    `update_fn` joins the active states to the data and aggregates, so a group of any size is
    processed in parallel and only its few parameters move between tasks. Converged groups are
    excluded from later iterations.
    """
    converged_dfs = []
    for _ in range(max_passes):
        state_df = checkpoint(state_df)
        converged_dfs.append(state_df.filter("is_done").drop("is_done"))
        active_df = state_df.filter(~col("is_done").eqNullSafe(True)).drop("is_done")
        n_active = active_df.count()
        if n_active == 0:
            return union_all(converged_dfs)
        state_df = update_fn(broadcast_if_small(active_df, n_active))
    raise ConvergenceError(f"{n_active} groups did not converge in {max_passes} passes")
