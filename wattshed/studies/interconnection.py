"""Find import candidates: for each area, the other area whose coverage best offsets its own.

All pairs of areas are correlated without materializing a row per pair. Areas are hash-partitioned
into blocks, and each task correlates one pair of blocks using matrix products and returns one
summary row per area. Each area is shuffled as one value per day, regardless of its reading count.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from wattshed.functions.statistics import NOISE_TOLERANCE
from wattshed.sources.folders import checkpoint

# Pickle this module by value so executors only need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SHARED_DAYS = 7
AREAS_PER_BLOCK = 256

_TIE_DECIMALS = 9
# Below this ratio of variance to mean square, sums of products lose too much precision.
_ILL_CONDITIONED_THRESHOLD = 1e-4
_SUMMARY_SCHEMA = (
    "area_id bigint, n_partners bigint, correlation_sum double, "
    "best_area_id bigint, best_correlation double, n_shared_days bigint"
)


def find_complementary_areas(
    daily_df: DataFrame,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_size: int = AREAS_PER_BLOCK,
) -> DataFrame:
    """Return each area's partner count, mean correlation and lowest-correlation partner."""
    point = struct(unix_date("date_local").alias("day"), "coverage")
    series_df = checkpoint(
        daily_df.groupBy("area_id")
        .agg(collect_list(point).alias("points"))
        .select("area_id", col("points.day").alias("days"), "points.coverage")
    )
    n_blocks = max(1, math.ceil(series_df.count() / block_size))
    block_pair_key = [
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    ]
    summaries_df = (
        series_df.withColumn("block", pmod(xxhash64("area_id"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .groupBy(*block_pair_key)
        .applyInPandas(
            lambda areas_pdf: _summarise_block_pair(areas_pdf, min_shared_days),
            _SUMMARY_SCHEMA,
        )
    )
    best_columns = ("best_area_id", "best_correlation", "n_shared_days")
    sort_key = struct(F.round("best_correlation", _TIE_DECIMALS), *best_columns)
    return (
        summaries_df.groupBy("area_id")
        .agg(
            F.sum("n_partners").alias("n_partners"),
            try_divide(F.sum("correlation_sum"), F.sum("n_partners")).alias(
                "mean_correlation"
            ),
            F.min(when(col("n_partners") > 0, sort_key)).alias("best"),
        )
        .select(
            "area_id",
            "n_partners",
            "mean_correlation",
            *(f"best.{c}" for c in best_columns),
        )
    )


def _summarise_block_pair(
    areas_pdf: pd.DataFrame, min_shared_days: int
) -> pd.DataFrame:
    """Summarise each area's correlations with the other block, or its own block for a self-pair."""
    areas_pdf = areas_pdf.sort_values("area_id")
    area_ids = areas_pdf["area_id"].to_numpy()
    all_days = np.unique(np.concatenate(areas_pdf["days"].to_list()))
    values = np.full((len(area_ids), len(all_days)), np.nan)
    for row, days, coverage in zip(values, areas_pdf["days"], areas_pdf["coverage"]):
        row[np.searchsorted(all_days, days)] = coverage

    low_mask = (areas_pdf["block"] <= areas_pdf["other"]).to_numpy()
    high_mask = (areas_pdf["block"] >= areas_pdf["other"]).to_numpy()
    if not (low_mask.any() and high_mask.any()):
        return pd.DataFrame()
    n_shared, correlation = _correlate_on_shared_days(
        values[low_mask], values[high_mask], min_shared_days
    )
    summaries = [
        _summarise_correlations(
            area_ids[low_mask], area_ids[high_mask], n_shared, correlation
        )
    ]
    if not low_mask.all():
        summaries.append(
            _summarise_correlations(
                area_ids[high_mask], area_ids[low_mask], n_shared.T, correlation.T
            )
        )
    return pd.concat(summaries)


def _summarise_correlations(
    area_ids: np.ndarray,
    other_ids: np.ndarray,
    n_shared: np.ndarray,
    correlation: np.ndarray,
) -> pd.DataFrame:
    is_partner = (area_ids[:, None] != other_ids) & ~np.isnan(correlation)
    best_idx = np.where(is_partner, correlation.round(_TIE_DECIMALS), np.inf).argmin(
        axis=1
    )
    row_idx = np.arange(len(area_ids))
    return pd.DataFrame(
        {
            "area_id": area_ids,
            "n_partners": is_partner.sum(axis=1),
            "correlation_sum": correlation.sum(axis=1, where=is_partner),
            "best_area_id": other_ids[best_idx],
            "best_correlation": correlation[row_idx, best_idx],
            "n_shared_days": n_shared[row_idx, best_idx].astype("int64"),
        }
    )


def _correlate_on_shared_days(
    left: np.ndarray, right: np.ndarray, min_shared_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared-day counts and Pearson correlations for all row pairs; NaN marks missing data."""
    left_mask, right_mask = (~np.isnan(side) * 1.0 for side in (left, right))
    n_shared = left_mask @ right_mask.T
    with np.errstate(divide="ignore", invalid="ignore"):
        x, x_sums, x_sq_dev, x_unstable = _compute_moments(left, right_mask, n_shared)
        y, y_sums, y_sq_dev, y_unstable = (
            part.T for part in _compute_moments(right, left_mask, n_shared.T)
        )
        correlation = (x @ y - x_sums * y_sums / n_shared) / np.sqrt(
            x_sq_dev * y_sq_dev
        )
    is_defined = (
        (n_shared >= min_shared_days)
        & _has_variance(left)[:, None]
        & _has_variance(right)
    )
    correlation[~is_defined] = np.nan

    is_unstable = is_defined & (x_unstable | y_unstable)
    for i in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[i, is_unstable[i]] = _correlate_directly(
            left[i], right[is_unstable[i]]
        )
    return n_shared, correlation


def _compute_moments(
    values: np.ndarray, other_mask: np.ndarray, n_shared: np.ndarray
) -> list[np.ndarray]:
    """Return median-centred rows and, per pair, the sum, sum of squared deviations and instability flag."""
    centred = np.nan_to_num(values - np.nanmedian(values, axis=1, keepdims=True))
    sums = centred @ other_mask.T
    sum_squares = centred**2 @ other_mask.T
    sq_dev = sum_squares - sums**2 / n_shared
    noise_floor = NOISE_TOLERANCE * np.nanmax(values**2, axis=1, keepdims=True)
    return [
        centred,
        sums,
        sq_dev,
        sq_dev <= _ILL_CONDITIONED_THRESHOLD * sum_squares + noise_floor,
    ]


def _has_variance(rows: np.ndarray) -> np.ndarray:
    value_range = np.nanmax(rows, axis=1) - np.nanmin(rows, axis=1)
    return value_range > NOISE_TOLERANCE * np.nanmax(np.abs(rows), axis=1)


def _correlate_directly(row: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """Correlate one row with each partner, centring every pair on the means of its shared days."""
    masked = np.where(np.isnan(partners), np.nan, row), np.where(
        np.isnan(row), np.nan, partners
    )
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in masked
    )
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(
        _has_variance(masked[0]) & _has_variance(masked[1]), denominator, np.nan
    )
