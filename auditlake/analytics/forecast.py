"""Forecast each feed's hourly volume with a linear trend and multiplicative weekly seasonality.

Spark aggregates events to one count per feed and hour, so fitting cost depends on history length
rather than event volume. The seasonal profile is a product of hour-of-day, day-of-week and
interaction factors. Each factor and the trend are shrunk according to their estimated noise, so a
sparse feed falls back to its mean.
"""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.analytics.reports import hourly_volume
from auditlake.functions.times import HOUR, generate_hour_range, recent

HOURS_PER_WEEK = 168

# `level` is the trend value at `origin` (hours since the epoch); `slope` is its change per hour.
MODEL_SCHEMA = (
    "vendor string, origin bigint, level double, slope double, profile array<double>"
)


def build_hourly_series(
    events: DataFrame, vendors: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Return `actual_count` per vendor and hour in `[start, end)`, zero-filling empty hours."""
    vendor_column = F.explode(F.lit(list(vendors))).alias("vendor")
    grid = generate_hour_range(events.sparkSession, start, end).select(
        vendor_column, "hour"
    )
    counts = hourly_volume(recent(events, end + HOUR, end - start + HOUR))
    return grid.join(counts, ["vendor", "hour"], "left").select(
        "vendor", "hour", F.coalesce("event_count", F.lit(0)).alias("actual_count")
    )


def fit(series: DataFrame) -> DataFrame:
    """Fit the output of `build_hourly_series`, returning one model row per feed."""
    indexed_series = series.select(
        "vendor", F.expr("unix_seconds(hour) div 3600 AS hour"), "actual_count"
    )
    return indexed_series.groupBy("vendor").applyInPandas(_fit_feed, MODEL_SCHEMA)


def predict(model: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Add `expected_count` to a DataFrame with `vendor` and `hour` columns."""
    epoch_hour = F.expr("unix_seconds(hour) div 3600")
    trend = F.greatest(
        F.col("level") + F.col("slope") * (epoch_hour - F.col("origin")), F.lit(0.0)
    )
    seasonality = F.get(
        "profile", F.pmod(epoch_hour, F.lit(HOURS_PER_WEEK)).cast("int")
    )
    return hourly_df.join(model, "vendor").select(
        *hourly_df.columns, (trend * seasonality).alias("expected_count")
    )


def _fit_feed(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("hour")
    hours = series["hour"].to_numpy()
    counts = series["actual_count"].to_numpy(float)
    origin = int(hours.mean())
    elapsed = hours - origin
    hour_of_week = hours % HOURS_PER_WEEK
    profile_index = np.arange(HOURS_PER_WEEK)

    profile = np.ones(HOURS_PER_WEEK)
    level, slope = _fit_trend(counts, elapsed, profile[hour_of_week])
    for _ in range(3):
        trend = np.maximum(level + slope * elapsed, 0.05 * level)
        profile = np.ones(HOURS_PER_WEEK)
        for group_ids in (profile_index % 24, profile_index // 24, profile_index):
            profile *= _estimate_seasonal_factors(
                counts, trend * profile[hour_of_week], group_ids[hour_of_week]
            )[group_ids]
        level, slope = _fit_trend(counts, elapsed, profile[hour_of_week])
    return pd.DataFrame([(series["vendor"].iloc[0], origin, level, slope, profile)])


def _fit_trend(
    counts: np.ndarray, elapsed: np.ndarray, seasonality: np.ndarray
) -> tuple[float, float]:
    """Fit a linear trend to seasonally adjusted `counts`, shrinking the slope by its uncertainty."""
    if not counts.any():
        return 0.0, 0.0
    mean = counts.sum() / seasonality.sum()
    mean_elapsed = np.average(elapsed, weights=seasonality)
    sum_squares = (seasonality * (elapsed - mean_elapsed) ** 2).sum()
    slope = (
        (counts * (elapsed - mean_elapsed)).sum() / sum_squares if sum_squares else 0.0
    )
    if slope:
        residual = counts - seasonality * (mean + slope * (elapsed - mean_elapsed))
        variance = ((residual * (elapsed - mean_elapsed)) ** 2).sum() / sum_squares**2
        slope *= max(0.0, 1 - 2 * variance / slope**2)
    return mean - slope * mean_elapsed, slope


def _estimate_seasonal_factors(
    counts: np.ndarray, expected: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return each group's observed-to-expected ratio, shrunk towards 1 by its noise fraction.

    Groups with above-average dispersion are shrunk more, so a burst is not fitted as seasonality.
    """

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values, HOURS_PER_WEEK)

    exposure = sum_by_group(expected)
    dof = np.maximum(sum_by_group(expected > 0) - 1, 0)
    if not dof.any():
        return np.ones(HOURS_PER_WEEK)
    excess = _safe_divide(sum_by_group(counts - expected), exposure)
    weighted_sse = sum_by_group(
        _safe_divide((counts - expected * (1 + excess[group_ids])) ** 2, expected)
    )
    group_dispersion = _safe_divide(weighted_sse, dof)
    pooled_dispersion = weighted_sse.sum() / dof.sum()
    explained = (exposure * excess**2).sum() - pooled_dispersion * np.count_nonzero(
        exposure
    )
    signal = max(explained, 0.0) * exposure / exposure.sum()
    return 1 + excess * _safe_divide(
        signal, signal + np.maximum(group_dispersion, pooled_dispersion)
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )
