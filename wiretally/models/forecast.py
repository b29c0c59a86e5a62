"""Forecast hourly connection counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds

from wiretally.defaults import FIRST_DAY, FORECAST_FROM
from wiretally.functions.times import DAY, HOUR, TimeRange, midnight, period_index
from wiretally.session import create_small_df
from wiretally.sources.tables import Source, read_timestamped_log

MIN_DAYS_FOR_TREND = 5


def traffic_forecast(
    spark: SparkSession,
    source: Source,
    history_from: str = FIRST_DAY,
    forecast_from: str = FORECAST_FROM,
    days: int = 2,
    min_days_for_trend: int = MIN_DAYS_FOR_TREND,
) -> DataFrame:
    """Return an hourly `forecast` for `days` days, fitted only on data before `forecast_from`.

    Each row also has the `actual` count found in the logs and the historical hourly mean as a
    `baseline`. Historical days with no rows are treated as outages and excluded. Spark aggregates
    the logs to hourly counts, so the driver-side fit scales with the date range, not the log
    volume. No trend is applied with fewer than `min_days_for_trend` days of history.
    """
    period = TimeRange(midnight(history_from), midnight(forecast_from) + days * DAY)
    hourly = (
        read_timestamped_log(spark, source, "conn_log", period)
        .groupBy(period_index("ts", HOUR))
        .count()
    )
    counts = np.zeros((period.seconds // DAY, 24), dtype=np.int64)
    for hour, count in hourly.collect():
        counts.flat[hour - period.start // HOUR] = count

    history, actual = counts[:-days], counts[-days:]
    baseline = float(history.sum() / (24 * max(1, history.any(axis=1).sum())))
    rows = zip(
        range(midnight(forecast_from), period.end, HOUR),
        actual.ravel().tolist(),
        forecast_daily_pattern(history, days, min_days_for_trend).ravel().tolist(),
        strict=True,
    )
    return create_small_df(
        spark, rows, "second bigint, actual bigint, forecast double"
    ).select(
        timestamp_seconds("second").alias("hour_start"),
        "actual",
        lit(baseline).alias("baseline"),
        "forecast",
    )


def forecast_daily_pattern(
    history: np.ndarray, days: int, min_days_for_trend: int = MIN_DAYS_FOR_TREND
) -> np.ndarray:
    """Extrapolate a days-by-hours matrix by scaling its daily profile with a linear trend.

    The profile is each hour's trimmed mean, excluding the top and bottom 25% of days. For the trend
    fit, hourly counts are capped at about twice the profile. This makes both robust to outliers
    such as scans or backups.
    """
    observed_days = np.flatnonzero(history.any(axis=1))
    if not observed_days.size:
        return np.zeros((days, history.shape[1]))
    trim = observed_days.size // 4
    profile = np.sort(history[observed_days], axis=0)[
        trim : observed_days.size - trim
    ].mean(axis=0)
    if observed_days.size < min_days_for_trend:
        return np.tile(profile, (days, 1))
    daily_totals = np.minimum(history[observed_days], 2 * profile + 1).sum(axis=1)
    trend = np.polynomial.Polynomial.fit(
        observed_days, daily_totals / daily_totals.mean(), deg=1
    )
    return np.outer(trend(len(history) + np.arange(days)).clip(min=0), profile)
