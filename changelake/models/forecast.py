"""Forecast hourly order volume as a linear trend with multiplicative day-of-week and hour-of-day seasonality."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.times import EPOCH, HOUR, period_number
from changelake.operators.reports import create_literal_df
from changelake.schemas import BIGINT, DOUBLE, TIMESTAMP, build_struct

_FORECAST_SCHEMA = build_struct(
    hour_start=TIMESTAMP, actual_orders=BIGINT, predicted_orders=DOUBLE
)
_WEEK_SHAPE = (7, 24)
_WEEK_HOURS = 168
_FIT_ITERATIONS = 12
# Downweight residuals beyond this many standard deviations so that spikes are not fitted as seasonality.
_HUBER_DEVIATIONS = 2.5
# Priors that shrink seasonal factors towards 1 (in pseudo-orders) and the slope towards 0 (in pairs of flat weeks).
_PATTERN_PRIOR = 5.0
_TREND_PRIOR = 4.0


def forecast_hourly_orders(
    orders: DataFrame,
    start: datetime,
    hours: int = _WEEK_HOURS,
    half_life_weeks: float = 4.0,
) -> DataFrame:
    """Return actual and predicted order counts for ``hours`` hours from ``start``, fitting on all earlier orders.

    Orders are aggregated to hourly counts first, so the training data size is bounded by the time range.
    A week's weight halves every ``half_life_weeks``. Weeks with no orders are treated as missing, not as zero demand.
    """
    first_hour = (start - EPOCH) // HOUR
    hourly_counts = (
        orders.where(F.col("created_at") < start + hours * HOUR)
        .groupBy(period_number("created_at", HOUR) - first_hour)
        .count()
    )
    hour_offsets, counts = (
        column.to_numpy() for column in hourly_counts.toArrow().columns
    )
    is_past = hour_offsets < 0
    weeks, week_indices = np.unique(
        hour_offsets[is_past] // _WEEK_HOURS, return_inverse=True
    )
    history = np.zeros((len(weeks), _WEEK_HOURS))
    history[week_indices, hour_offsets[is_past] % _WEEK_HOURS] = counts[is_past]
    predicted = (
        _predict(history.reshape(-1, *_WEEK_SHAPE), weeks, hours, half_life_weeks)
        if len(weeks)
        else np.zeros(hours)
    )
    actual = dict(zip(hour_offsets[~is_past].tolist(), counts[~is_past].tolist()))
    rows = [
        (EPOCH + (first_hour + offset) * HOUR, actual.get(offset, 0), predicted[offset])
        for offset in range(hours)
    ]
    return create_literal_df(orders.sparkSession, rows, _FORECAST_SCHEMA)


def _predict(
    history: np.ndarray, weeks: np.ndarray, hours: int, half_life_weeks: float
) -> np.ndarray:
    """Forecast from ``history`` (week, day, hour), alternately fitting the three factors and reweighting outliers."""
    week = weeks[:, None, None]
    decay = 0.5 ** ((week.max() - week) / half_life_weeks)
    weights = np.broadcast_to(decay, history.shape)
    day_factor = np.ones((_WEEK_SHAPE[0], 1))
    hour_factor = np.ones(_WEEK_SHAPE[1])
    for _ in range(_FIT_ITERATIONS):
        observed = weights * history
        exposure = weights * day_factor * hour_factor
        mean = observed.sum() / exposure.sum()
        mean_week = (week * exposure).sum() / exposure.sum()
        sum_squares = (
            (week - mean_week) ** 2 * exposure
        ).sum() + _TREND_PRIOR * _WEEK_HOURS / 2
        slope = ((week - mean_week) * observed).sum() / sum_squares
        level = np.maximum(mean + slope * (week - mean_week), 0)
        day_factor = _shrunk_ratio(observed, weights * level * hour_factor, over=(0, 2))
        hour_factor = _shrunk_ratio(observed, weights * level * day_factor, over=(0, 1))
        weights = decay * _huber_weights(
            history, level * day_factor * hour_factor, decay
        )
    future_weeks = np.arange(hours // _WEEK_HOURS + 1)[:, None, None]
    return (
        np.maximum(mean + slope * (future_weeks - mean_week), 0)
        * day_factor
        * hour_factor
    ).ravel()[:hours]


def _shrunk_ratio(
    observed: np.ndarray, expected: np.ndarray, over: tuple[int, int]
) -> np.ndarray:
    return (observed.sum(over, keepdims=True) + _PATTERN_PRIOR) / (
        expected.sum(over, keepdims=True) + _PATTERN_PRIOR
    )


def _huber_weights(
    history: np.ndarray, fitted: np.ndarray, decay: np.ndarray
) -> np.ndarray:
    """Compute Huber weights using the Poisson scale, widened if the median residual indicates overdispersion."""
    residuals = np.abs(history - fitted) / np.sqrt(fitted + 1)
    median = np.quantile(
        residuals,
        0.5,
        weights=np.broadcast_to(decay, residuals.shape),
        method="inverted_cdf",
    )
    threshold = _HUBER_DEVIATIONS * max(1.0, median / 0.6745)
    return threshold / np.maximum(residuals, threshold)
