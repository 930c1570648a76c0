"""Tests that the models are accurate on holdout data and free of data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from changelake.functions.times import DAY, EPOCH, HOUR, MINUTE, SECOND
from changelake.models.anomalies import detect_anomalies
from changelake.models.cancellation import score_cancellation_risk
from changelake.models.forecast import forecast_hourly_orders
from changelake.models.segments import segment_customers
from changelake.plans import learning
from changelake.schemas import MESSAGE, MESSAGE_WITH_HEADERS, ORDERS
from changelake.sources.exports import ExportReader
from tests.builders import NOON, make_df, make_message_rows
from tests.compare import assert_same_rows, rows
from tests.odd_exports import MILLISECOND


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dirs, data):
    customers = as_pandas(learning.customer_segments(spark, data_dirs[data]))
    features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers["segment"].to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_customers_with_identical_features_share_a_segment(spark):
    orders = make_df(
        spark,
        ORDERS,
        [{"customer_id": n, "created_at": NOON - DAY} for n in (1, 2, 3, None)],
    )
    assert rows(segment_customers(orders, NOON)) == [(n, 1, 1, 0, 0) for n in (1, 2, 3)]


@pytest.mark.parametrize("customers", [1, 2, 4])
def test_each_customer_gets_own_segment_when_fewer_customers_than_segments(
    spark, customers
):
    order_rows = [
        {"customer_id": n, "created_at": NOON - (n + 1) * DAY} for n in range(customers)
    ]
    segments = rows(
        segment_customers(make_df(spark, ORDERS, order_rows), NOON), "segment"
    )
    assert segments == [(n,) for n in range(customers)]


@pytest.mark.parametrize(
    ("data", "share_of_baseline"), [("sf0.01", 1.0), ("sf0.1", 0.7)]
)
def test_forecast_beats_hourly_mean_baseline(spark, data_dirs, data, share_of_baseline):
    forecast = as_pandas(learning.order_volume_forecast(spark, data_dirs[data]))
    start = learning.FORECAST_START
    created_at = F.col("created_at")
    orders = ExportReader(spark, data_dirs[data]).table("shop_orders")
    hourly_mean = orders.where(
        (created_at >= start - 56 * DAY) & (created_at < start)
    ).count() / (56 * 24)
    actual = forecast["actual_orders"]

    assert len(forecast) == 168
    assert (
        actual.sum()
        == orders.where((created_at >= start) & (created_at < start + 7 * DAY)).count()
    )
    assert (forecast["predicted_orders"] - actual).abs().mean() <= share_of_baseline * (
        hourly_mean - actual
    ).abs().mean()


def test_forecast_has_no_leakage_from_holdout_week(spark, data_dirs):
    orders = ExportReader(spark, data_dirs["sf0.01"]).table("shop_orders")
    start = learning.FORECAST_START
    without_holdout = forecast_hourly_orders(
        orders.where(F.col("created_at") < start), start
    )
    assert_same_rows(
        forecast_hourly_orders(orders, start).drop("actual_orders"),
        without_holdout.drop("actual_orders"),
    )


def _predict_orders(spark, timestamps):
    orders = make_df(
        spark, ORDERS, [{"created_at": timestamp} for timestamp in timestamps]
    )
    return as_pandas(forecast_hourly_orders(orders, NOON))["predicted_orders"]


def test_forecast_uses_older_history_and_is_robust_to_outliers(spark):
    steady_timestamps = [NOON - hours * HOUR for hours in range(1, 4 * 168 + 1)] * 4
    baseline = _predict_orders(spark, steady_timestamps)
    assert np.allclose(baseline, 4)
    assert not np.allclose(
        _predict_orders(spark, [*steady_timestamps, NOON - 63 * DAY]), baseline
    )
    assert np.allclose(
        _predict_orders(spark, [*steady_timestamps, NOON - 20_000 * DAY]), baseline
    )
    assert np.allclose(
        _predict_orders(spark, steady_timestamps + [NOON - 5 * HOUR] * 3000),
        baseline,
        rtol=0.15,
    )


def test_cancellation_risk_meets_minimum_auc(spark, data_dirs):
    scored = as_pandas(learning.cancellation_risk(spark, data_dirs["sf0.1"]))
    num_positive = scored["was_cancelled"].sum()
    num_negative = (~scored["was_cancelled"]).sum()
    rank_sum = scored["risk"].rank()[scored["was_cancelled"]].sum()
    assert scored["risk"].between(0, 1).all()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.67


def test_cancellation_risk_has_no_label_leakage(odd):
    orders = odd.table("shop_orders")
    cutoff = learning.RISK_CUTOFF
    is_before_cutoff = F.col("created_at") < cutoff
    relabelled = orders.withColumn(
        "status", F.when(is_before_cutoff, F.col("status")).otherwise("cancelled")
    )
    risk_scores = [
        rows(score_cancellation_risk(df, cutoff), "order_id", "risk")
        for df in (orders, relabelled)
    ]
    assert len(risk_scores[0]) == orders.where(~is_before_cutoff).count()
    assert risk_scores[0] == risk_scores[1]


def test_alerts_flag_exactly_the_anomalous_hours(spark):
    outage_hour = 30
    spike_hour = 75
    delayed_hour = 100
    malformed_hour = 130
    message_rows = []
    for hour in range(7 * 24):
        for minute in range({outage_hour: 0, spike_hour: 200}.get(hour, 30)):
            arrival_time = NOON + hour * HOUR + minute % 60 * MINUTE
            event_time = arrival_time - (HOUR if hour == delayed_hour else SECOND)
            # The malformed payload is synthetic test data.
            value = (
                b"{cut"
                if hour == malformed_hour
                else {"ts_ms": (event_time - EPOCH) // MILLISECOND}
            )
            message_rows += make_message_rows(
                [value], first_offset=len(message_rows), msg_time=arrival_time
            )

    alerts = detect_anomalies(
        make_df(spark, MESSAGE, message_rows), make_df(spark, MESSAGE_WITH_HEADERS, [])
    )

    start = NOON.replace(tzinfo=None)
    detected = [
        ((hour - start) // HOUR, metric)
        for hour, metric in rows(alerts, "hour_start", "metric")
    ]
    assert detected == [
        (outage_hour, "volume"),
        (spike_hour, "volume"),
        (delayed_hour, "delay_seconds"),
        (malformed_hour, "error_share"),
    ]


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (learning.customer_segments, 0),
        (learning.cancellation_risk, 0),
        (learning.capture_anomaly_alerts, 0),
        (learning.order_volume_forecast, 168),
    ],
)
def test_models_handle_empty_input(spark, data_dirs, query, size):
    result_rows = rows(query(spark, data_dirs["empty"]))
    assert len(result_rows) == size
    assert all(None not in row for row in result_rows)
