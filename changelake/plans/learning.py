"""Queries that fit a model and return its predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changelake.functions.times import DAY, utc
from changelake.models.anomalies import detect_anomalies
from changelake.models.cancellation import score_cancellation_risk
from changelake.models.forecast import forecast_hourly_orders
from changelake.models.segments import segment_customers
from changelake.plans.calendar import EXPORTED_AT
from changelake.sources.exports import DATA_DUMPS, ExportReader

FORECAST_START = EXPORTED_AT - 7 * DAY
RISK_CUTOFF = utc(2025, 10, 10)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        ExportReader(spark, data_dir).table("shop_orders"), EXPORTED_AT
    )


def order_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return one week of forecast and actual hourly order counts."""
    return forecast_hourly_orders(
        ExportReader(spark, data_dir).table("shop_orders"), start
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each recent order."""
    return score_cancellation_risk(
        ExportReader(spark, data_dir).table("shop_orders"), cutoff
    )


def capture_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a topic had anomalous volume, latency or errors."""
    reader = ExportReader(spark, data_dir)
    return detect_anomalies(reader.messages(*DATA_DUMPS), reader.table("dead_letters"))
