"""Detect hourly anomalies in each topic's message volume, delay and error rate.

Baselines use medians and dispersion uses the median absolute deviation (MAD), so both are
robust to the outages and spikes being detected. Messages are first aggregated to one row per
topic and hour, so later steps scale with the time range rather than the message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changelake.functions.times import (
    HOUR,
    parse_instant,
    period_number,
    seconds_between,
)
from changelake.functions.values import get_header_value
from changelake.operators.json_objects import parse_object
from changelake.operators.reports import explode_entries
from changelake.schemas import MESSAGE_ID, STRING, build_struct
from changelake.session import materialize

ALERT_THRESHOLD = 4.0
# JSON fields that hold the change timestamp, most precise first.
_CHANGE_TIME_FIELDS = ("ts_ms", "updated_at", "created_at")
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_OF_NORMAL = 0.6745


def compute_hourly_health(messages: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Compute message counts, error counts and median delay per topic and hour, including hours with no traffic.

    Errors are malformed values and dead letters that originated from the topic. Each topic's time range runs
    from its first message to the latest message across all topics.
    """
    hour = period_number("msg_time", HOUR).alias("hour")
    changed_at = parse_instant(
        F.coalesce(*[F.col("doc")[name] for name in _CHANGE_TIME_FIELDS])
    )
    is_malformed = F.col("msg_value").isNotNull() & F.col("doc").isNull()
    traffic = materialize(
        parse_object(
            messages,
            F.col("msg_value"),
            build_struct(**dict.fromkeys(_CHANGE_TIME_FIELDS, STRING)),
        )
        .select(
            *MESSAGE_ID,
            hour,
            seconds_between(changed_at, "msg_time").alias("delay"),
            is_malformed.alias("bad"),
        )
        .distinct()
        .groupBy("topic", "hour")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("bad").alias("malformed"),
            F.percentile_approx("delay", 0.5, 1000).alias("delay_seconds"),
        )
    )
    dead_letter_counts = (
        dead_letters.select(
            *MESSAGE_ID,
            hour,
            get_header_value(F.col("headers"), "errors.topic").alias("source_topic"),
        )
        .distinct()
        .groupBy(F.col("source_topic").alias("topic"), "hour")
        .agg(F.count("*").alias("failed"))
    )
    last_hour = F.lit(traffic.agg(F.max("hour")).first()[0]).cast("bigint")
    time_spine = traffic.groupBy("topic").agg(
        F.explode(F.sequence(F.min("hour"), last_hour)).alias("hour")
    )
    return (
        time_spine.join(traffic, ["topic", "hour"], "left")
        .join(dead_letter_counts, ["topic", "hour"], "left")
        .fillna(0, ["messages", "malformed", "failed"])
    )


def detect_anomalies(
    messages: DataFrame, dead_letters: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per topic, hour and metric whose robust z-score reaches ``threshold``.

    Volume is compared with the same hour on other days and alerts on both spikes and drops. Delay and
    error rate alert only on increases.
    """
    topic_window = Window.partitionBy("topic")
    hour_of_day_window = Window.partitionBy("topic", F.pmod("hour", F.lit(24)))
    volume = F.col("messages")
    delay = F.col("delay_seconds")
    errors = F.col("malformed") + F.col("failed")
    attempts = volume + F.col("failed")
    baselines = compute_hourly_health(messages, dead_letters).withColumns(
        {
            "usual_volume": _median(volume, hour_of_day_window),
            "usual_delay": _median(delay, topic_window),
            "usual_share": F.try_divide(
                F.sum(errors).over(topic_window), F.sum(attempts).over(topic_window)
            ),
        }
    )
    baseline_volume = F.col("usual_volume")
    baseline_delay = F.col("usual_delay")
    baseline_rate = F.col("usual_share")
    delay_residual = F.when(
        delay.isNotNull(), _log_seconds(delay) - _log_seconds(baseline_delay)
    )
    metrics = [
        (
            "volume",
            volume,
            baseline_volume,
            _anscombe_residual(volume, baseline_volume),
        ),
        ("delay_seconds", delay, baseline_delay, delay_residual),
        (
            "error_share",
            F.try_divide(errors, attempts),
            baseline_rate,
            _anscombe_residual(errors, baseline_rate * attempts),
        ),
    ]
    entries = [
        {
            "metric": F.lit(name),
            "observed": observed.cast("double"),
            "expected": expected,
            "excess": residual,
        }
        for name, observed, expected, residual in metrics
    ]
    robust_stddev = (
        _median(F.abs("excess"), Window.partitionBy("topic", "metric")) / _MAD_OF_NORMAL
    )
    score = F.col("score")
    return (
        baselines.select(
            "topic",
            F.timestamp_seconds(F.col("hour") * HOUR.seconds).alias("hour_start"),
            explode_entries(entries),
        )
        .withColumn("score", F.col("excess") / F.greatest(robust_stddev, F.lit(1.0)))
        .where(
            (score >= threshold)
            | ((score <= -threshold) & (F.col("metric") == "volume"))
        )
        .drop("excess")
    )


def _median(value: Column, window: WindowSpec) -> Column:
    return F.percentile(value, 0.5).over(window)


def _anscombe_residual(count: Column, expected: Column) -> Column:
    """Return ``count`` minus ``expected`` after the Anscombe transform, which gives Poisson noise about unit variance."""
    return 2 * (F.sqrt(count + 3 / 8) - F.sqrt(expected + 3 / 8))


def _log_seconds(delay: Column) -> Column:
    return F.log1p(F.greatest(delay, F.lit(0.0)))
