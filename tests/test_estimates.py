"""Tests that approximate queries match exact results within their error bounds."""

from __future__ import annotations

import math

import pytest

from changelake.plans import (
    monitoring,
    monitoring_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, to_records, rows, run_sql

pytestmark = pytest.mark.parametrize("data", ["sf0.1", "odd"])


def assert_estimates_close(actual, expected, approx_cols):
    assert_same_rows(
        actual.drop_columns(approx_cols), expected.drop_columns(approx_cols)
    )
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row[-len(approx_cols) :] == pytest.approx(
            expected_row[-len(approx_cols) :], rel=0.05, abs=2
        )


def test_rolling_distinct_customer_counts_are_within_tolerance(spark, data_dirs, data):
    actual = statistics.approx_unique_customers(spark, data_dirs[data]).toArrow()
    expected = run_sql(statistics_sql.EXACT_UNIQUE_CUSTOMERS, data_dirs[data])
    assert_estimates_close(
        actual, expected, ["customers_1d", "customers_7d", "customers_30d"]
    )


def test_streaming_distinct_customer_counts_are_within_tolerance(
    spark, data_dirs, data
):
    actual = streams.stream_daily_stats(spark, data_dirs[data]).toArrow()
    assert_estimates_close(
        actual,
        run_sql(streams_sql.EXACT_STREAMED_STATS, data_dirs[data]),
        ["unique_customers"],
    )


def test_delay_quantile_rank_error_is_within_half_percent(spark, data_dirs, data):
    delays_by_day = dict(
        rows(run_sql(monitoring_sql.SORTED_INGEST_DELAYS, data_dirs[data]))
    )
    actual = to_records(monitoring.approx_ingest_delay(spark, data_dirs[data]))
    assert sorted(record["processed_day"] for record in actual) == sorted(delays_by_day)
    for record in actual:
        delays = delays_by_day[record["processed_day"]]
        row_count = len(delays)
        assert (record["row_count"], record["max_seconds"]) == (row_count, delays[-1])
        for column, quantile in {
            "p50_seconds": 0.5,
            "p95_seconds": 0.95,
            "p99_seconds": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row_count) + 1, row_count)
            assert delays[min_rank - 1] <= record[column] <= delays[max_rank - 1]


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dirs, data):
    hot_keys = {
        (topic, key): counts
        for topic, key, *counts in rows(
            monitoring.approx_hot_keys(spark, data_dirs[data])
        )
    }
    assert hot_keys
    for topic, key, key_rows, topic_rows in rows(
        run_sql(monitoring_sql.EXACT_KEY_COUNTS, data_dirs[data])
    ):
        if counts := hot_keys.pop((topic, key), None):
            assert key_rows >= 0.005 * topic_rows
            assert counts == [
                pytest.approx(key_rows, abs=0.005 * topic_rows),
                topic_rows,
            ]
        else:
            assert key_rows < 0.01 * topic_rows
    assert not hot_keys
