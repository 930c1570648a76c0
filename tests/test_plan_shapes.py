"""Tests for the physical plan properties that determine query cost on large inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import functions as F

from changelake.functions.times import DAY, HOUR
from changelake.operators.envelopes import log_rows, parse_order_changes
from changelake.operators.lag import group_positions, liveness_and_lag
from changelake.schemas import order_image_schema
from changelake.storage import edits
from changelake.storage.parquet import ParquetTable
from tests.builders import NOON, data_files, make_change_log
from tests.compare import rows
from tests.test_queries import QUERIES


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_envelopes", 1),
        ("current_orders", 1),
        ("orders_as_of", 1),
        ("net_changes_between", 1),
        ("current_orders_from_flat", 1),
        ("approx_ingest_delay", 1),
        ("order_stats_rollup", 2),
        ("topic_extent", 2),
        ("capture_gaps", 2),
    ],
)
def test_queries_aggregate_before_shuffle_and_avoid_python_udfs(odd, name, shuffles):
    plan = get_query_plan(QUERIES[name](odd.spark, odd.folder))
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert len(re.findall(r"Exchange \(\d+\)\n.*Aggregate", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_filters_on_decoded_fields_do_not_reparse_json(odd):
    changes = parse_order_changes(odd.table("order_topic"))
    filtered = log_rows(changes).where("status = 'pending' AND total_amount > 0")
    assert get_query_plan(filtered).count("from_json(") == get_query_plan(
        changes
    ).count("from_json(")
    assert not re.search(r"Condition : .*from_json", get_query_plan(filtered))


def test_only_requested_fields_are_parsed(odd):
    assert "shipping_address" not in get_query_plan(
        parse_order_changes(odd.table("order_topic"), order_image_schema("status"))
    )


@pytest.mark.parametrize(
    "name", ["capture_gaps", "consumer_lag", "offset_gaps", "approx_hot_keys"]
)
def test_monitoring_queries_prune_payload_column(odd, name):
    assert "msg_value" not in get_query_plan(QUERIES[name](odd.spark, odd.folder))


def test_liveness_and_lag_scan_topic_once(odd):
    hourly_metrics = liveness_and_lag(
        odd.table("order_topic"),
        group_positions(odd.table("consumer_commits"), "lake_writer"),
    )
    for result in (hourly_metrics, QUERIES["consumer_lag"](odd.spark, odd.folder)):
        assert (
            len(re.findall(r"Location: .*/order_topic\b", get_query_plan(result))) == 1
        )


def test_as_of_filter_is_pushed_down_to_scan(odd):
    assert "LessThanOrEqual(event_time" in get_query_plan(
        QUERIES["orders_as_of"](odd.spark, odd.folder)
    )


def test_topic_probe_uses_partial_window_group_limit(odd):
    assert (
        "Partial"
        in re.search(
            r"row_number\(\), 3, \w+",
            get_query_plan(QUERIES["topic_probe"](odd.spark, odd.folder)),
        )[0]
    )


def test_reading_selected_partitions_uses_partition_pruning(spark, warehouse):
    log = warehouse.change_log()
    log.append(make_change_log(spark, {"order_id": 1}))
    assert re.search(
        r"PartitionFilters: \[.*2025-11-03",
        get_query_plan(log.rows({"2025-11-03", None})),
    )


def test_duplicate_lookup_skips_rows_older_than_batch(spark, warehouse):
    log = warehouse.change_log()
    log.append(
        make_change_log(
            spark,
            *[
                {"order_date": timestamp}
                for timestamp in (NOON - HOUR, NOON, NOON + DAY, None)
            ],
        )
    )
    candidates = log.rows_near(
        make_change_log(spark, {"order_date": NOON}, {"order_date": None})
    )
    assert rows(candidates, "log_id") == [(1,), (3,)]
    assert "GreaterThanOrEqual(order_date" in get_query_plan(candidates)


def test_rewrite_shuffles_only_rows_not_clustered_by_partition(spark, warehouse):
    log = warehouse.change_log()
    log.append(
        make_change_log(
            spark,
            *[{"order_id": n, "order_date": NOON + n % 2 * DAY} for n in range(100)],
        )
    )
    with mock.patch.object(ParquetTable, "_clustered", side_effect=AssertionError):
        edits.delete_where(log, F.col("order_id") < 10)
    log.rewrite(log.read().repartition(8))
    assert len(data_files(log.location())) == 2
    assert log.read().count() == 90
