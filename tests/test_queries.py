"""Tests that compare each built-in query with its independent reference SQL."""

from __future__ import annotations

from importlib import import_module

import pytest

from changelake.plans import learning, loads, loads_sql, streams, streams_sql
from changelake.plans.catalog import MODULES, discover_queries
from tests.compare import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: getattr(import_module(f"{module.__name__}_sql"), name.upper(), None)
    for module in MODULES
    if module is not learning
    for name in discover_queries(module)
}
QUERIES = discover_queries(*MODULES)
EXACT_MATCH_QUERIES = [name for name, statement in SQL_STATEMENTS.items() if statement]
# Queries that must still return rows, or skip a write, on empty input.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "batch_orders_to_archive",
    "batch_read_from_bookmark",
    "check_primary_keys",
    "check_required_fields",
    "column_statistics",
    "delete_orders_by_predicate",
    "hourly_monitoring_run",
    "order_quality_report",
    "orders_end_to_end",
    "source_order_totals",
    "table_freshness",
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_query_matches_reference_sql(spark, data_dirs, name, data):
    assert_same_rows(
        QUERIES[name](spark, data_dirs[data]),
        run_sql(SQL_STATEMENTS[name], data_dirs[data]),
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_on_empty_input(spark, data_dirs, name):
    assert_same_rows(
        QUERIES[name](spark, data_dirs["empty"]),
        run_sql(SQL_STATEMENTS[name], data_dirs["empty"]),
    )


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (loads.batch_orders_to_table, loads_sql.TYPED_FLAT_ORDERS),
        (loads.batch_orders_to_folder, loads_sql.TYPED_FLAT_ORDERS),
        (streams.stream_orders_to_change_log, streams_sql.STREAMED_CHANGE_LOG),
    ],
    ids=["table", "folder", "change_log"],
)
def test_load_matches_reference_sql_ignoring_processed_time(
    spark, data_dirs, query, statement, data
):
    result = query(spark, data_dirs[data]).toArrow()
    assert result["processed_time"].null_count == 0
    assert_same_rows(
        result.drop_columns("processed_time"), run_sql(statement, data_dirs[data])
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_history_versions",
        "check_change_sequences",
        "consumer_lag_history",
        "assign_order_ids",
        "offset_gaps",
    ],
)
def test_query_matches_reference_sql_when_hot_keys_are_split(spark, data_dirs, name):
    assert_same_rows(
        QUERIES[name](spark, data_dirs["sf0.1"]),
        run_sql(SQL_STATEMENTS[name], data_dirs["sf0.1"]),
    )
