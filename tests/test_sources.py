"""Tests for the Kafka and JDBC sources. No broker or database is started; all addresses are placeholders."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from changelake.operators.keyed import union_all
from changelake.plans.intake import generate_orders
from changelake.schemas import CAPTURED_ORDERS, MESSAGE_WITH_HEADERS
from changelake.sources.database import SourceDatabase
from changelake.sources.exports import ExportReader
from changelake.sources.topics import KafkaTopics, TopicDump, from_kafka_records
from changelake.sources.trial_orders import TRIAL_STATUSES, trial_orders
from tests.builders import NOON
from tests.compare import assert_same_rows, to_records, rows

BROKER = "broker.example.test:9092"


def test_batch_read_uses_earliest_to_latest_offsets():
    options = KafkaTopics(
        BROKER, ["a", "b"], client_options={"security.protocol": "SSL"}
    ).options(streaming=False)
    assert options["subscribe"] == "a,b"
    assert (options["startingOffsets"], options["endingOffsets"]) == (
        "earliest",
        "latest",
    )
    assert (options["kafka.bootstrap.servers"], options["kafka.security.protocol"]) == (
        BROKER,
        "SSL",
    )


def test_streaming_read_limits_batch_size_and_omits_ending_offsets():
    options = KafkaTopics(BROKER, ["a"], records_per_batch=500).options(streaming=True)
    assert options["maxOffsetsPerTrigger"] == "500"
    assert "endingOffsets" not in options


def test_resumed_read_sets_starting_offset_for_every_partition():
    options = (
        KafkaTopics(BROKER, ["a", "b"], partitions=2)
        .resumed({"a": {1: 70}})
        .options(streaming=False)
    )
    assert json.loads(options["startingOffsets"]) == {
        "a": {"0": -2, "1": 70},
        "b": {"0": -2, "1": -2},
    }


def test_kafka_records_are_converted_to_topic_dump_schema(spark):
    kafka_df = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 'a' AS topic, 0 AS partition, 7L AS offset, now() AS timestamp,
        1 AS timestampType, array(named_struct('key', 'errors.stage', 'value', X'03')) AS headers"""
    )
    assert (
        from_kafka_records(kafka_df).schema.simpleString()
        == MESSAGE_WITH_HEADERS.simpleString()
    )


def test_read_stream_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        TopicDump([str(tmp_path / "absent")]).read_stream(spark)


@pytest.mark.parametrize("data", ["sf0.001", "empty"])
def test_jdbc_read_returns_all_rows_in_balanced_partitions(
    spark, data_dirs, monkeypatch, data
):
    orders_df = ExportReader(spark, data_dirs[data]).table("shop_orders")
    partition_sizes = []

    def fake_jdbc(_, url, table, predicates=None, properties=None):
        query = f"WITH orders AS (SELECT * FROM {{orders}}) SELECT * FROM {table}"
        partition_dfs = [
            spark.sql(query, orders=orders_df).where(predicate)
            for predicate in predicates or ["true"]
        ]
        partition_sizes[:] = [df.count() for df in partition_dfs]
        return union_all(partition_dfs)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    database = SourceDatabase("jdbc:postgresql://db.example.test/shop", connections=4)
    assert_same_rows(database.read(spark, CAPTURED_ORDERS), orders_df)
    assert len(partition_sizes) == (1 if data == "empty" else 4)
    assert max(partition_sizes) - min(partition_sizes) <= 1


def test_trial_orders_continue_id_sequence_and_have_valid_values(spark, data_dirs):
    reader = ExportReader(spark, data_dirs["sf0.001"])
    generated_orders = to_records(generate_orders(spark, reader.folder))
    customers = rows(reader.table("shop_customers"), "customer_id")
    (last_id,) = max(rows(reader.table("shop_orders"), "order_id"))
    expected = [
        (last_id + offset, customer_id)
        for offset, (customer_id,) in enumerate(customers, start=1)
    ]
    assert (
        sorted((order["order_id"], order["customer_id"]) for order in generated_orders)
        == expected
    )
    assert {order["status"] for order in generated_orders} == set(TRIAL_STATUSES)
    assert all(
        Decimal(10) <= order["total_amount"] <= Decimal(1000)
        for order in generated_orders
    )


def test_trial_orders_depend_on_seed_but_not_partitioning(spark):
    customers_df = spark.range(100).toDF("customer_id")
    assert_same_rows(
        trial_orders(customers_df.repartition(3), NOON),
        trial_orders(customers_df, NOON),
    )
    assert rows(trial_orders(customers_df, NOON, seed=1)) != rows(
        trial_orders(customers_df, NOON)
    )
