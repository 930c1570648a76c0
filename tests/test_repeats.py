"""Tests that deduplication adds no extra shuffle, task skew or file fragmentation within day partitions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changelake.functions.times import DAY
from changelake.operators.keyed import deduplicate_hot_keys
from changelake.operators.quality import lost_updates
from changelake.schemas import MESSAGE
from changelake.session import HOT_KEY_ROWS_SETTING
from changelake.storage.distinct import DistinctWrite, total_bytes
from changelake.storage.layouts import BY_EVENT_DAY, BY_ORDER_BLOCK
from changelake.streaming import change_log, router
from tests.builders import (
    NOON,
    NOON_MILLIS,
    change,
    data_files,
    make_df,
    make_message_rows,
)
from tests.compare import assert_same_rows, rows

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs a job and counts its shuffle write records."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def get_shuffle_records_by_stage():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        recent_stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, jvm.java.util.ArrayList())
            .take(200)
        )
        stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(recent_stages)
        return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}

    def count_shuffled_rows(job):
        last_stage_id = max(get_shuffle_records_by_stage(), default=-1)
        job()
        return sum(
            count
            for stage_id, count in get_shuffle_records_by_stage().items()
            if stage_id > last_stage_id
        )

    return count_shuffled_rows


@pytest.fixture
def repeated(spark):
    """Return 4,000 distinct rows, each twice. Half share one event time; the rest fall on nine days or have none."""
    unique_df = spark.range(0, 4000, 1, 2).selectExpr(
        "nullif(id, 7) AS order_id",
        "timestamp_seconds(IF(id % 2 = 0, 0, 86400 * nullif(id % 20, 19))) AS event_time",
        "nullif(repeat('x', CAST(id % 3 AS int)), 'xx') AS status",
    )
    return unique_df.union(unique_df)


def measure_partitions(table, batch_df):
    return DistinctWrite(
        dict(table.per_partition(batch_df, total_bytes(batch_df)).collect())
    )


@pytest.mark.parametrize(
    "layout",
    [BY_EVENT_DAY, BY_EVENT_DAY.hidden(), BY_ORDER_BLOCK, None],
    ids=["days", "hidden_days", "blocks", "flat"],
)
def test_distinct_append_removes_duplicates(warehouse, repeated, configure, layout):
    configure(ADVISORY_PARTITION_SIZE_KEY, "16k")
    table = warehouse.table("events", layout)
    assert (
        table.append(repeated.limit(0), measure_partitions(table, repeated.limit(0)))
        == 0
    )
    assert table.append(repeated, measure_partitions(table, repeated)) == 4000
    assert_same_rows(table.rows(), repeated.distinct())


def test_incorrect_partition_size_estimates_do_not_lose_rows(
    warehouse, repeated, configure
):
    configure(ADVISORY_PARTITION_SIZE_KEY, "16k")
    table = warehouse.table("events", BY_EVENT_DAY)
    table.append(
        repeated,
        DistinctWrite({"1970-01-01": 0, "1970-01-02": 50_000, "2025-11-03": 9}),
    )
    assert_same_rows(table.rows(), repeated.distinct())


def test_only_skewed_day_partition_is_split_across_tasks(
    warehouse, repeated, configure
):
    configure(ADVISORY_PARTITION_SIZE_KEY, "16k")
    table = warehouse.table("events", BY_EVENT_DAY)
    clustered = measure_partitions(table, repeated).clustered(
        table.placed(repeated), BY_EVENT_DAY
    )
    by_task = clustered.groupBy(F.spark_partition_id().alias("task"))
    _, bytes_per_task, days_per_task = zip(
        *by_task.agg(
            total_bytes(repeated), F.count_distinct(F.struct("event_day"))
        ).collect()
    )
    assert 2 * max(bytes_per_task) == pytest.approx(16 * 1024, rel=0.15)
    assert sum(days_per_task) < len(bytes_per_task) + 11


def test_hot_keys_are_deduplicated_before_shuffle(spark, shuffled_rows):
    skewed_df = spark.range(0, 5000, 1, 4).selectExpr(
        "CASE WHEN id % 5 = 0 THEN 0 WHEN id % 5 > 1 THEN id END AS id"
    )
    deduplicated_df = deduplicate_hot_keys(skewed_df, ["id"])
    assert shuffled_rows(deduplicated_df.collect) == 2 * 4
    assert_same_rows(deduplicated_df, skewed_df.distinct())


def test_routing_shuffles_each_message_once_and_writes_one_file_per_day(
    inbox, warehouse, shuffled_rows, configure
):
    configure(HOT_KEY_ROWS_SETTING, "10000")
    today_rows = make_message_rows({"order_id": n} for n in range(500))
    tomorrow_rows = make_message_rows(
        [{"order_id": n} for n in range(500)], first_offset=500, msg_time=NOON + DAY
    )
    inbox.deliver(today_rows + tomorrow_rows + today_rows[:20])
    assert (
        1000
        <= shuffled_rows(
            lambda: router.route_topics(inbox.source, warehouse).awaitTermination()
        )
        < 1100
    )
    assert router.read_routed_messages(warehouse).count() == 1000
    assert len(data_files(warehouse.open("orders").location())) == 2


def test_routing_drops_only_exact_duplicates(inbox, warehouse):
    same_offset_rows = make_message_rows([{"order_id": 1}]) + make_message_rows(
        [{"order_id": 2}]
    )
    # The last value is a synthetic malformed payload.
    later_rows = make_message_rows(
        [{"order_id": 1}, {"order_id": 1}, None, b"", b"\xff{"]
    )
    later_rows += make_message_rows([None], first_offset=5, msg_key=b'{"order_id": 3}')
    later_rows += make_message_rows(
        [{"order_id": 4}], msg_partition=None, msg_offset=None, msg_time=None
    )
    for batch in (same_offset_rows, [], later_rows):
        router.route_topics(
            inbox.deliver(batch * 2).source, warehouse
        ).awaitTermination()
    assert rows(
        router.read_routed_messages(warehouse),
        "msg_offset",
        "target_table",
        "row_id",
        "is_delete",
    ) == [
        (None, "orders", 4, False),
        (0, "orders", 1, False),
        (0, "orders", 2, False),
        (1, "orders", 1, False),
        (2, "unrouted", None, True),
        (3, "unrouted", None, False),
        (4, "unrouted", None, False),
        (5, "orders", 3, True),
    ]


def update(order_id, ts_ms, old_status, new_status):
    return change(order_id, at=ts_ms, status=new_status) | {
        "before": {"order_id": order_id, "status": old_status}
    }


def test_lost_updates_shuffles_each_change_once(spark, shuffled_rows, configure):
    configure(HOT_KEY_ROWS_SETTING, "10000")
    messages_df = make_df(
        spark,
        MESSAGE,
        make_message_rows(update(n % 250, n, "a", "b") for n in range(1000)),
    )
    result_rows = []
    assert (
        1000
        <= shuffled_rows(
            lambda: result_rows.extend(lost_updates(messages_df).collect())
        )
        < 1100
    )
    assert len(result_rows) == 750


@pytest.mark.parametrize("hot_rows", ["16", "10000"], ids=["hot", "ordinary"])
def test_lost_updates_ignores_redelivered_payloads(spark, configure, hot_rows):
    configure(HOT_KEY_ROWS_SETTING, hot_rows)
    values = [
        update(1, 5, "a", "b"),
        update(1, 5, "b", "c"),
        update(1, 5, "a", "b"),
        update(1, 5, "a", "b") | {"note": "the same fields in other bytes"},
        change(1, "c", at=None),
        update(1, 6, "x", "d") | {"op": None},
        change(1, "d", at=7),
        update(1, 8, "y", None),
        {"before": {}, "after": {"order_id": 1, "status": "e"}, "op": "u", "ts_ms": 9},
        {"before": {"order_id": 1}, "after": {}, "op": "u", "ts_ms": 10},
        update(1, 11, "f", "g"),
        update(None, 12, "a", "b"),
        None,
        b"",
    ]
    result = lost_updates(make_df(spark, MESSAGE, make_message_rows(values) * 3))
    assert rows(result) == [
        (0, offset, 1, 0, previous_offset, "status")
        for offset, previous_offset in [(0, 4), (3, 1), (9, 8), (10, 9)]
    ]
    assert lost_updates(make_df(spark, MESSAGE, [])).isEmpty()


def test_lost_updates_distributes_hot_key_across_tasks(spark):
    values = [update(1, None, "a", str(n)) for n in range(2000)]
    result = lost_updates(
        make_df(spark, MESSAGE, make_message_rows(values * 2))
    ).withColumn("task", F.spark_partition_id())
    result = result.toArrow()
    assert rows(result, "msg_offset", "previous_offset") == [
        (n + 1, n) for n in range(1999)
    ]
    assert result["task"].to_pandas().value_counts().max() < 2000 / 3


def test_distinct_ingest_shuffles_each_event_once_and_writes_one_file_per_day(
    inbox, warehouse, shuffled_rows, configure
):
    configure(HOT_KEY_ROWS_SETTING, "10000")
    events = warehouse.table("events", BY_EVENT_DAY)
    values = [change(n, at=n % 2 * NOON_MILLIS) for n in range(1000)]
    source = inbox.deliver(make_message_rows(values + values[:20])).source
    assert (
        1000
        <= shuffled_rows(
            lambda: change_log.ingest_distinct_events(source, events).awaitTermination()
        )
        < 1100
    )
    assert events.read().count() == 1000
    assert len(data_files(events.location())) == 2


@pytest.mark.parametrize("layout", [BY_EVENT_DAY, None], ids=["days", "flat"])
def test_distinct_ingest_deduplicates_only_byte_identical_payloads(
    inbox, warehouse, layout
):
    events = warehouse.table("events", layout)
    hot_event = change(1, status="pending")
    null_time_event = change(2, at=None, total_amount=-0.0)
    indented_payload = json.dumps(hot_event, indent=1).encode()
    for batch in (
        [hot_event] * 200 + [null_time_event],
        [None, b"", {}],
        [hot_event, indented_payload] * 100 + [null_time_event, change(3)],
    ):
        change_log.ingest_distinct_events(
            inbox.deliver(make_message_rows(batch) * 2).source, events
        ).awaitTermination()
    stored_df = events.read().select(
        "order_id", "status", F.col("total_amount").cast("string")
    )
    assert rows(stored_df) == [
        (1, "pending", None),
        (1, "pending", None),
        (2, None, "0.0"),
        (3, None, None),
    ]
