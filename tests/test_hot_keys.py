"""Tests that skew-aware joins and ordered scans match native Spark results while spreading hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changelake.operators import timeline
from changelake.operators.intake import assign_ids
from changelake.operators.keyed import find_new_rows, skew_aware_join, fits_broadcast
from changelake.operators.reports import create_literal_df
from changelake.operators.timeline import (
    Timeline,
    following,
    previous,
    running_max,
    running_sum,
)
from changelake.session import BROADCAST_LIMIT_SETTING, HOT_KEY_ROWS_SETTING
from tests.compare import assert_same_rows, rows, run_sql
from tests.test_queries import QUERIES, SQL_STATEMENTS

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 key 1, 1/6 null keys) with tied timestamps and some null timestamps and values."""
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 <> 1 THEN id % 1000 END AS key",
        "timestamp_seconds(nullif(pmod(xxhash64(id), 5000), 7)) AS time",
        "nullif(pmod(xxhash64(id, 1), 9), 0) AS value",
    )


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def fullest_task_share(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def get_max_partition_fraction(df):
        partition_sizes = (
            df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
            .value_counts()
        )
        return partition_sizes.max() / partition_sizes.sum()

    return get_max_partition_fraction


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(700).selectExpr(
        "CAST(nullif(id % 600, 5) AS int) AS key", "id AS label"
    )
    left_df = skewed.select("key", "id")
    assert_same_rows(
        skew_aware_join(left_df, lookup_df, ["key"], how),
        left_df.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_spreads_hot_keys_across_partitions(
    spark, skewed, fullest_task_share
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS label")
    assert fullest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert fullest_task_share(skew_aware_join(skewed, lookup_df, ["key"], "left")) < 0.3


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_evaluates_expensive_input_once(spark, skewed):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    left_df = skewed.select("key", "id")
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS label")
    joined_df = skew_aware_join(
        left_df.mapInArrow(count_rows, left_df.schema),
        lookup_df,
        ["key"],
        "left",
        costly_rows=True,
    )
    assert_same_rows(joined_df, left_df.join(lookup_df, "key", "left"))
    assert row_counter.value == ROW_COUNT


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "check_foreign_keys",
        "consumer_lag",
        "erase_deleted_customers",
        "item_prices_as_of",
        "offset_gaps",
        "order_details_wide",
        "status_transitions",
        "validated_order_load",
    ],
)
def test_queries_match_reference_sql_with_broadcast_disabled(odd, name):
    assert_same_rows(
        QUERIES[name](odd.spark, odd.folder), run_sql(SQL_STATEMENTS[name], odd.folder)
    )


def test_broadcast_check_accounts_for_value_byte_size(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "1000")
    assert fits_broadcast(spark.range(5).select(F.lit("short").alias("text")))
    assert not fits_broadcast(spark.range(5).select(F.lit("long" * 100).alias("text")))
    assert not fits_broadcast(
        spark.range(5).select(F.struct(F.lit("long" * 100)).alias("nested"))
    )


def test_find_new_rows_uses_null_safe_key_equality(spark):
    incoming_df = create_literal_df(
        spark, [(1, None), (2, None), (1, "a")], "id int, kind string"
    )
    existing_df = create_literal_df(
        spark, [(1, None), (1, None)], "id int, kind string"
    )
    assert rows(find_new_rows(incoming_df, existing_df, ["id", "kind"])) == [
        (1, "a"),
        (2, None),
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per_key", "overall"])
def test_sliced_scans_match_native_window_functions(skewed, keys, fullest_task_share):
    value_col = F.col("value")
    window = Window.partitionBy(*keys).orderBy("time", "id")
    scans = {
        "earlier": previous,
        "later": following,
        "total": running_sum,
        "most": running_max,
    }
    window_fns = {"earlier": F.lag, "later": F.lead, "total": F.sum, "most": F.max}

    actual_df = (
        Timeline.of(skewed, keys, ["time", "id"])
        .scan(**{name: scan(value_col) for name, scan in scans.items()})
        .rows
    )

    assert_same_rows(
        actual_df,
        skewed.withColumns(
            {name: fn(value_col).over(window) for name, fn in window_fns.items()}
        ),
    )
    assert fullest_task_share(actual_df) < 0.3


def test_row_numbers_are_consecutive_across_hundreds_of_slices(spark, configure):
    configure("spark.sql.shuffle.partitions", "200")
    global_timeline = Timeline.of(spark.range(1, ROW_COUNT + 1, 1, 4), [], ["id"])
    assert global_timeline.sliced.select("_slice").distinct().count() > 500
    assert (
        global_timeline.scan(number=running_sum(F.lit(1)))
        .rows.where("number = id")
        .count()
        == ROW_COUNT
    )


def test_keys_below_hot_key_threshold_are_not_split(skewed, configure):
    configure(HOT_KEY_ROWS_SETTING, str(ROW_COUNT))
    keyed_timeline = Timeline.of(skewed, ["key"], ["id"])
    value_col = F.col("value")
    assert not keyed_timeline.has_cuts
    expected_df = skewed.withColumn(
        "earlier", F.lag(value_col).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(keyed_timeline.scan(earlier=previous(value_col)).rows, expected_df)


def test_scan_skips_empty_slices_after_filter(skewed):
    is_sampled = F.col("id") % 9_999 == 0
    id_col = F.col("id")
    actual_df = (
        Timeline.of(skewed, ["key"], ["id"])
        .where(is_sampled)
        .scan(earlier=previous(id_col))
        .rows
    )
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        actual_df,
        skewed.where(is_sampled).withColumn("earlier", F.lag(id_col).over(window)),
    )


def test_exact_median_matches_native_median(skewed):
    expected_df = skewed.groupBy("key").agg(F.median("id").alias("median"))
    assert_same_rows(timeline.exact_median(skewed, ["key"], "id"), expected_df)


def test_as_of_join_includes_equal_timestamps_and_skips_nulls(spark):
    events_df = create_literal_df(
        spark,
        [(1, 10, 5), (1, 20, 7), (1, None, 9), (None, 0, 9)],
        "key int, time int, value int",
    )
    probes_df = create_literal_df(
        spark,
        [(None, 30), (1, None), (1, 9), (1, 10), (1, 25), (2, 25)],
        "key int, time int",
    )
    actual = rows(
        timeline.as_of_join_max(probes_df, events_df, ["key"], "time", "value")
    )
    assert [value for _, _, value in actual] == [None, None, None, 5, 7, None]


def test_assigned_ids_are_consecutive_across_partitions_with_skewed_sort_key(
    spark, skewed, fullest_task_share
):
    requests_df = skewed.select("key", "id")
    actual_df = assign_ids(
        requests_df.union(requests_df),
        spark.range(8).toDF("order_id"),
        "order_id",
        ["key", "id"],
    )
    assert rows(actual_df) == [
        (*request, order_id)
        for order_id, request in enumerate(rows(requests_df), start=8)
    ]
    assert fullest_task_share(actual_df) < 0.3
