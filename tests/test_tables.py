"""Tests for Parquet table writes, deletes and upserts, including recovery from interrupted writes."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from changelake.functions.times import DAY, utc
from changelake.operators.reports import create_literal_df
from changelake.storage import edits, folders
from changelake.storage.latest import LatestStateTable
from changelake.storage.layouts import BY_ORDER_BLOCK, BY_ORDER_DAY, IDS_PER_BLOCK
from changelake.storage.parquet import ParquetTable
from changelake.storage.table import MissingTableError
from tests.builders import NOON, simulate_restart, crash_in, data_files, local
from tests.compare import rows

TODAY = "order_day=2025-11-03"
TOMORROW = "order_day=2025-11-04"


def orders(spark, *order_rows):
    return create_literal_df(spark, order_rows, "order_id bigint, order_date timestamp")


def ids(table):
    return [order_id for (order_id,) in rows(table.read(), "order_id")]


def list_partition_files(table, partition):
    return data_files(f"{table.location()}/{partition}")


@pytest.fixture
def table(spark, warehouse):
    orders_table = warehouse.table("orders", BY_ORDER_DAY)
    orders_table.append(orders(spark, (1, NOON), (2, NOON), (3, NOON + DAY), (4, None)))
    return orders_table


def test_first_write_creates_snappy_files_partitioned_by_utc_day(spark, warehouse):
    orders_table = warehouse.table("orders", BY_ORDER_DAY)
    assert orders_table.is_empty()
    assert (
        orders_table.append(
            orders(spark, (1, utc(2025, 11, 3)), (2, utc(1, 1, 2)), (3, None))
        )
        == 3
    )
    assert orders_table.partitions() == {"2025-11-03", "0001-01-02", None}
    assert [
        name.endswith(".snappy.parquet") for name in data_files(orders_table.location())
    ] == [True] * 3


def test_open_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.open("nowhere")


def test_append_adds_columns_by_name_without_rewriting_files(spark, table):
    files_before = data_files(table.location())
    table.append(
        create_literal_df(
            spark,
            [("SAVE5", NOON, 5)],
            "coupon string, order_date timestamp, order_id bigint",
        )
    )
    assert rows(table.read(), "order_id", "coupon")[-2:] == [(4, None), (5, "SAVE5")]
    assert files_before < data_files(table.location())


def test_dynamic_overwrite_replaces_only_partitions_with_new_rows(spark, table):
    untouched_files = list_partition_files(table, TOMORROW)
    table.overwrite_partitions(orders(spark, (5, NOON), (6, None)))
    table.overwrite_partitions(orders(spark))
    assert ids(table) == [3, 5, 6]
    assert list_partition_files(table, TOMORROW) == untouched_files


def test_overwrite_replaces_specified_partitions_even_without_new_rows(spark, table):
    table.overwrite(orders(spark, (5, NOON), (6, NOON + DAY)), {"2025-11-03", None})
    assert ids(table) == [3, 5]


def test_table_is_recovered_from_files_after_restart(spark, warehouse, table):
    table.append(orders(spark, (5, NOON)).withColumn("coupon", F.lit("SAVE5")))
    reopened_table = simulate_restart(warehouse).open("orders")
    assert reopened_table.layout is BY_ORDER_DAY
    assert rows(reopened_table.read()) == rows(table.read())

    edits.delete_where(reopened_table, "order_id >= 3")
    assert ids(reopened_table) == [1, 2]
    assert rows(spark.read.parquet(reopened_table.location()), "order_id") == [
        (1,),
        (2,),
    ]


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="staged crash"):
        table.rewrite(
            table.read().where(
                F.when(F.col("order_id") == 3, F.raise_error("staged crash")).isNull()
            )
        )
    assert ids(table) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "restarted", [False, True], ids=["same_session", "new_session"]
)
def test_rewrite_interrupted_during_file_swap_is_completed_on_next_write(
    warehouse, table, restarted
):
    with crash_in(ParquetTable, "_insert"):
        edits.delete_where(table, "order_id = 1")
    shutil.rmtree(local(table.location()) / TODAY)

    recovered_table = simulate_restart(warehouse).open("orders") if restarted else table
    with recovered_table.writing():
        assert ids(recovered_table) == [2, 3, 4]


def test_append_does_not_commit_task_output_from_killed_write(spark, table):
    location = local(table.location())
    shutil.copytree(
        location / TODAY,
        location / "_temporary/0/task_202511031200_0001_m_000000" / TOMORROW,
    )
    table.append(orders(spark, (5, NOON)))
    assert ids(table) == [1, 2, 3, 4, 5]


def test_insert_if_absent_detects_rows_in_unregistered_partitions(
    spark, warehouse, table
):
    unregistered_df = orders(spark, (5, NOON + 2 * DAY))
    unregistered_df.write.parquet(f"{table.location()}/order_day=2025-11-05")
    assert (
        edits.insert_if_absent(warehouse.open("orders"), unregistered_df, ["order_id"])
        == 0
    )
    assert ids(table) == [1, 2, 3, 4, 5]


def test_delete_preserves_null_predicate_rows_and_unaffected_partitions(table):
    untouched_files = list_partition_files(table, TOMORROW)
    assert edits.delete_where(
        table, (F.col("order_date") <= NOON) & (F.col("order_id") > 1)
    ) == edits.DeleteResult(1, 3)
    assert ids(table) == [1, 3, 4]
    assert list_partition_files(table, TOMORROW) == untouched_files


@pytest.mark.parametrize("layout", [BY_ORDER_DAY, None], ids=["partitioned", "flat"])
def test_table_is_readable_after_deleting_all_rows(spark, warehouse, layout):
    orders_table = warehouse.table("orders", layout)
    orders_table.append(orders(spark, (1, NOON), (2, None)))
    assert edits.delete_where(orders_table, "order_id = 1") == edits.DeleteResult(1, 1)
    assert edits.delete_where(orders_table, "true") == edits.DeleteResult(1, 0)
    assert ids(orders_table) == []
    assert ids(simulate_restart(warehouse).open("orders")) == []


def test_upsert_updates_inserts_and_deletes_rows(spark, warehouse):
    orders_table = warehouse.table("orders", BY_ORDER_BLOCK)
    orders_table.append(orders(spark, (1, None), (2, None), (IDS_PER_BLOCK, None)))
    untouched_files = list_partition_files(orders_table, "order_block=1")
    updates_df = orders(spark, (1, NOON), (3, NOON))
    edits.upsert(
        orders_table,
        updates_df,
        ["order_id"],
        replacing=updates_df.union(orders(spark, (2, None))),
    )
    assert [
        (order_id, order_date is None)
        for order_id, order_date in rows(orders_table.rows())
    ] == [(1, False), (3, False), (IDS_PER_BLOCK, True)]
    assert list_partition_files(orders_table, "order_block=1") == untouched_files


def test_single_row_upsert_rewrites_one_partition_regardless_of_id_range(
    spark, warehouse
):
    orders_table = warehouse.table("orders", BY_ORDER_BLOCK)
    orders_table.append(
        orders(spark, *[(1 + i * 2**30, None) for i in range(-1, 5)], (2**63 - 1, None))
    )
    files_before = data_files(orders_table.location())
    edits.upsert(orders_table, orders(spark, (1, NOON)), ["order_id"])
    (new_file,) = data_files(orders_table.location()) - files_before
    assert spark.read.parquet(f"{orders_table.location()}/{new_file}").count() == 1


def test_latest_state_table_stores_one_row_per_key_at_scale(spark, warehouse):
    latest_state = LatestStateTable(
        warehouse.table("latest", BY_ORDER_BLOCK), "order_id", ["turn"]
    )
    latest_state.merge(
        spark.range(250_000).select(
            F.col("id").alias("order_id"), F.lit(5).alias("turn")
        )
    )
    merged_df = latest_state.merge(
        create_literal_df(
            spark, [(0, 6), (1, 4), (IDS_PER_BLOCK, 6)], "order_id bigint, turn int"
        )
    )
    assert rows(merged_df) == [(0, 6), (1, 5), (IDS_PER_BLOCK, 6)]
    assert rows(spark.table(latest_state.table.name).groupBy("turn").count()) == [
        (5, 249_999),
        (6, 2),
    ]


def test_hidden_partitioning_exposes_only_declared_columns(spark, warehouse):
    warehouse.table("orders", BY_ORDER_DAY.hidden()).prepare(orders(spark).schema)
    orders_table = warehouse.change_log("orders")
    orders_table.append(orders(spark, (1, NOON), (2, NOON), (3, NOON + DAY), (4, None)))
    orders_table.overwrite_partitions(
        orders(spark, (5, NOON + DAY)).withColumn("coupon", F.lit("SAVE5"))
    )

    restarted_warehouse = simulate_restart(warehouse)
    assert edits.delete_where(
        restarted_warehouse.open("orders"), "order_id = 2"
    ) == edits.DeleteResult(1, 3)
    assert ids(restarted_warehouse.open("orders")) == [1, 4, 5]
    for instance in (warehouse, restarted_warehouse):
        declared_columns = ["order_id", "order_date", "coupon"]
        assert (
            instance.open("orders").read().columns
            == spark.table(f"{instance.database}.orders").columns
            == declared_columns
        )


def test_read_between_prunes_partitions_outside_time_range(spark, warehouse):
    orders_table = warehouse.table("orders", BY_ORDER_DAY.hidden())
    orders_table.append(
        orders(spark, (1, utc(2025, 11, 3)), (2, NOON), (3, utc(2025, 11, 4)))
    )
    for name in list_partition_files(orders_table, TOMORROW):
        # Corrupt the file so the read fails unless its partition is pruned.
        (local(orders_table.location()) / TOMORROW / name).write_bytes(b"not Parquet")
    result_df = orders_table.read_between(NOON, utc(2025, 11, 4))
    assert (result_df.columns, rows(result_df, "order_id")) == (
        ["order_id", "order_date"],
        [(2,)],
    )


def test_only_directories_created_by_current_run_can_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        folders.remove_owned_dir(spark, str(tmp_path))
    folders.remove_owned_dir(spark, folders.create_owned_dir(spark, str(tmp_path)))
    assert list(tmp_path.iterdir()) == []
