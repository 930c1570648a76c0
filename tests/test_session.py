"""Tests for checkpoint storage and concurrent step execution."""

from __future__ import annotations

from threading import Barrier
from unittest import mock

import pytest

from changelake.session import materialize, get_shared_dir, run_concurrently
from changelake.storage.warehouse import Warehouse
from tests.builders import local


def make_cluster_session(conf):
    spark = mock.Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert Warehouse.scratch(spark).location == "hdfs:///shared/changelake"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_materialize_writes_checkpoint_to_disk(spark):
    get_shared_dir(spark)
    checkpoint_dir = local(spark.sparkContext.getCheckpointDir())
    entries_before = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(10))
    assert set(checkpoint_dir.iterdir()) - entries_before
    assert materialized_df.count() == 10


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def count_rows(size):
        barrier.wait()
        return spark.range(size).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == [
        3,
        5,
    ]


def test_step_failure_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
