"""Tests for compaction, cleanup, table statistics and published versions."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changelake.functions.times import DAY, HOUR
from changelake.jobs.scheduled import nightly_run
from changelake.plans import upkeep, upkeep_sql
from changelake.schemas import ORDER_LOG, select_fields
from changelake.storage import maintenance
from changelake.storage.iceberg import IcebergTable
from changelake.storage.parquet import ParquetTable
from changelake.storage.versions import PublishedVersions
from tests.builders import (
    NOON,
    simulate_restart,
    crash_in,
    data_files,
    local,
    make_change_log,
)
from tests.compare import to_records, rows, run_sql


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a change log with two duplicate files each for one day and the null partition, and one for the next day."""
    log = warehouse.change_log()
    duplicated_rows = [{"order_id": 1}, {"order_id": 2, "order_date": None}]
    log.append(make_change_log(spark, *duplicated_rows))
    log.append(
        make_change_log(
            spark, *duplicated_rows, {"order_id": 3, "order_date": NOON + DAY}
        )
    )
    return log


def test_nightly_run_compacts_fragmented_partitions_and_is_idempotent(fragmented):
    original_rows = rows(fragmented.read())
    original_files = data_files(fragmented.location())

    report = nightly_run(fragmented)

    compacted_files = data_files(fragmented.location())
    assert rows(fragmented.read()) == original_rows
    assert len(compacted_files) == 3
    assert [name.partition("/")[0] for name in compacted_files & original_files] == [
        "order_day=2025-11-04"
    ]
    files_before = {"2025-11-03": 2, None: 2, "2025-11-04": 1}
    assert report.compaction == maintenance.CompactionResult(
        partitions=2, rows=4, files_before=files_before
    )
    file_sizes = [
        (local(fragmented.location()) / name).stat().st_size for name in compacted_files
    ]
    assert report.statistics == maintenance.TableStatistics(
        rows=5, bytes=sum(file_sizes)
    )

    assert nightly_run(fragmented).compaction.partitions == 0
    assert data_files(fragmented.location()) == compacted_files


def test_interrupted_nightly_run_can_be_retried_without_data_loss(
    warehouse, fragmented
):
    original_rows = rows(fragmented.read())
    with crash_in(ParquetTable, "_insert"):
        nightly_run(fragmented)
    assert rows(fragmented.read()) == original_rows

    reopened_log = simulate_restart(warehouse).change_log()
    assert len(nightly_run(reopened_log).cleanup.left) == 1
    assert rows(reopened_log.read()) == original_rows
    assert len(data_files(reopened_log.location())) == 3


def test_large_partition_is_compacted_into_multiple_files_near_target_size(
    spark, warehouse
):
    table = warehouse.table("wide")
    target_bytes = 200_000
    table.append(
        spark.range(0, 20_000, 1, 40).withColumn(
            "filler", F.sha2(F.col("id").cast("string"), 256)
        )
    )
    maintenance.compact(table, target_bytes)
    file_sizes = [
        file["file_bytes"] for file in to_records(maintenance.list_data_files(table))
    ]
    assert len(file_sizes) > 1
    assert all(0.7 * target_bytes < size < 1.5 * target_bytes for size in file_sizes)
    assert maintenance.compact(table, target_bytes).partitions == 0


def _with_filler(df):
    return df.withColumn("filler", F.sha2(F.col("id").cast("string"), 256))


def test_small_files_alongside_full_size_files_are_compacted(spark, warehouse):
    table = warehouse.table("wide")
    target_bytes = 200_000
    table.append(_with_filler(spark.range(0, 20_000, 1, 6)))
    table.append(_with_filler(spark.range(0, 2, 1, 2)))
    assert maintenance.compact(table, target_bytes).rows == 20_002
    assert not any(
        file["is_small"]
        for file in to_records(maintenance.list_data_files(table, target_bytes))
    )


def test_compaction_converges_in_one_run_even_if_total_size_shrinks(spark, warehouse):
    table = warehouse.table("crumbs")
    table.append(spark.range(0, 100, 1, 100))
    assert maintenance.compact(table, 10_000).files_before == {None: 100}
    assert len(data_files(table.location())) == 1
    assert maintenance.compact(table, 10_000).partitions == 0


def test_file_inventory_matches_row_counts_and_file_sizes(odd):
    rows_per_day = Counter()
    for file in to_records(upkeep.file_inventory(odd.spark, odd.folder)):
        assert local(file["file_path"]).stat().st_size == file["file_bytes"]
        rows_per_day[file["partition"]] += file["row_count"]
    assert rows_per_day == dict(
        rows(run_sql(upkeep_sql.ROWS_PER_ORDER_DAY, odd.folder))
    )


def test_vacuum_deletes_drafts_and_expired_versions_but_retains_latest(spark, tmp_path):
    dataset = PublishedVersions(spark, str(tmp_path))
    for row_count, age_days in enumerate([9, 7, 1], start=1):
        dataset.publish(spark.range(row_count), NOON - age_days * DAY)
    dataset.draft(spark.range(9))

    cleanup = dataset.vacuum(NOON)
    assert cleanup.files_freed > 0 and cleanup.bytes_freed > 0
    assert [dataset.read(version.number).count() for version in dataset.versions()] == [
        2,
        3,
    ]
    assert len(list(tmp_path.iterdir())) == 2
    assert dataset.vacuum(NOON) == maintenance.CleanupResult(0, 0, ())

    dataset.vacuum(NOON + 100 * DAY)
    assert [version.number for version in dataset.versions()] == [3]


def test_vacuum_from_another_process_expires_versions_and_reports_files_without_deleting(
    spark, tmp_path
):
    dataset = PublishedVersions(spark, str(tmp_path))
    old_version, _ = (
        dataset.publish(spark.range(3), NOON - age_days * DAY) for age_days in (9, 1)
    )
    files = [
        path
        for path in local(old_version.folder).iterdir()
        if not path.name.startswith(".")
    ]
    script = f"""
import datetime
from changelake.session import build_session
from changelake.storage.versions import PublishedVersions
cleanup = PublishedVersions(build_session("vacuum", {{"spark.master": "local"}}), {str(tmp_path)!r}).vacuum({NOON!r})
print(*cleanup.left, cleanup.files_freed, cleanup.files_left, cleanup.bytes_left)
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
    )
    remaining_folder, files_freed, files_left, bytes_left = result.stdout.split()[-4:]

    assert (remaining_folder, int(files_freed)) == (old_version.folder, 0)
    assert int(files_left) >= len(files) and int(bytes_left) >= sum(
        path.stat().st_size for path in files
    )
    assert [version.number for version in dataset.versions()] == [2]
    with pytest.raises(LookupError):
        dataset.read(old_version.number)


@pytest.fixture
def iceberg_log(warehouse, monkeypatch):
    """Return a handle to a change log table that does not exist in the Iceberg catalog yet."""
    monkeypatch.setattr(IcebergTable, "exists", lambda _: False)
    return replace(warehouse, database="shop", iceberg_catalog="lake").change_log()


def test_iceberg_table_uses_hidden_day_partitioning_and_compacts_via_catalog_procedure(
    iceberg_log,
):
    assert iceberg_log.create_statement(
        select_fields(ORDER_LOG, "order_id", "order_date")
    ).startswith(
        "CREATE TABLE IF NOT EXISTS `lake`.`shop`.`order_log` (order_id BIGINT,order_date TIMESTAMP) "
        "USING iceberg PARTITIONED BY (days(`order_date`)) TBLPROPERTIES ("
    )
    expected_call = "CALL `lake`.system.rewrite_data_files(table => '`shop`.`order_log`', strategy => 'binpack'"
    assert iceberg_log.compact_statement(1024).startswith(expected_call)


def test_iceberg_hidden_day_partitions_map_to_utc_timestamp_ranges(spark, iceberg_log):
    log = make_change_log(
        spark,
        *[{"order_date": NOON + hours * HOUR} for hours in (-37, -36, -13, -12)],
        {"order_date": None},
    )
    assert rows(log.where(iceberg_log.within({"2025-11-02", None})), "log_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_iceberg_rewrite_validates_against_starting_snapshot(iceberg_log, monkeypatch):
    monkeypatch.setattr(iceberg_log, "_current_snapshot", iter([7, 8]).__next__)
    with iceberg_log.writing(), iceberg_log.writing():
        assert iceberg_log.rewrite_options() == {
            "isolation-level": "serializable",
            "validate-from-snapshot-id": "7",
        }
    assert iceberg_log.rewrite_options() == {}
