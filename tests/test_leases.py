"""Tests for lease-based locking between concurrent writers to a Parquet table."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor, wait
from unittest import mock

import pytest

from changelake.functions.times import DAY
from changelake.jobs.retention import erase_deleted_customers, trim_change_log
from changelake.jobs.scheduled import nightly_run
from changelake.session import LEASE_SECONDS_SETTING, LEASE_WAIT_SECONDS_SETTING
from changelake.storage.edits import delete_where
from changelake.storage.leases import Lease, LeaseError, leased
from tests.builders import NOON, make_change_log, messages
from tests.compare import rows

# Each rewrite job and the order IDs expected to remain, starting from orders 1 and 2.
REWRITES = {
    "compaction": (nightly_run, [1, 2]),
    "delete": (lambda log: delete_where(log, "order_id = 1"), [2]),
    "trimming": (lambda log: trim_change_log(log, NOON + DAY), [2]),
    "erasure": (
        lambda log: erase_deleted_customers(
            messages(log.spark, None, msg_key=b'{"customer_id":7}'), log
        ),
        [2],
    ),
}


@pytest.fixture
def log(spark, warehouse):
    table = warehouse.change_log()
    table.append(
        make_change_log(spark, {"order_id": 1, "customer_id": 7, "operation": "d"})
    )
    table.append(make_change_log(spark, {"order_id": 2}))
    return table


def ids(table):
    return [order_id for (order_id,) in rows(table.read(), "order_id")]


def inject_after_staging(table, callback):
    """Return a patch that runs ``callback`` after a rewrite stages its rows but before it commits them."""
    original_save = table._save

    def save_with_callback(*args):
        result = original_save(*args)
        callback()
        return result

    return mock.patch.object(table, "_save", save_with_callback)


@pytest.mark.parametrize("name", REWRITES)
def test_concurrent_append_is_not_lost_during_rewrite(spark, warehouse, log, name):
    (job, remaining_ids), futures = REWRITES[name], []
    with ThreadPoolExecutor() as pool:

        def append_concurrently():
            futures.append(
                pool.submit(
                    warehouse.change_log().append,
                    make_change_log(spark, {"order_id": 3}),
                )
            )
            wait(futures, timeout=1)

        with inject_after_staging(log, append_concurrently):
            job(log)
    assert [future.result() for future in futures] == [1]
    assert ids(log) == [*remaining_ids, 3]


def test_writer_with_zero_wait_timeout_fails_when_lease_is_held(
    spark, warehouse, log, configure
):
    configure(LEASE_WAIT_SECONDS_SETTING, 0)
    with log.writing(), pytest.raises(LeaseError, match="another writer holds"):
        warehouse.change_log().append(make_change_log(spark, {"order_id": 3}))
    assert ids(log) == [1, 2]


def test_stalled_writer_loses_lease_and_cannot_commit(spark, warehouse, log, configure):
    def take_over_lease():
        configure(LEASE_SECONDS_SETTING, 60)
        warehouse.change_log().append(make_change_log(spark, {"order_id": 3}))

    configure(LEASE_SECONDS_SETTING, 2)
    with mock.patch.object(Lease, "keep_alive"), inject_after_staging(
        log, take_over_lease
    ), pytest.raises(LeaseError):
        delete_where(log, "order_id = 1")
    assert ids(log) == [1, 2, 3]


def test_lease_is_renewed_while_held(spark, tmp_path, configure):
    configure(LEASE_SECONDS_SETTING, 3)
    configure(LEASE_WAIT_SECONDS_SETTING, 4)
    with leased(spark, str(tmp_path)) as lease:
        with pytest.raises(LeaseError), leased(spark, str(tmp_path)):
            pass
        lease.check()
    assert list(tmp_path.iterdir()) == []


def test_lease_enforces_mutual_exclusion(spark, tmp_path):
    holders = []

    def hold_lease(writer_id):
        with leased(spark, str(tmp_path)):
            holders.append(writer_id)
            time.sleep(0.01)
            holders.append(writer_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(hold_lease, range(18)))
    assert holders[0::2] == holders[1::2] and len(holders) == 36
