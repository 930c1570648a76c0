"""Lease-based locking that serializes a table's writers using only the file system.

A writer creates its own lease and then lists the others. If any is active, it releases its lease and retries
later, which ensures mutual exclusion. A lease stays active while its holder keeps renewing it. A crashed
writer's lease expires automatically, and is ignored rather than deleted.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from changelake.session import (
    LEASE_SECONDS_SETTING,
    LEASE_WAIT_SECONDS_SETTING,
    get_limit,
)
from changelake.storage import folders

logger = logging.getLogger(__name__)

_RENEWALS_PER_LEASE = 6
_FIRST_PAUSE_SECONDS = 0.05
_LONGEST_PAUSE_SECONDS = 2.0


class LeaseError(RuntimeError):
    """Raised when a writer times out acquiring a lease, or loses it."""


class Lease:
    """A lease directory under ``folder``. Each renewal adds a subdirectory named after its expiry time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._seconds = get_limit(spark, LEASE_SECONDS_SETTING)
        self._claim = folders.create_owned_dir(spark, folder)
        self._renew()

    def check(self) -> None:
        """Raise if less than half of the lease duration remains. The margin also allows for minor clock skew."""
        if time.time() > self._until - self._seconds / 2:
            raise LeaseError(
                f"the lease {self._claim} was not renewed in time; another writer may have taken over"
            )

    def rivals(self) -> list[str]:
        """Return the paths of the other active leases."""
        lease_dirs = [
            folders.join_path(self._folder, name)
            for name in folders.list_entry_names(self._spark, self._folder)
        ]
        return [
            lease_dir
            for lease_dir in lease_dirs
            if lease_dir != self._claim and self._held_until(lease_dir) > time.time()
        ]

    def keep_alive(self, stop_event: threading.Event) -> None:
        """Renew the lease until ``stop_event`` is set. An expired lease is never renewed."""
        while not stop_event.wait(self._seconds / _RENEWALS_PER_LEASE):
            try:
                self.check()
                self._renew()
            except Exception:
                logger.exception("could not renew %s", self._claim)

    def withdraw(self) -> None:
        folders.remove_owned_dir(self._spark, self._claim)

    def _renew(self) -> None:
        expires_at = time.time() + self._seconds
        folders.create(self._spark, folders.join_path(self._claim, f"{expires_at:.3f}"))
        self._until = expires_at

    def _held_until(self, lease_dir: str) -> float:
        return max(
            map(float, folders.list_entry_names(self._spark, lease_dir)), default=0.0
        )


@contextmanager
def leased(spark: SparkSession, folder: str) -> Iterator[Lease]:
    """Wait for an exclusive lease in ``folder`` and hold it until the context exits."""
    lease = _acquire(spark, folder)
    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(
        target=lease.keep_alive, args=[stop_event], daemon=True
    )
    heartbeat_thread.start()
    try:
        yield lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.withdraw()


def _acquire(spark: SparkSession, folder: str) -> Lease:
    deadline = time.monotonic() + get_limit(spark, LEASE_WAIT_SECONDS_SETTING)
    backoff = _FIRST_PAUSE_SECONDS
    while conflicting_leases := (lease := Lease(spark, folder)).rivals():
        lease.withdraw()
        if time.monotonic() >= deadline:
            raise LeaseError(
                f"another writer holds {conflicting_leases[0]}; {LEASE_WAIT_SECONDS_SETTING} says how long to wait"
            )
        time.sleep(random.uniform(backoff / 2, backoff))
        backoff = min(1.5 * backoff, _LONGEST_PAUSE_SECONDS)
    return lease
