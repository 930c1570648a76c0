"""Helpers for building test inputs, injecting failures and inspecting job output on disk."""

from __future__ import annotations

import json
import shutil
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changelake.functions.times import EPOCH, SECOND, utc
from changelake.operators.reports import create_literal_df
from changelake.schemas import MESSAGE, ORDER_LOG
from changelake.sources.topics import TopicDump
from changelake.storage.warehouse import Warehouse
from tests.odd_exports import MILLISECOND, ORDER_TOPIC

NOON = utc(2025, 11, 3, 12)
NOON_MILLIS = (NOON - EPOCH) // MILLISECOND


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with ``schema`` from dicts, filling missing columns with null."""
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def change(
    order_id: int, op: str = "u", at: int = NOON_MILLIS, **fields: object
) -> dict:
    """Build a CDC envelope. Deletes have only a before image; other operations have only an after image."""
    return {
        "before" if op == "d" else "after": {"order_id": order_id} | fields,
        "op": op,
        "ts_ms": at,
    }


def make_message_rows(
    values: Iterable[dict | bytes | None], first_offset: int = 0, **columns: object
) -> list[dict]:
    """Build message rows with consecutive offsets, one second apart. A None value produces a tombstone."""
    return [
        {
            "msg_value": (
                json.dumps(value).encode() if isinstance(value, dict) else value
            ),
            "topic": ORDER_TOPIC,
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": NOON + offset * SECOND,
        }
        | columns
        for offset, value in enumerate(values, start=first_offset)
    ]


def messages(
    spark: SparkSession, *values: dict | bytes | None, **columns: object
) -> DataFrame:
    return make_df(spark, MESSAGE, make_message_rows(values, **columns))


def make_change_log(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a change log whose rows default to updates one second apart."""
    defaults = {"operation": "u", "order_date": NOON, "processed_time": NOON}
    log_rows = [
        defaults | {"log_id": i, "event_time": NOON + i * SECOND} | row
        for i, row in enumerate(rows)
    ]
    return make_df(spark, ORDER_LOG, log_rows)


class FileTopic:
    """A file-backed topic dump in which each file of messages is read as one micro-batch."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self.source = TopicDump([str(folder)], files_per_batch=1)
        self._numbers = count()

    def deliver(self, rows: list[dict]) -> FileTopic:
        table = pa.Table.from_pylist(rows, to_arrow_schema(MESSAGE))
        pq.write_table(table, self.folder / f"{next(self._numbers)}.parquet")
        return self


def local(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def data_files(location: str) -> set[str]:
    """List the Parquet files under ``location``. Spark never reuses a name, so a rewritten file appears as new."""
    return {
        str(path.relative_to(local(location)))
        for path in local(location).rglob("*.parquet")
    }


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Copy the warehouse's files without registering them in the catalog, to simulate a new session."""
    restarted = replace(warehouse, database=f"{warehouse.database}_again")
    shutil.copytree(local(warehouse.folder()), local(restarted.folder()))
    return restarted


def drop_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Delete the last checkpoint commit of the warehouse's only stream, simulating a crash just before the commit."""
    (commits_dir,) = local(warehouse.folder("_progress")).glob("*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def crash_in(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Inject a failure at the start of the given call to ``owner.function`` and assert that the block raises it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise RuntimeError("staged crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, fail_on_nth_call), pytest.raises(
        Exception, match="staged crash"
    ):
        yield
