"""Batch and streaming topic sources backed by Kafka or Parquet dumps.

Both sources return the columns of ``schemas.MESSAGE``, so every job can run on either.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.operators.keyed import union_all
from changelake.schemas import HEADERS, MESSAGE, MESSAGE_WITH_HEADERS

Offsets = Mapping[str, Mapping[int, int]]

_EARLIEST_OFFSET = -2
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
}


class TopicSource(Protocol):
    """Interface for reading messages from one or more topics."""

    def read(
        self,
        spark: SparkSession,
        skippable: Offsets | None = None,
        tolerate_loss: bool = False,
    ) -> DataFrame:
        """Read the currently available messages as a batch. Those below the ``skippable`` offsets may be omitted.

        Fails if messages at or after those offsets have expired, unless ``tolerate_loss`` is set.
        """

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the messages from the earliest offset, unless the query resumes from a checkpoint."""


@dataclass(frozen=True)
class TopicDump:
    """A topic source backed by Parquet dumps. Each path is a file or a directory that receives new files."""

    paths: Sequence[str]
    with_headers: bool = False
    files_per_batch: int | None = None

    @property
    def schema(self) -> StructType:
        return MESSAGE_WITH_HEADERS if self.with_headers else MESSAGE

    def read(
        self,
        spark: SparkSession,
        skippable: Offsets | None = None,
        tolerate_loss: bool = False,
    ) -> DataFrame:
        return union_all(
            spark.read.schema(self.schema).parquet(path) for path in self.paths
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        # By default, Spark skips files more than a week older than the newest file seen.
        options = {"maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        # A glob with no matches does not raise an error, so validate the paths with the batch reader.
        self.read(spark)
        return union_all(
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(_to_glob_pattern(path))
            for path in self.paths
        )


def _to_glob_pattern(path: str) -> str:
    """Build a glob that matches only ``path``. File streams accept globs and directories, but not plain file paths."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


@dataclass(frozen=True)
class KafkaTopics:
    """A topic source backed by a Kafka cluster. Requires Spark's Kafka connector.

    ``start`` (inclusive) and ``end`` (exclusive) are offsets by topic and partition, defaulting
    to earliest and latest. ``records_per_task`` splits a large partition across multiple
    tasks, and ``records_per_batch`` caps the micro-batch size when there is a backlog.
    The connector can only seek when given a starting offset for every partition, so a resumed load
    needs the number of ``partitions`` per topic to skip messages it has already consumed.
    """

    servers: str
    topics: Sequence[str]
    start: Offsets | None = None
    end: Offsets | None = None
    partitions: int | None = None
    with_headers: bool = False
    records_per_task: int = 1_000_000
    records_per_batch: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)

    def options(self, streaming: bool) -> dict[str, str]:
        """Build the Kafka connector options for a streaming or batch read."""
        options = {
            f"kafka.{name}": value for name, value in self.client_options.items()
        } | {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": json.dumps(self.start) if self.start else "earliest",
            "includeHeaders": str(self.with_headers).lower(),
            "maxRecordsPerPartition": str(self.records_per_task),
        }
        if not streaming:
            options["endingOffsets"] = json.dumps(self.end) if self.end else "latest"
        elif self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options

    def resumed(self, offsets: Offsets | None) -> KafkaTopics:
        """Return a source that resumes from ``offsets``, reading unlisted partitions from the earliest offset."""
        if not (offsets and self.partitions):
            return self
        default_offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET)
        return replace(
            self,
            start={
                topic: {**default_offsets, **offsets.get(topic, {})}
                for topic in self.topics
            },
        )

    def read(
        self,
        spark: SparkSession,
        skippable: Offsets | None = None,
        tolerate_loss: bool = False,
    ) -> DataFrame:
        options = self.resumed(skippable).options(streaming=False) | {
            "failOnDataLoss": str(not tolerate_loss).lower()
        }
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.options(streaming=True))
            .load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match this library's message schema."""
    messages = records.withColumnsRenamed(_KAFKA_COLUMNS)
    return (
        messages.withColumn("headers", F.col("headers").cast(HEADERS))
        if "headers" in records.columns
        else messages
    )
