"""Shared CLI option groups and helpers that build objects from the parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from changelake.schemas import COMMITS, CapturedTable
from changelake.sources.database import SourceDatabase
from changelake.sources.topics import KafkaTopics, TopicDump, TopicSource
from changelake.storage.warehouse import CHANGE_LOG, CONSUMER_COMMITS, Warehouse

OptionAdder = Callable[[ArgumentParser], object]


class UsageError(ValueError):
    """Raised for an invalid combination of CLI options."""


def option(*flags: str, **kwargs: Any) -> OptionAdder:
    """Return a function that adds one option to a parser. Takes the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def table_option(default: str) -> OptionAdder:
    return option(
        "--table", default=default, help="the table's name (default: %(default)s)"
    )


log_option = table_option(CHANGE_LOG)
output_option = option(
    "--output", dest="result_folder", help="write the whole result to this new folder"
)
commits_option = option(
    "--commits",
    metavar="PATH",
    help=f"committed offsets as Parquet (default: {CONSUMER_COMMITS})",
)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` pair."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected name=value")
    return name.strip(), value.strip()


def settings_file(path: str) -> dict[str, str]:
    """Read ``name=value`` settings from a file, which keeps credentials off the command line."""
    try:
        lines = [line.strip() for line in Path(path).read_text().splitlines()]
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error
    return dict(setting(line) for line in lines if line and not line.startswith("#"))


def clock_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--now",
        type=moment,
        default=datetime.now(UTC),
        help="ISO time to take as the present",
    )


def warehouse_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("lake")
    group.add_argument(
        "--warehouse",
        required=True,
        help="the folder or URI under which databases are kept",
    )
    group.add_argument("--database", default="shop", help="default: %(default)s")
    group.add_argument(
        "--iceberg-catalog",
        help="keep the tables in this Iceberg catalog instead of as Parquet",
    )


def build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database, args.iceberg_catalog)


def read_committed_offsets(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.commits:
        return spark.read.schema(COMMITS).parquet(args.commits)
    return build_warehouse(spark, args).open(CONSUMER_COMMITS).read()


def topic_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("messages")
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    source_group.add_argument(
        "--dump",
        nargs="+",
        metavar="PATH",
        help="Parquet files or folders of dumped messages",
    )
    group.add_argument("--topic", nargs="+", help="the Kafka topics")
    group.add_argument(
        "--partitions",
        type=int,
        help="partitions per Kafka topic, to seek when resuming",
    )
    group.add_argument(
        "--kafka-settings",
        type=settings_file,
        default={},
        metavar="FILE",
        help="client settings",
    )
    group.add_argument(
        "--batch-size",
        type=int,
        help="most Kafka records, or dump files, per micro-batch",
    )


def build_topic_source(args: Namespace, with_headers: bool = False) -> TopicSource:
    if bool(args.kafka) != bool(args.topic):
        raise UsageError("--kafka and --topic go together")
    if args.dump:
        return TopicDump(args.dump, with_headers, files_per_batch=args.batch_size)
    return KafkaTopics(
        args.kafka,
        args.topic,
        partitions=args.partitions,
        with_headers=with_headers,
        records_per_batch=args.batch_size,
        client_options=args.kafka_settings,
    )


def stream_options(parser: ArgumentParser) -> None:
    topic_options(parser)
    parser.add_argument(
        "--every",
        help="keep running, with a batch every so often ('1 minute'); else catch up and end",
    )


def snapshot_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("source table")
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--jdbc", metavar="URL", help="the operational database")
    source_group.add_argument(
        "--export", metavar="PATH", help="a Parquet export of the table"
    )
    group.add_argument("--jdbc-schema", help="the database schema that holds the table")
    group.add_argument(
        "--jdbc-settings",
        type=settings_file,
        default={},
        metavar="FILE",
        help="user, password, ...",
    )


def read_source_snapshot(
    spark: SparkSession, args: Namespace, table: CapturedTable
) -> DataFrame:
    if args.export:
        return spark.read.schema(table.schema).parquet(args.export)
    return SourceDatabase(args.jdbc, args.jdbc_schema, args.jdbc_settings).read(
        spark, table
    )
