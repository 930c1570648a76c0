"""Format-independent interface for lake tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.times import MICROSECOND
from changelake.storage import folders
from changelake.storage.distinct import DistinctWrite
from changelake.storage.layouts import PartitionLayout

# A partition is identified by its value as a string; None is the null partition.
Partition = str | None


class MissingTableError(LookupError):
    """Raised when a required table doesn't exist."""


def quote_identifier(*names: str) -> str:
    """Build a backtick-quoted, dot-separated SQL identifier."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def to_sql_literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or NULL for None."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def format_sql_properties(properties: Mapping[str, str]) -> str:
    """Format key-value pairs as a SQL options or properties list."""
    return (
        "("
        + ", ".join(
            f"{to_sql_literal(key)} = {to_sql_literal(value)}"
            for key, value in properties.items()
        )
        + ")"
    )


def in_partitions(layout: PartitionLayout, partitions: Collection[Partition]) -> Column:
    """Return a predicate that matches rows whose partition value is in ``partitions``."""
    if not partitions:
        return F.lit(False)
    values = ", ".join(
        f"CAST({to_sql_literal(value)} AS {layout.sql_type})" for value in partitions
    )
    predicate = F.expr(f"{quote_identifier(layout.column)} IN ({values})")
    return (
        predicate | F.col(layout.column).isNull() if None in partitions else predicate
    )


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Call ``write_fn`` on ``df`` and return the number of rows written, without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


@dataclass
class Table(ABC):
    """A catalog table that is created on first write and supports additive schema evolution.

    Writes match columns by name: new columns are added to the table, missing ones are filled with null.
    They derive the partition column automatically and return the number of rows written.
    """

    spark: SparkSession
    database: tuple[str, ...]
    database_folder: str
    short_name: str
    layout: PartitionLayout | None = None

    @property
    def name(self) -> str:
        """The fully qualified table name, quoted for use in SQL."""
        return quote_identifier(*self.database, self.short_name)

    @property
    def progress_folder(self) -> str:
        """The checkpoint location of the stream that writes to this table."""
        return folders.join_path(self.database_folder, "_progress", self.short_name)

    @property
    def hides_days(self) -> bool:
        """Whether the table uses hidden partitioning by day, with no explicit day column."""
        return bool(self.layout and self.layout.is_hidden)

    def companion(self, suffix: str) -> Table:
        """Return an auxiliary table for job state, with the same database and partition layout."""
        return replace(self, short_name=f"{self.short_name}_{suffix}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows, so new rows need not be compared with it."""
        return not self.exists() or self.read().isEmpty()

    def read(self) -> DataFrame:
        """Read the table with its declared columns, including the partition column unless it is hidden."""
        return self.rows() if self.hides_days else self.stored()

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the time range ``[start, end)`` from a day-partitioned table, pruning other partitions."""
        first_day, last_day = (
            timestamp.astimezone(UTC).date() for timestamp in (start, end - MICROSECOND)
        )
        time_col = F.col(self.layout.source)
        day_col = F.col(self.layout.column)
        df = self.stored().where(
            day_col.between(first_day, last_day)
            & (time_col >= start)
            & (time_col < end)
        )
        return df.drop(self.layout.column) if self.hides_days else df

    def stored(self) -> DataFrame:
        """Refresh and read the table, including the partition column even if it is hidden."""
        if not self.exists():
            raise MissingTableError(f"table {self.name} doesn't exist")
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return self.placed(df) if self.hides_days else df

    def prepare(self, schema: StructType) -> None:
        """Create the database and table if needed, and add any columns of ``schema`` that the table lacks."""
        fields = [
            field
            for field in schema.toNullable()
            if not (self.layout and field.name == self.layout.column)
        ]
        with self.writing():
            if not self.exists():
                self._create(StructType(fields))
                return
            existing_columns = {name.lower() for name in self.stored().columns}
            if self.layout and self.layout.column not in existing_columns:
                raise ValueError(
                    f"table {self.name} exists but is not partitioned by {self.layout.column}"
                )
            if new_fields := [
                field for field in fields if field.name.lower() not in existing_columns
            ]:
                self._add_columns(StructType(new_fields))

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` if missing. An existing one is kept, so partition pruning still works."""
        if not self.layout or self.layout.column in df.columns:
            return df
        return df.withColumn(self.layout.column, self.layout.derive())

    def partition_value(self) -> Column:
        """Return a stored row's partition value as a string. An unpartitioned table is a single null partition."""
        return (F.col(self.layout.column) if self.layout else F.lit(None)).cast(
            "string"
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values of ``df``."""
        return {
            row["partition"] for row in self.per_partition(df, F.count("*")).collect()
        }

    def per_partition(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` over ``df`` per table partition, keyed by a ``partition`` column."""
        partition_col = (
            F.col(self.layout.column) if self.layout else F.lit(None).cast("string")
        )
        aggregated_df = (
            self.placed(df).groupBy(partition_col.alias("partition")).agg(*aggregates)
        )
        return aggregated_df.withColumn("partition", F.col("partition").cast("string"))

    def within(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that prunes a table scan to ``partitions``."""
        return (
            in_partitions(self.layout, partitions)
            if self.layout
            else F.lit(bool(partitions))
        )

    def rows(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read ``partitions`` (default: all) without the partition column."""
        df = (
            self.stored()
            if partitions is None
            else self.stored().where(self.within(partitions))
        )
        return df.drop(self.layout.column) if self.layout else df

    def rows_near(self, df: DataFrame) -> DataFrame:
        """Read the existing rows that could match ``df`` on the partition source column (a timestamp or ID).

        Candidates are in the same partitions and at or above the minimum source value in ``df``,
        so the scan can skip files from earlier batches.
        """
        if not self.layout:
            return self.rows()
        source_col = F.col(self.layout.source)
        min_by_partition = dict(
            self.per_partition(df, F.min(source_col).cast("bigint")).collect()
        )
        lower_bound = F.lit(
            min(
                (value for value in min_by_partition.values() if value is not None),
                default=0,
            )
        )
        is_in_range = source_col >= lower_bound.cast(
            df.schema[self.layout.source].dataType
        )
        return self.rows(min_by_partition.keys()).where(
            source_col.isNull() | is_in_range
        )

    @abstractmethod
    def location(self) -> str:
        """Return the table's data directory."""

    @abstractmethod
    def append(self, df: DataFrame, distinct: DistinctWrite | None = None) -> int:
        """Append ``df``, deduplicating it if ``distinct`` is given. Existing files are not modified."""

    @abstractmethod
    def overwrite(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> int:
        """Overwrite ``partitions`` (default: all) with their rows in ``df``, clearing those that have none.

        ``df`` must not read from this table, so that an interrupted write can be retried.
        """

    @abstractmethod
    def overwrite_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""

    @abstractmethod
    def rewrite(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> int:
        """Like ``overwrite``, for rows read from this table inside ``writing``. An interrupted write loses no data."""

    @abstractmethod
    def writing(self) -> AbstractContextManager[None]:
        """Return a context manager for read-modify-write operations that preserves concurrent writes.

        It first completes any interrupted write. Contexts may be nested.
        """

    @abstractmethod
    def _create(self, schema: StructType) -> None:
        """Create the database if needed, then the table with ``schema`` and the partition column."""

    def _add_columns(self, new_fields: StructType) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})")

    def _definition(self, schema: StructType, provider: str) -> str:
        """Build the base CREATE TABLE statement."""
        if not self.layout:
            return f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING {provider}"
        column = quote_identifier(self.layout.column)
        columns_ddl = f"{schema.toDDL()}, {column} {self.layout.sql_type}"
        return f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING {provider} PARTITIONED BY ({column})"

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Add any new columns to the table, then align ``df`` with the table schema."""
        self.prepare(df.schema)
        df = self.placed(df)
        # A micro-batch runs in its own session, whose cached table metadata may be stale.
        df.sparkSession.catalog.refreshTable(self.name)
        schema = df.sparkSession.table(self.name).schema
        input_columns = {name.lower() for name in df.columns}
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name.lower() not in input_columns
        }
        return df.withColumns(missing_columns).selectExpr(
            *[quote_identifier(name) for name in schema.names]
        )
