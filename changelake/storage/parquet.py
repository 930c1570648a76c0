"""Lake tables stored as Snappy Parquet in Spark's session catalog. Leases serialize the writes to each table."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.session import shuffle_partitions
from changelake.storage import folders
from changelake.storage.distinct import DistinctWrite
from changelake.storage.layouts import LAYOUTS, PartitionLayout
from changelake.storage.leases import Lease, leased
from changelake.storage.table import (
    Partition,
    Table,
    write_and_count,
    quote_identifier,
    format_sql_properties,
    to_sql_literal,
)

logger = logging.getLogger(__name__)

# Parquet has no hidden partitioning, so a view exposes the declared columns of a backing table with this suffix.
HIDDEN_SUFFIX = "__by_day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY_MARKER = "_ready.json"
_APPLIED_MARKER = "_applied.json"
# A shuffle before a write is worth its cost only if the files would otherwise be smaller than this.
_TARGET_WRITE_BYTES = 32 * 1024 * 1024

Distribution = Callable[[DataFrame], DataFrame]


@dataclass
class ParquetTable(Table):
    """A Parquet table. Spark's overwrite is not atomic, so a rewrite first writes its rows to a staging directory."""

    # Keyed by thread ID, since each thread that uses this instance is a separate writer.
    _leases: dict[int, Lease] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def name(self) -> str:
        return quote_identifier(*self.database, self._stored_name)

    def exists(self) -> bool:
        return (
            self.spark.catalog.tableExists(
                quote_identifier(*self.database, self.short_name)
            )
            or self._register_again()
        )

    def is_empty(self) -> bool:
        return (
            not (self.exists() and self.partitions())
            if self.layout
            else super().is_empty()
        )

    def details(self) -> dict[str, Any]:
        """Return the table's catalog metadata."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def location(self) -> str:
        return self.details()["location"]

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        if not self.layout:
            return {None}
        values = [
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        return {None if value == _NULL_PARTITION else value for value in values}

    def partition_of_file(self, path: Column) -> Column:
        """Extract the partition value from a data file's path."""
        if not self.layout:
            return self.partition_value()
        return F.nullif(
            F.regexp_extract(path, "=([^/=]*)/[^/]*$", 1), F.lit(_NULL_PARTITION)
        )

    def attach(self, location: str, schema: StructType) -> None:
        """Register existing Parquet files as this table, without copying them."""
        self._declare(schema, f"LOCATION {to_sql_literal(location)}")
        if self.layout:
            self.spark.catalog.recoverPartitions(self.name)

    def append(self, df: DataFrame, distinct: DistinctWrite | None = None) -> int:
        with self.writing():
            return write_and_count(
                self._clustered(self._aligned(df), distinct),
                lambda output_df: self._insert("INTO", output_df),
            )

    def overwrite(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> int:
        with self.writing():
            df = self._aligned(df)
            if partitions is None:
                return self._replace(self._clustered(df), self.partitions())
            return (
                self._replace(
                    self._clustered(df.where(self.within(partitions))), partitions
                )
                if partitions
                else 0
            )

    def overwrite_partitions(self, df: DataFrame) -> int:
        with self.writing():
            return self._replace(self._clustered(self._aligned(df)), ())

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        distribute: Distribution | None = None,
    ) -> int:
        """See ``Table.rewrite``. ``distribute`` repartitions the staged rows across the write tasks.

        By default, rows are shuffled only if the write would otherwise produce too many small files. Stored rows
        remain clustered by partition after a filter or broadcast join, so they are written back without a shuffle.
        """
        with self.writing():
            df = self._aligned(df)
            if partitions is None:
                partitions = self.partitions()
            elif partitions:
                df = df.where(self.within(partitions))
            else:
                return 0
            staging_dir = folders.create_owned_dir(self.spark, self._staging_folder)
            needs_shuffle = self._save(
                df, folders.join_path(staging_dir, "rows"), len(partitions)
            )
            self._lease.check()
            folders.write_marker(
                self.spark,
                folders.join_path(staging_dir, _READY_MARKER),
                list(partitions),
            )
            return self._apply(
                staging_dir, distribute or (self._clustered if needs_shuffle else None)
            )

    @contextmanager
    def writing(self) -> Iterator[None]:
        """See ``Table.writing``. Blocks other writers, in this or any other process, until the context exits."""
        thread_id = threading.get_ident()
        if thread_id in self._leases:
            yield
            return
        with leased(
            self.spark,
            folders.join_path(self.database_folder, "_leases", self._stored_name),
        ) as lease:
            self._leases[thread_id] = lease
            try:
                if self.exists():
                    self._catch_up()
                yield
            finally:
                del self._leases[thread_id]

    def unused_folders(self) -> list[str]:
        """List directories left by interrupted writes. Inside ``writing``, no data or active write depends on them."""
        location = self.location()
        names = folders.list_entry_names(self.spark, location)
        temp_names = [
            name
            for name in names
            if name == "_temporary" or name.startswith(".spark-staging-")
        ]
        stale_dirs = [
            staging_dir
            for staging_dir in self._stages()
            if not self._is_pending(staging_dir)
        ]
        return stale_dirs + [folders.join_path(location, name) for name in temp_names]

    @property
    def _lease(self) -> Lease:
        return self._leases[threading.get_ident()]

    def _catch_up(self) -> None:
        """Sync column and partition changes from other sessions to the catalog, and finish any interrupted rewrite."""
        existing_cols = {name.lower() for name in self.stored().columns}
        saved_schema, _ = self._noted_definition() or ([], None)
        if new_fields := [
            column
            for column in saved_schema
            if column.name.lower() not in existing_cols
        ]:
            super()._add_columns(StructType(new_fields))
            self._declare_view()
        if self.layout:
            catalog_partitions = {
                row[0]
                for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
            names = folders.list_entry_names(self.spark, self.location())
            if catalog_partitions != {
                name for name in names if name.startswith(f"{self.layout.column}=")
            }:
                self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        for staging_dir in filter(self._is_pending, self._stages()):
            logger.warning(
                "finishing an interrupted rewrite of %s from %s", self.name, staging_dir
            )
            self._apply(staging_dir, self._clustered)

    @property
    def _staging_folder(self) -> str:
        return folders.join_path(self.database_folder, "_rewrites", self._stored_name)

    def _stages(self) -> list[str]:
        names = folders.list_entry_names(self.spark, self._staging_folder)
        return [folders.join_path(self._staging_folder, name) for name in names]

    def _is_pending(self, staging_dir: str) -> bool:
        names = folders.list_entry_names(self.spark, staging_dir)
        return _READY_MARKER in names and _APPLIED_MARKER not in names

    def _save(self, df: DataFrame, folder: str, num_partitions: int) -> bool:
        """Stage ``df`` and return whether writing one file per task and partition would fragment the table."""
        observation = Observation()
        file_id = F.xxhash64(
            F.spark_partition_id(), *([self.layout.column] if self.layout else [])
        )
        observed_df = df.withColumn("_file", file_id).observe(
            observation, F.approx_count_distinct("_file").alias("files")
        )
        observed_df.drop("_file").write.parquet(folder)
        _, num_bytes = folders.get_disk_usage(self.spark, folder)
        return (
            observation.get["files"]
            > 2 * num_partitions + num_bytes // _TARGET_WRITE_BYTES
        )

    def _apply(self, staging_dir: str, distribute: Distribution | None) -> int:
        """Idempotently apply a fully staged rewrite to the table."""
        staged_df = self.spark.read.schema(self.spark.table(self.name).schema).parquet(
            folders.join_path(staging_dir, "rows")
        )
        partitions = folders.read_marker(
            self.spark, folders.join_path(staging_dir, _READY_MARKER)
        )
        rows_written = self._replace(
            distribute(staged_df) if distribute else staged_df, partitions
        )
        folders.write_marker(
            self.spark, folders.join_path(staging_dir, _APPLIED_MARKER), rows_written
        )
        if folders.is_owned_dir(staging_dir):
            folders.remove_owned_dir(self.spark, staging_dir)
        return rows_written

    def _replace(self, df: DataFrame, partitions: Collection[Partition]) -> int:
        """Overwrite the partitions present in ``df``, and drop any of ``partitions`` that it has no rows for."""
        if not (self.layout and partitions):
            return write_and_count(
                df, lambda output_df: self._insert("OVERWRITE", output_df)
            )
        observation = Observation()
        written_partitions = F.transform(
            F.collect_set(F.struct(self.layout.column)), lambda x: x[self.layout.column]
        )
        metrics = [
            F.count("*").alias("rows"),
            written_partitions.cast("array<string>").alias("filled"),
        ]
        self._insert("OVERWRITE", df.observe(observation, *metrics))
        if empty_partitions := set(partitions) - set(observation.get["filled"]):
            self._drop_partitions(empty_partitions)
        return observation.get["rows"]

    def _insert(self, mode: str, df: DataFrame) -> None:
        """Write with SQL, which unlike ``insertInto`` accepts options and so avoids changing the session config."""
        options = format_sql_properties(
            {"partitionOverwriteMode": "dynamic"} | folders.isolated_write_options()
        )
        self._lease.check()
        df.sparkSession.sql(
            f"INSERT {mode} TABLE {self.name} WITH {options} SELECT * FROM {{rows}}",
            rows=df,
        )

    def _drop_partitions(self, partitions: Collection[Partition]) -> None:
        specs = [
            f"PARTITION ({quote_identifier(self.layout.column)} = {to_sql_literal(value)})"
            for value in partitions
        ]
        if self.details()["type"] != "MANAGED":
            # Dropping an external table's partitions leaves their data on disk, so empty them first.
            nulls = ", ".join("NULL" for _ in self.rows().columns)
            for spec in specs:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.name} {spec} SELECT {nulls} WHERE false"
                )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(specs)}")

    def _clustered(
        self, df: DataFrame, distinct: DistinctWrite | None = None
    ) -> DataFrame:
        """Cluster rows by partition to reduce the file count, splitting large partitions across tasks."""
        if not self.layout:
            return df.distinct() if distinct else df
        if distinct:
            return distinct.clustered(df, self.layout)
        if self.layout.holds_totals:
            # A size-based rebalance would leave a single task writing every partition's file sequentially.
            return df.repartition(shuffle_partitions(self.spark), self.layout.column)
        return df.hint("rebalance", self.layout.column)

    def _create(self, schema: StructType) -> None:
        self._declare(schema)
        self._note_definition(schema)

    def _add_columns(self, new_fields: StructType) -> None:
        super()._add_columns(new_fields)
        self._declare_view()
        self._note_definition(self.rows().schema)

    def _declare(self, schema: StructType, location_clause: str = "") -> None:
        database = quote_identifier(*self.database)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(self.database_folder)}"
        )
        self.spark.sql(
            f"{self._definition(schema, 'parquet')} OPTIONS (compression 'snappy') {location_clause}"
        )
        self._declare_view()

    def _declare_view(self) -> None:
        if self.hides_days:
            view_query = f"SELECT * EXCEPT ({quote_identifier(self.layout.column)}) FROM {self.name}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(*self.database, self.short_name)} AS {view_query}"
            )

    @property
    def _stored_name(self) -> str:
        return self.short_name + HIDDEN_SUFFIX * self.hides_days

    @property
    def _definitions_folder(self) -> str:
        return folders.join_path(
            self.database_folder, "_definitions", self._stored_name
        )

    def _note_definition(self, schema: StructType) -> None:
        """Save the schema and layout in a sidecar file, since without a metastore they are lost when the session ends."""
        version = len(folders.list_entry_names(self.spark, self._definitions_folder))
        definition = {
            "columns": schema.jsonValue(),
            "partitioned_by": self.layout and self.layout.column,
        }
        folders.write_marker(
            self.spark,
            folders.join_path(self._definitions_folder, f"{version:06}.json"),
            definition,
        )

    def _noted_definition(self) -> tuple[StructType, PartitionLayout | None] | None:
        """Return the latest schema and layout saved by any session, or None if none was saved."""
        filenames = [
            name
            for name in folders.list_entry_names(self.spark, self._definitions_folder)
            if name.endswith(".json")
        ]
        if not filenames:
            return None
        definition = folders.read_marker(
            self.spark, folders.join_path(self._definitions_folder, filenames[-1])
        )
        known_layouts = LAYOUTS | (
            {self.layout.column: self.layout} if self.layout else {}
        )
        layout = (
            known_layouts[partition_col]
            if (partition_col := definition["partitioned_by"])
            else None
        )
        return StructType.fromJson(definition["columns"]), layout

    def _register_again(self) -> bool:
        """Re-register a table from an earlier session in the catalog, if its directory still exists."""
        location = folders.join_path(self.database_folder, self._stored_name)
        if not (
            folders.exists(self.spark, location)
            and (definition := self._noted_definition())
        ):
            return False
        schema, layout = definition
        replace(self, layout=layout).attach(location, schema)
        return True
