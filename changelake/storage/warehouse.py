"""A database of lake tables under a single root directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from changelake.session import get_shared_dir
from changelake.storage import folders
from changelake.storage.iceberg import IcebergTable
from changelake.storage.layouts import (
    BY_ORDER_DAY,
    BY_STATS_DAY,
    LAYOUTS,
    PartitionLayout,
)
from changelake.storage.parquet import HIDDEN_SUFFIX, ParquetTable
from changelake.storage.table import Table

CHANGE_LOG = "order_log"
DAILY_STATS = "daily_order_stats"
CONSUMER_COMMITS = "consumer_commits"


@dataclass(frozen=True)
class Warehouse:
    """Stores tables as Parquet in ``<location>/<database>/<table>``, or in ``iceberg_catalog`` if set."""

    spark: SparkSession
    location: str
    database: str
    iceberg_catalog: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the session's shared directory."""
        return cls(
            spark,
            folders.join_path(get_shared_dir(spark), "changelake"),
            f"scratch_{uuid.uuid4().hex}",
        )

    def folder(self, *parts: str) -> str:
        """Build a path under the database directory."""
        return folders.join_path(
            folders.qualify_path(self.spark, self.location), self.database, *parts
        )

    def table(self, name: str, layout: PartitionLayout | None = None) -> Table:
        """Return a handle to a table that may not exist yet.

        An existing table keeps its explicit or hidden day partitioning. A new Iceberg table uses hidden
        partitioning via ``days(...)``; a new Parquet table uses it only if its layout is hidden.
        """
        if layout and layout.is_by_day and self._hides_days(name, layout):
            layout = layout.hidden()
        if self.iceberg_catalog:
            return IcebergTable(
                self.spark,
                (self.iceberg_catalog, self.database),
                self.folder(),
                name,
                layout,
            )
        return ParquetTable(
            self.spark, (self.database,), self.folder(), name.lower(), layout
        )

    def open(self, name: str) -> Table:
        """Open a table and detect its partition layout. The table must exist."""
        base_table = self.table(name + HIDDEN_SUFFIX * self._has_hidden_folder(name))
        table_columns = base_table.read().columns
        if self.iceberg_catalog:
            describe_values = {
                row["data_type"]
                for row in self.spark.sql(f"DESCRIBE {base_table.name}").collect()
            }
            partition_columns = [
                key
                for key, layout in LAYOUTS.items()
                if key in table_columns or f"days({layout.source})" in describe_values
            ]
        else:
            partition_columns = [
                column.name
                for column in self.spark.catalog.listColumns(base_table.name)
                if column.isPartition
            ]
        if unknown_columns := set(partition_columns) - set(LAYOUTS):
            raise ValueError(
                f"table {base_table.name} is partitioned by unknown columns {sorted(unknown_columns)}"
            )
        return self.table(
            name, LAYOUTS[partition_columns[-1]] if partition_columns else None
        )

    def change_log(self, name: str = CHANGE_LOG) -> Table:
        """Return the append-only log of order changes, partitioned by order day."""
        return self.table(name, BY_ORDER_DAY)

    def daily_stats(self, name: str = DAILY_STATS) -> Table:
        """Return the table of order statistics per day and status, partitioned by day."""
        return self.table(name, BY_STATS_DAY)

    def _hides_days(self, name: str, layout: PartitionLayout) -> bool:
        if not self.iceberg_catalog:
            return self._has_hidden_folder(name)
        base_table = self.table(name)
        return not (base_table.exists() and layout.column in base_table.read().columns)

    def _has_hidden_folder(self, name: str) -> bool:
        return not self.iceberg_catalog and folders.exists(
            self.spark, self.folder(name.lower() + HIDDEN_SUFFIX)
        )
