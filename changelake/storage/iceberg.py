"""Lake tables in an Apache Iceberg catalog. The session needs Iceberg's Spark runtime."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.storage.distinct import DistinctWrite
from changelake.storage.table import (
    Partition,
    Table,
    write_and_count,
    quote_identifier,
    format_sql_properties,
    to_sql_literal,
)

_PROPERTIES = {
    "write.format.default": "parquet",
    "write.parquet.compression-codec": "snappy",
}


class IcebergTable(Table):
    """An Iceberg table. Commits are atomic, so no staging or recovery is needed."""

    # ID of the snapshot that the current rewrite reads from.
    _read_snapshot: int | None = None

    def create_statement(self, schema: StructType) -> str:
        return f"{self._definition(schema, 'iceberg')} TBLPROPERTIES {format_sql_properties(_PROPERTIES)}"

    def compact_statement(self, target_bytes: int) -> str:
        options = (
            f"map('target-file-size-bytes', '{target_bytes}', 'min-input-files', '2')"
        )
        return self._call(
            "rewrite_data_files", "strategy => 'binpack'", f"options => {options}"
        )

    def analyze_statement(self) -> str:
        return self._call("compute_table_stats")

    def cleanup_statements(self) -> list[str]:
        """Return the statements that the table owner can run to expire snapshots and remove orphan files."""
        return [self._call("expire_snapshots"), self._call("remove_orphan_files")]

    def location(self) -> str:
        details_df = self.spark.sql(f"DESCRIBE EXTENDED {self.name}")
        return details_df.where(F.col("col_name") == "Location").first()["data_type"]

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a partition filter. Iceberg prunes and overwrites hidden day partitions by timestamp range."""
        if not (self.hides_days and partitions):
            return super().within(partitions)
        time_col = quote_identifier(self.layout.source)
        day_starts = [
            f"86400L * unix_date(DATE {to_sql_literal(day)})"
            for day in sorted(set(partitions) - {None})
        ]
        ranges = [
            f"{time_col} >= timestamp_seconds({start}) AND {time_col} < timestamp_seconds({start} + 86400)"
            for start in day_starts
        ]
        return F.expr(
            " OR ".join(ranges + [f"{time_col} IS NULL"] * (None in partitions))
        )

    def append(self, df: DataFrame, distinct: DistinctWrite | None = None) -> int:
        df = df.distinct() if distinct else df
        return write_and_count(
            self._aligned(df), lambda output_df: output_df.writeTo(self.name).append()
        )

    def overwrite(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> int:
        return self.rewrite(df, partitions)

    def overwrite_partitions(self, df: DataFrame) -> int:
        return write_and_count(
            self._aligned(df),
            lambda output_df: output_df.writeTo(self.name).overwritePartitions(),
        )

    def rewrite(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> int:
        predicate = F.lit(True) if partitions is None else self.within(partitions)
        filtered_df = self._aligned(df).where(predicate)
        options = self.rewrite_options()
        return write_and_count(
            filtered_df,
            lambda output_df: output_df.writeTo(self.name)
            .options(**options)
            .overwrite(predicate),
        )

    def rewrite_options(self) -> dict[str, str]:
        """Return options that make Iceberg reject a rewrite if a conflicting write has committed since the read."""
        if self._read_snapshot is None:
            return {}
        return {
            "isolation-level": "serializable",
            "validate-from-snapshot-id": str(self._read_snapshot),
        }

    @contextmanager
    def writing(self) -> Iterator[None]:
        outer_snapshot = self._read_snapshot
        self._read_snapshot = outer_snapshot or self._current_snapshot()
        try:
            yield
        finally:
            self._read_snapshot = outer_snapshot

    def _current_snapshot(self) -> int | None:
        if not self.exists():
            return None
        return self.spark.sql(
            f"SELECT max_by(snapshot_id, made_current_at) FROM {self.name}.history"
        ).first()[0]

    def _definition(self, schema: StructType, provider: str) -> str:
        if not self.hides_days:
            return super()._definition(schema, provider)
        unpartitioned_ddl = replace(self, layout=None)._definition(schema, provider)
        return f"{unpartitioned_ddl} PARTITIONED BY (days({quote_identifier(self.layout.source)}))"

    def _create(self, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(*self.database)}"
        )
        self.spark.sql(self.create_statement(schema))

    def _call(self, procedure: str, *arguments: str) -> str:
        catalog, *namespace = self.database
        table_arg = (
            f"table => {to_sql_literal(quote_identifier(*namespace, self.short_name))}"
        )
        return f"CALL {quote_identifier(catalog)}.system.{procedure}({', '.join([table_arg, *arguments])})"
