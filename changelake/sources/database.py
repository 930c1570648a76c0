"""Parallel JDBC reads from the operational database. Requires the database's JDBC driver on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.schemas import CapturedTable


@dataclass(frozen=True)
class SourceDatabase:
    """A JDBC source whose tables are read by up to ``connections`` parallel tasks.

    ``properties`` (user, password, etc.) are passed to the connection unchanged. Each task runs its own
    transaction, so a snapshot is consistent only after applying the changes captured since it began.
    """

    url: str
    schema: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    fetch_rows: int = 10_000

    def read(self, spark: SparkSession, table: CapturedTable) -> DataFrame:
        """Read the table and cast it to its declared schema."""
        table_name = f"{self.schema}.{table.name}" if self.schema else table.name
        properties = {"fetchsize": str(self.fetch_rows), **self.properties}
        bounds = spark.read.jdbc(
            self.url, self._range_starts(table_name, table.key), properties=properties
        ).collect()
        predicates = build_range_predicates(
            table.key, sorted(int(row[0]) for row in bounds)[1:]
        )
        df = spark.read.jdbc(
            self.url, table_name, predicates=predicates, properties=properties
        )
        return df.select(
            *[F.col(column.name).cast(column.dataType) for column in table.schema]
        )

    def _range_starts(self, table_name: str, key: str) -> str:
        """Build a subquery for the lower bounds of equal-count ranges. Sequence gaps would skew equal-width ranges."""
        ntile_query = f"SELECT {key}, NTILE({self.connections}) OVER (ORDER BY {key}) AS tile FROM {table_name}"
        return f"(SELECT MIN({key}) AS first_key FROM ({ntile_query}) tiles GROUP BY tile) range_starts"


def build_range_predicates(key: str, boundaries: Sequence[int]) -> list[str]:
    """Build SQL predicates that partition the full range of ``key`` at the sorted ``boundaries``."""
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
    ]
    return [f"{key} < {boundaries[0]}", *inner_predicates, f"{key} >= {boundaries[-1]}"]
