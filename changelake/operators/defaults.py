"""The source database's column defaults and helpers for applying them to inserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.schemas import CapturedTable

INSERT_TIME = object()
_TIMESTAMP_DEFAULTS = {"created_at": INSERT_TIME, "updated_at": INSERT_TIME}
# Keyed by table, then column. Unlisted columns default to null.
DEFAULTS = {
    "customers": _TIMESTAMP_DEFAULTS,
    "products": {"stock_quantity": 0, **_TIMESTAMP_DEFAULTS},
    "orders": {"order_date": INSERT_TIME, "status": "pending", **_TIMESTAMP_DEFAULTS},
    "order_items": {"created_at": INSERT_TIME},
}


def get_column_default(
    table: CapturedTable, column: str, inserted_at: Column | datetime
) -> Column:
    """Return the default value used when an insert omits ``column``."""
    default = DEFAULTS[table.name].get(column)
    return F.lit(inserted_at if default is INSERT_TIME else default).cast(
        table.schema[column].dataType
    )


def with_defaults(
    inserts: DataFrame,
    table: CapturedTable,
    inserted_at: Column | datetime,
    *,
    nulls_left_out: bool = False,
) -> DataFrame:
    """Return ``inserts`` with all columns of the table schema, followed by any extra columns.

    Missing columns get their defaults and explicit nulls are preserved. Set ``nulls_left_out`` to apply defaults
    to nulls too, for formats that can't distinguish a null from a missing field.
    """

    def apply_default(name: str) -> Column:
        if name not in inserts.columns:
            return get_column_default(table, name, inserted_at)
        return (
            F.coalesce(name, get_column_default(table, name, inserted_at))
            if nulls_left_out
            else F.col(name)
        )

    extra_columns = [name for name in inserts.columns if name not in table.schema.names]
    return inserts.select(
        *[apply_default(name).alias(name) for name in table.schema.names],
        *extra_columns,
    )
