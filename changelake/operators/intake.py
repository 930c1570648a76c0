"""Apply the database's insert semantics in bulk: defaults, generated ids and constraint checks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import from_decimal_text
from changelake.functions.times import from_epoch_millis
from changelake.operators.constraints import ORDER_MAX_LENGTHS, amount_validation_error
from changelake.operators.defaults import get_column_default
from changelake.operators.json_objects import parse_object
from changelake.operators.keyed import skew_aware_join
from changelake.operators.reports import create_literal_df
from changelake.schemas import (
    CAPTURED_ORDERS,
    ORDER_PAYLOAD,
    REQUEST_ORDER,
    select_fields,
)
from changelake.session import materialize

ACCEPTED = "accepted"


def extract_payload_fields(requests: DataFrame, *field_names: str) -> DataFrame:
    """Return ``request_id`` and the given payload fields. Fields that can't be parsed are null."""
    return parse_object(
        requests, F.col("payload"), select_fields(ORDER_PAYLOAD, *field_names)
    ).select("request_id", "doc.*")


def find_inexact_amounts(requests: DataFrame) -> DataFrame:
    """Return the requests whose amount can't be stored exactly in a money column, with the reason."""
    amount = F.col("total_amount")
    return (
        extract_payload_fields(requests, "total_amount")
        .select(
            "request_id",
            amount.alias("amount_text"),
            amount_validation_error(amount).alias("problem"),
        )
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def with_order_columns(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, then add ``is_readable`` and the order columns with defaults applied.

    Defaults apply only to fields missing from the payload; explicit nulls are preserved.
    """
    return (
        parse_object(requests.distinct(), F.col("payload"), ORDER_PAYLOAD)
        .withColumns(
            {
                "is_readable": F.col("doc").isNotNull(),
                "customer_id": F.col("doc.customer_id"),
                "order_date": _default_if_missing(
                    "order_date", from_epoch_millis(F.col("doc.order_date"))
                ),
                "status": _default_if_missing("status", F.col("doc.status")),
                "total_amount": F.col("doc.total_amount"),
                "shipping_address": F.col("doc.shipping_address"),
                "created_at": _default_value("created_at"),
                "updated_at": _default_value("updated_at"),
            }
        )
        .drop("doc", "has_unfit_field")
    )


def _default_value(name: str) -> Column:
    return get_column_default(CAPTURED_ORDERS, name, F.col("received_at"))


def _default_if_missing(name: str, value: Column) -> Column:
    # A JSON key appears verbatim unless it uses Unicode escapes, so a substring check avoids parsing most rows.
    may_have_field = F.col("payload").contains(name) | F.col("payload").contains("\\u")
    has_field = may_have_field & F.array_contains(F.json_object_keys("payload"), name)
    return F.coalesce(value, F.when(~has_field, _default_value(name)))


def validate_order_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``with_order_columns`` output with a typed amount and a ``verdict``: accepted or the first failed rule."""
    known_customers = customers.select("customer_id", F.lit(True).alias("is_known"))
    amount = from_decimal_text(F.col("total_amount"))
    validation_result = (
        F.when(~F.col("is_readable"), "malformed")
        .when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("total_amount").isNull(), "missing_amount")
        .when(amount.isNull(), "bad_amount")
        .when(F.length("status") > ORDER_MAX_LENGTHS["status"], "long_status")
        .when(F.col("is_known").isNull(), "unknown_customer")
        .otherwise(ACCEPTED)
    )
    return (
        skew_aware_join(
            with_order_columns(requests),
            known_customers,
            ["customer_id"],
            "left",
            costly_rows=True,
        )
        .withColumns({"verdict": validation_result, "total_amount": amount})
        .drop("is_known", "is_readable")
    )


def assign_ids(
    df: DataFrame,
    existing: DataFrame,
    id_column: str,
    order: Sequence[str] = REQUEST_ORDER,
) -> DataFrame:
    """Assign consecutive ids to distinct rows sorted by ``order``, starting after the maximum existing id.

    Rows are numbered within each sorted partition, and cumulative partition sizes give each partition's first id.
    """
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    position_columns = {
        "_task": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    numbered = materialize(df.distinct().sort(*order).withColumns(position_columns))
    partition_stats = sorted(
        numbered.groupBy("_task").agg(F.min("_number"), F.count("*")).collect()
    )
    first_ids = accumulate((size for _, _, size in partition_stats), initial=max_id + 1)
    offsets = [
        (partition, first_id - first_number)
        for (partition, first_number, _), first_id in zip(partition_stats, first_ids)
    ]
    with_offsets = skew_aware_join(
        numbered,
        create_literal_df(df.sparkSession, offsets, "_task int, _shift bigint"),
        ["_task"],
    )
    return with_offsets.select(
        *df.columns, (F.col("_number") + F.col("_shift")).alias(id_column)
    )
