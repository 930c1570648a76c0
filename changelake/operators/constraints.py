"""Data quality checks for the source database's constraints, which a data lake does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import (
    from_decimal_text,
    is_decimal_text,
    has_sub_cent_precision,
    sum_decimal_amounts,
)
from changelake.functions.values import is_true
from changelake.operators.keyed import skew_aware_join, union_all
from changelake.operators.reports import explode_entries

# VARCHAR lengths declared in the source database.
CUSTOMER_MAX_LENGTHS = {"email": 255, "first_name": 100, "last_name": 100, "phone": 20}
PRODUCT_MAX_LENGTHS = {"product_name": 255, "category": 100}
ORDER_MAX_LENGTHS = {"status": 50}


def check_primary_key(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Check that ``key`` is non-null and unique, returning one summary row."""
    key_count = F.col("size")
    is_null = F.col(key).isNull()
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("size"))
        .agg(
            F.lit(table_name).alias("table_name"),
            F.zeroifnull(F.sum(key_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_null, key_count))).alias("null_keys"),
            F.count_if(~is_null & (key_count > 1)).alias("repeated_keys"),
            F.zeroifnull(F.sum(F.when(~is_null, key_count - 1))).alias("surplus_rows"),
        )
        .withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))
    )


def find_unique_violations(
    existing: DataFrame, requests: DataFrame, column: str
) -> DataFrame:
    """Return the values of a unique ``column`` that would be duplicated after inserting the requests. Ignores nulls."""
    return (
        union_all(
            [existing.select(column), requests.select(column, "request_id").distinct()]
        )
        .where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count_if(F.col("request_id").isNull()).alias("existing_rows"),
            F.count("request_id").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
        .where(F.col("existing_rows") + F.col("requests") > 1)
    )


def check_not_null(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in a single scan, returning one row per required column."""
    counts = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(name).isNull()).alias(name) for name in columns],
    )
    entries = [
        {
            "column_name": F.lit(name),
            "row_count": F.col("_rows"),
            "null_count": F.col(name),
        }
        for name in columns
    ]
    checks = counts.select(
        F.lit(table_name).alias("table_name"), explode_entries(entries)
    )
    return checks.withColumn("passed", F.col("null_count") == 0)


def check_lengths(
    table_name: str, df: DataFrame, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Count values over the maximum length (in code points) in a single scan, returning one row per column."""
    checks = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(max_length).alias("max_allowed"),
            F.count_if(F.length(name) > max_length).alias("too_long"),
            F.max(F.length(name)).alias("longest"),
        )
        for name, max_length in max_lengths.items()
    ]
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def check_foreign_key(
    rule_name: str, child_df: DataFrame, id_column: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Report child rows whose ``key`` has no matching parent. Null foreign keys are allowed."""
    references = child_df.select(id_column, key).where(F.col(key).isNotNull())
    return skew_aware_join(
        references, parent_df.select(key), [key], "left_anti"
    ).select(
        F.lit(rule_name).alias("rule_name"),
        F.col(id_column).alias("row_id"),
        F.col(key).alias("missing_id"),
    )


def amount_validation_error(text: Column) -> Column:
    """Return the reason ``text`` can't be stored exactly in a money column, or null if it is valid or null."""
    return (
        F.when(~is_decimal_text(text), "not_a_number")
        .when(text.isNotNull() & from_decimal_text(text).isNull(), "out_of_range")
        .when(has_sub_cent_precision(text), "too_precise")
    )


def find_unreconciled_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no line items, an incorrect subtotal, or subtotals that don't sum to the order total."""
    is_subtotal_valid = is_true(
        F.col("subtotal") == F.col("quantity") * F.col("unit_price")
    )
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        sum_decimal_amounts("subtotal").alias("items_total"),
        F.count_if(~is_subtotal_valid).alias("bad_items"),
    )
    return (
        orders.select("order_id", "total_amount")
        .join(item_totals, "order_id", "left")
        .withColumns(
            {
                name: F.zeroifnull(name)
                for name in ("item_count", "items_total", "bad_items")
            }
        )
        .withColumn("difference", F.col("total_amount") - F.col("items_total"))
        .where(
            (F.col("item_count") == 0)
            | (F.col("bad_items") > 0)
            | ~is_true(F.col("difference") == 0)
        )
    )
