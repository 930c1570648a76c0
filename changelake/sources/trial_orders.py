"""Synthetic orders for exercising a test environment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.schemas import MONEY

# Possible values for a synthetic order's status, amount in cents and address number.
TRIAL_STATUSES = ("pending", "processing", "shipped", "delivered")
TRIAL_CENTS = range(1_000, 100_001)
TRIAL_ADDRESS_NUMBERS = range(1, 1_001)


def trial_orders(customers: DataFrame, placed_at: datetime, seed: int = 0) -> DataFrame:
    """Generate one synthetic order per customer, without assigning an order ID.

    Values are derived by hashing the customer ID and the seed, so task retries produce identical rows.
    """

    def sample(salt: str, values: range) -> Column:
        return values.start + F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "customer_id"), F.lit(len(values))
        )

    return customers.select(
        "customer_id",
        F.get(
            F.lit(list(TRIAL_STATUSES)),
            sample("status", range(len(TRIAL_STATUSES))).cast("int"),
        ).alias("status"),
        (sample("amount", TRIAL_CENTS) / 100).cast(MONEY).alias("total_amount"),
        F.concat_ws(
            " ", F.lit("Test Address"), sample("address", TRIAL_ADDRESS_NUMBERS)
        ).alias("shipping_address"),
        *[
            F.lit(placed_at).alias(name)
            for name in ("order_date", "created_at", "updated_at")
        ],
    )
