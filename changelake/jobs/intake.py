"""Insert pending customers and orders into lake tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators.defaults import with_defaults
from changelake.operators.intake import ACCEPTED, assign_ids, validate_order_requests
from changelake.operators.keyed import find_new_rows, first_per_key
from changelake.operators.statistics import order_totals
from changelake.schemas import (
    CAPTURED_CUSTOMERS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    ORDERS,
    REQUEST_ORDER,
    CapturedTable,
)
from changelake.session import materialize, run_concurrently
from changelake.sources.trial_orders import trial_orders
from changelake.storage.edits import insert_if_absent
from changelake.storage.table import Table

logger = logging.getLogger(__name__)

ACCEPTED_ORDERS = "accepted_orders"
REJECTED_ORDERS = "rejected_orders"


@dataclass(frozen=True)
class InsertReport:
    """Counts of distinct requests inserted and skipped."""

    inserted: int
    skipped: int


def insert_rows(
    inserts: DataFrame,
    table: Table,
    captured: CapturedTable,
    inserted_at: datetime | str,
    *,
    nulls_left_out: bool = False,
) -> int:
    """Apply ``with_defaults`` and append without validation. ``inserted_at`` is a timestamp or a column name."""
    if isinstance(inserted_at, datetime):
        return table.append(
            with_defaults(inserts, captured, inserted_at, nulls_left_out=nulls_left_out)
        )
    filled_df = with_defaults(
        inserts, captured, F.col(inserted_at), nulls_left_out=nulls_left_out
    )
    return table.append(
        filled_df
        if inserted_at in captured.schema.names
        else filled_df.drop(inserted_at)
    )


def insert_customers(requests: DataFrame, customers: Table) -> InsertReport:
    """Insert the earliest request for each new customer ID, with defaults applied, and skip the rest."""
    earliest_df = first_per_key(
        requests.where(F.col("customer_id").isNotNull()), ["customer_id"], REQUEST_ORDER
    )
    projected_df = earliest_df.select("customer_id", *CUSTOMER_FIELDS, *REQUEST_ORDER)
    new_rows = with_defaults(
        projected_df, CAPTURED_CUSTOMERS, F.col("received_at")
    ).drop("received_at")
    rows_inserted = insert_if_absent(customers, new_rows, ["customer_id"])
    report = InsertReport(
        rows_inserted, requests.select("request_id").distinct().count() - rows_inserted
    )
    logger.info("%s: %s", customers.name, report)
    return report


def load_orders(
    requests: DataFrame, customers: DataFrame, accepted: Table, rejected: Table
) -> InsertReport:
    """Append orders that satisfy the database constraints, and store the rest raw with their rejection reason.

    Requests already present in either table are not reprocessed.
    """
    for table in (accepted, rejected):
        if not table.is_empty():
            requests = find_new_rows(requests.distinct(), table.read(), ["request_id"])
    validated_df = materialize(validate_order_requests(requests, customers))
    is_accepted = F.col("verdict") == ACCEPTED
    orders = validated_df.where(is_accepted).select(
        "request_id", *ORDER_FIELDS, "created_at", "updated_at"
    )
    rejects = validated_df.where(~is_accepted).select(
        "request_id", "received_at", "payload", "verdict"
    )
    report = InsertReport(
        *run_concurrently(
            accepted.spark,
            lambda: accepted.append(orders),
            lambda: rejected.append(rejects),
        )
    )
    logger.info("%s: %s", accepted.name, report)
    return report


def insert_synthetic_orders(
    customers: DataFrame, orders: Table, now: datetime, seed: int = 0
) -> DataFrame:
    """Append one synthetic order per customer using the table's next IDs, and return the new orders."""
    orders.prepare(ORDERS)
    orders_with_ids = assign_ids(
        trial_orders(customers, now, seed),
        orders.read(),
        "order_id",
        order=["customer_id"],
    )
    new_orders = materialize(orders_with_ids.select(*ORDERS.names))
    added = orders.append(new_orders)
    totals = order_totals(orders.read()).first()
    logger.info(
        "%s: added %d, now %d orders worth %s",
        orders.name,
        added,
        totals.total_orders,
        totals.revenue_text,
    )
    return new_orders
