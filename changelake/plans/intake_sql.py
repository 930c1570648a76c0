"""DuckDB reference SQL defining the expected results of the intake queries."""

from changelake.plans.common_sql import (
    DUMPED_AT,
    PAYLOADS,
    bigint,
    from_millis,
    in_utc,
    money,
    text,
)

INSERT_CUSTOMERS_IF_ABSENT = """
SELECT customer_id, email, first_name, last_name, phone, NULL::BIGINT AS request_id FROM shop_customers
UNION ALL
SELECT customer_id, email, first_name, last_name, phone, request_id FROM customer_intake
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at, request_id) = 1
"""

APPLY_ORDER_DEFAULTS = f"""
SELECT DISTINCT request_id, {bigint("customer_id")} AS customer_id,
    CASE WHEN json_exists(doc, '$.order_date') THEN {from_millis(bigint("order_date"))}
        ELSE received_at END AS order_date,
    CASE WHEN json_exists(doc, '$.status') THEN {text("status")} ELSE 'pending' END AS status,
    {text("total_amount")} AS total_amount, {text("shipping_address")} AS shipping_address,
    received_at AS created_at, received_at AS updated_at
FROM {PAYLOADS} WHERE doc IS NOT NULL
"""

INSERT_WITH_TABLE_DEFAULTS = f"""
SELECT DISTINCT 'customers' AS table_name, request_id AS source_id, NULL::INT AS stock_quantity,
    received_at AS created_at, received_at AS updated_at
FROM {in_utc("customer_intake", "received_at")}
UNION ALL
SELECT 'products', product_id, coalesce(stock_quantity, 0),
    coalesce(created_at, {DUMPED_AT}), coalesce(updated_at, {DUMPED_AT})
FROM {in_utc("shop_products", "created_at", "updated_at")}
UNION ALL
SELECT 'order_items', order_item_id, NULL, coalesce(created_at, {DUMPED_AT}), NULL
FROM {in_utc("shop_order_items", "created_at")}
"""

ASSIGN_ORDER_IDS = f"""
SELECT request_id, received_at,
    row_number() OVER (ORDER BY received_at, request_id)
        + (SELECT coalesce(max(order_id), 0) FROM shop_orders) AS order_id
FROM (SELECT DISTINCT request_id, received_at FROM {PAYLOADS})
"""

VALIDATED_ORDER_LOAD = f"""
WITH decided AS (
    SELECT request_id, customer_id, status, {money("total_amount")} AS amount,
        CASE WHEN created_at IS NULL THEN 'malformed' WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN total_amount IS NULL THEN 'missing_amount' WHEN amount IS NULL THEN 'bad_amount'
            WHEN length(status) > 50 THEN 'long_status'
            WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer'
            ELSE 'accepted'
        END AS verdict
    FROM (SELECT DISTINCT request_id FROM order_intake) LEFT JOIN ({APPLY_ORDER_DEFAULTS}) USING (request_id)
)
SELECT request_id, verdict, CASE WHEN verdict = 'accepted' THEN customer_id END AS customer_id,
    CASE WHEN verdict = 'accepted' THEN amount END AS total_amount,
    CASE WHEN verdict = 'accepted' THEN status END AS status
FROM decided
"""
