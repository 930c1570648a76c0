"""DuckDB reference SQL defining the expected output of the streaming jobs once all input is consumed."""

from changelake.plans.common_sql import (
    CHANGES,
    LAST_CHANGES,
    LOG,
    LOG_COLUMNS,
    ORDER_FIELDS,
    SHOP,
    bigint,
    daily_stats,
    exact_sum,
    messages,
    parse_messages,
    row_id,
)

# Excludes processed_time, which depends on when the job runs.
STREAMED_CHANGE_LOG = f"SELECT {LOG_COLUMNS} FROM {CHANGES}"

# Uses exact distinct customer counts, which the streaming job approximates.
EXACT_STREAMED_STATS = daily_stats(CHANGES)

ORDERS_END_TO_END = daily_stats(
    f"(SELECT {ORDER_FIELDS} FROM {LOG} UNION ALL SELECT {ORDER_FIELDS} FROM {CHANGES})"
)

ROUTE_TOPICS_TO_TABLES = f"""
SELECT DISTINCT topic, msg_partition, msg_offset,
    CASE WHEN row_id IS NULL THEN 'unrouted' ELSE split_part(topic, '.', -1) END AS target_table,
    row_id, msg_value IS NULL AS is_delete
FROM (
    SELECT *,
        CASE split_part(topic, '.', -1)
            WHEN 'orders' THEN {row_id("order_id")} WHEN 'customers' THEN {row_id("customer_id")}
            WHEN 'products' THEN {row_id("product_id")} WHEN 'order_items' THEN {row_id("order_item_id")}
        END AS row_id
    FROM {parse_messages("order_flat_topic", "shop_topics")}
)
"""

STREAM_DROP_REDELIVERIES = f"""
SELECT DISTINCT ON (msg_value) order_id, operation, event_time, status, total_amount FROM {CHANGES}
"""

STREAM_UPSERT_ORDERS = f"""
SELECT order_id, {ORDER_FIELDS}, event_time FROM {LAST_CHANGES} WHERE operation IS DISTINCT FROM 'd'
"""

STREAM_CURRENT_REVENUE = f"""
SELECT order_date::DATE AS order_day, status, count(*) AS order_count,
    coalesce({exact_sum("total_amount")}, 0) AS revenue
FROM ({STREAM_UPSERT_ORDERS}) GROUP BY 1, 2
"""

STREAM_STUCK_ORDERS = f"""
SELECT order_id, customer_id, status, event_time AS last_change, event_time + INTERVAL 24 HOUR AS due_time
FROM ({STREAM_UPSERT_ORDERS})
WHERE status IN ('pending', 'processing') AND due_time < (SELECT max(msg_time) FROM {messages("order_topic")})
"""

STREAM_HOURLY_CHANGE_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, operation, count(*) AS change_count,
    count(*) FILTER (msg_time > event_time + INTERVAL 10 MINUTE) AS late_count,
    count(*) FILTER (total_amount < 0) AS negative_amounts, count(*) FILTER (order_date > msg_time) AS future_dates,
    max(epoch_us(msg_time) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM {CHANGES} WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""

STREAM_ORDER_ITEM_JOIN = f"""
WITH lines AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, {bigint("order_item_id")} AS order_item_id,
        {bigint("order_id")} AS order_id, {bigint("product_id")} AS product_id,
        TRY_CAST({bigint("quantity")} AS INT) AS quantity
    FROM {SHOP} WHERE topic = 'shopdb.store.order_items' AND order_item_id IS NOT NULL
), creations AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, after_order_id, customer_id
    FROM {CHANGES} WHERE operation = 'c'
)
SELECT l.msg_partition AS item_partition, l.msg_offset AS item_offset, c.msg_partition AS order_partition,
    c.msg_offset AS order_offset, order_item_id, order_id, product_id, quantity, customer_id
FROM lines l LEFT JOIN creations c ON order_id = after_order_id
    AND c.msg_time BETWEEN l.msg_time - INTERVAL 1 HOUR AND l.msg_time + INTERVAL 1 HOUR
"""
