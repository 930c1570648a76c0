"""DuckDB reference SQL defining the expected results of the maintenance queries."""

from changelake.plans.common_sql import (
    DATA_MESSAGES,
    DUMPED_AT,
    ARRIVAL_ORDER_DESC,
    LOG,
    ORDER_FIELDS,
    SHOP,
    exact_sum,
    live_orders,
    messages,
    row_id,
)

_IS_BEFORE_CUTOFF = "coalesce(event_time < TIMESTAMP '2025-10-25 00:00:00', true)"

DELETE_ORDERS_BY_PREDICATE = " UNION ALL ".join(f"""
    SELECT {number} AS delete_number, count(*) FILTER (goes_in = {number}) AS deleted_rows,
        count(*) FILTER (goes_in > {number}) AS remaining_rows,
        coalesce({exact_sum(f"CASE WHEN goes_in > {number} THEN total_amount END")}, 0) AS remaining_amount
    FROM (
        SELECT *, CASE WHEN status = 'cancelled' THEN 1 WHEN order_id > 3 THEN 2 ELSE 4 END AS goes_in FROM shop_orders
    )
    """ for number in (1, 2, 3))

ERASE_DELETED_CUSTOMERS = f"""
WITH last_messages AS (
    SELECT {row_id("customer_id")} AS customer_id, msg_value FROM {SHOP} WHERE topic = 'shopdb.store.customers'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
), theirs AS (
    SELECT log_id, order_id FROM order_log JOIN last_messages USING (customer_id) WHERE msg_value IS NULL
)
SELECT l.* FROM {LOG} l
ANTI JOIN theirs own ON l.log_id = own.log_id ANTI JOIN theirs shared ON l.order_id = shared.order_id
"""

CHANGE_LOG_RETENTION = f"""
SELECT * FROM {LOG} WHERE NOT {_IS_BEFORE_CUTOFF} OR log_id IN (SELECT log_id FROM {live_orders(_IS_BEFORE_CUTOFF)})
"""

REMOVE_REPLAYED_ROWS = f"""
SELECT *, count(*) OVER same_change AS copies FROM {LOG}
WINDOW same_change AS (PARTITION BY order_id, {ORDER_FIELDS}, operation, event_time)
QUALIFY row_number() OVER (same_change ORDER BY processed_time, log_id) = 1
"""

TOPIC_RETENTION = f"""
SELECT topic, msg_partition, count(DISTINCT msg_offset) FILTER (NOT kept) AS expired_messages,
    count(DISTINCT msg_offset) FILTER (kept) AS kept_messages, min(msg_offset) FILTER (kept) AS first_kept_offset,
    min(msg_time) FILTER (kept) AS oldest_kept_time
FROM (
    SELECT *, msg_time >= {DUMPED_AT} - INTERVAL 7 DAY AS kept FROM {DATA_MESSAGES}
    UNION ALL SELECT *, msg_time >= {DUMPED_AT} - INTERVAL 30 DAY FROM {messages("dead_letters")}
) GROUP BY 1, 2
"""

# Expected total row count across each partition's files in the file inventory.
ROWS_PER_ORDER_DAY = f"SELECT order_date::DATE::VARCHAR AS partition, count(*) AS row_count FROM {LOG} GROUP BY 1"
