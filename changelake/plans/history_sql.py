"""DuckDB reference SQL defining the expected results of the state and history queries."""

from changelake.plans.common_sql import (
    EXPORTED_AT,
    LOG,
    ORDER_FIELDS,
    exact_sum,
    live_orders,
)

_AS_OF_TIMESTAMP = "TIMESTAMP '2025-10-12 15:00:00'"
_TIMESTAMPED_CHANGES = (
    f"(SELECT * FROM {LOG} WHERE order_id IS NOT NULL AND event_time IS NOT NULL)"
)
_HISTORY_WINDOW = (
    "WINDOW history AS (PARTITION BY order_id ORDER BY event_time, log_id)"
)

CURRENT_ORDERS = (
    f"SELECT order_id, {ORDER_FIELDS}, event_time, change_count FROM {live_orders()}"
)

ORDERS_AS_OF = f"""
SELECT 'known_now' AS view_name, order_id, {ORDER_FIELDS}, event_time FROM {live_orders(f"event_time <= {_AS_OF_TIMESTAMP}")}
UNION ALL
SELECT 'known_then', order_id, {ORDER_FIELDS}, event_time
FROM {live_orders(f"event_time <= {_AS_OF_TIMESTAMP} AND processed_time <= {_AS_OF_TIMESTAMP}")}
"""

NET_CHANGES_BETWEEN = f"""
WITH earlier AS (
    SELECT order_id, {ORDER_FIELDS} FROM {live_orders("processed_time < TIMESTAMP '2025-10-25 00:00:00'")}
), later AS (
    SELECT order_id, {ORDER_FIELDS} FROM {live_orders(f"processed_time < {EXPORTED_AT}")}
)
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM earlier) THEN 'update' ELSE 'insert' END AS change_type
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'delete' FROM earlier WHERE order_id NOT IN (SELECT order_id FROM later)
"""

ORDER_HISTORY_VERSIONS = f"""
WITH effective AS (
    SELECT * FROM {_TIMESTAMPED_CHANGES} {_HISTORY_WINDOW}
    QUALIFY operation = 'd' OR lag(operation) OVER history = 'd'
        OR ({ORDER_FIELDS}) IS DISTINCT FROM lag(({ORDER_FIELDS})) OVER history
), closed AS (
    SELECT *, lead(event_time) OVER history AS valid_to FROM effective {_HISTORY_WINDOW}
)
SELECT order_id, {ORDER_FIELDS}, row_number() OVER history AS version, event_time AS valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM closed WHERE operation IS DISTINCT FROM 'd' {_HISTORY_WINDOW}
"""

STATUS_TRANSITIONS = f"""
WITH stays AS (
    SELECT * FROM {_TIMESTAMPED_CHANGES} WHERE status IS NOT NULL AND operation IS DISTINCT FROM 'd' {_HISTORY_WINDOW}
    QUALIFY status IS DISTINCT FROM lag(status) OVER history
), moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER history AS to_status,
        (epoch_us(lead(event_time) OVER history) - epoch_us(event_time)) / 1e6 AS stay
    FROM stays {_HISTORY_WINDOW}
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
    avg(stay) AS avg_seconds, median(stay) AS median_seconds, max(stay) AS max_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

DAILY_STATUS_BACKLOG = f"""
WITH states AS (
    SELECT day::DATE AS snapshot_day, status, total_amount, operation
    FROM generate_series(TIMESTAMP '2025-09-01', TIMESTAMP '2025-10-31', INTERVAL 1 DAY) AS days(day)
    JOIN {_TIMESTAMPED_CHANGES} ON event_time < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY event_time DESC, log_id DESC) = 1
)
SELECT snapshot_day, status, count(*) AS order_count, coalesce({exact_sum("total_amount")}, 0) AS total_amount
FROM states WHERE operation IS DISTINCT FROM 'd' GROUP BY 1, 2
"""
