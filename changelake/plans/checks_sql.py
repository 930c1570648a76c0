"""DuckDB reference queries that define the expected results of the checks."""

from changelake.plans.common_sql import (
    CHANGES,
    DECIMAL_TEXT,
    DUMPED_AT,
    LOG,
    ORDERS,
    PAYLOADS,
    bigint,
    differing,
    exact_sum,
    live_orders,
    money,
    text,
)

_ORDER_REQUESTS = f"""(
    SELECT request_id, {bigint("customer_id")} AS customer_id, {text("total_amount")} AS total_amount,
        {text("status")} AS status
    FROM {PAYLOADS}
)"""


def _column_profile_sql(
    column: str, number: str = "NULL", time: str = "NULL", length: str = "NULL"
) -> str:
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
            count(DISTINCT {column}) AS distinct_count,
            min({number}::DOUBLE) AS min_number, max({number}::DOUBLE) AS max_number,
            min({time}::TIMESTAMP) AS min_time, max({time}::TIMESTAMP) AS max_time, max({length}::BIGINT) AS max_length
        FROM {LOG}
    """


def _primary_key_check_sql(table: str, key: str, condition: str = "true") -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys,
            count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
            count({key}) - count(DISTINCT {key}) AS surplus_rows, null_keys = 0 AND repeated_keys = 0 AS passed
        FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {table} WHERE {condition})
    """


def _not_null_check_sql(table: str, column: str, relation: str = "") -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, null_count = 0 AS passed
        FROM {relation or table}
    """


def _length_check_sql(
    table: str, column: str, max_length: int, relation: str = ""
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {max_length} AS max_allowed,
            count(*) FILTER (length({column}) > {max_length}) AS too_long, max(length({column}))::INT AS longest
        FROM {relation or table}
    """


ORDER_QUALITY_REPORT = f"""
SELECT *, value > 0 AND check_name <> 'total_records' AS is_warning FROM (
    SELECT 'total_records' AS check_name, count(*) AS value FROM order_log
    UNION ALL SELECT 'null_order_ids', count(*) FROM order_log WHERE order_id IS NULL
    UNION ALL SELECT 'negative_amounts', count(*) FROM order_log WHERE total_amount < 0
    UNION ALL SELECT 'future_dates', count(*) FROM {LOG} WHERE order_date > {DUMPED_AT}
    UNION ALL SELECT 'duplicate_orders', count(*) FROM (SELECT 1 FROM order_log GROUP BY order_id HAVING count(*) > 1)
)
"""

DUPLICATE_ORDER_KEYS = f"""
SELECT order_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_changes,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT order_id, event_time, count(*) AS copies FROM {LOG} GROUP BY order_id, event_time, operation)
GROUP BY 1 HAVING row_count > 1
"""

COLUMN_STATISTICS = " UNION ALL ".join(
    [
        _column_profile_sql(name, number=name)
        for name in ("log_id", "order_id", "customer_id", "total_amount")
    ]
    + [
        _column_profile_sql(name, time=name)
        for name in ("order_date", "event_time", "processed_time")
    ]
    + [
        _column_profile_sql(name, length=f"length({name})")
        for name in ("status", "shipping_address", "operation")
    ]
)

CHECK_CHANGE_SEQUENCES = """
SELECT log_id, order_id, operation, previous_log_id,
    CASE WHEN coalesce(operation, '') NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_operation'
        WHEN operation IN ('u', 'd') AND previous_log_id IS NULL THEN 'no_create'
        WHEN operation IN ('u', 'd') AND previous_operation = 'd' THEN 'after_delete'
        WHEN operation = 'c' AND previous_log_id IS NOT NULL AND previous_operation IS DISTINCT FROM 'd'
            THEN 'repeated_create'
    END AS problem
FROM (
    SELECT *, lag(log_id) OVER history AS previous_log_id, lag(operation) OVER history AS previous_operation
    FROM order_log WHERE order_id IS NOT NULL
    WINDOW history AS (PARTITION BY order_id ORDER BY event_time NULLS FIRST, log_id)
) WHERE problem IS NOT NULL
"""

CHECK_BEFORE_IMAGES = f"""
WITH sent_once AS (
    SELECT * FROM {CHANGES} QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY msg_partition, msg_offset) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms NULLS FIRST, msg_partition, msg_offset) AS turn
    FROM sent_once
)
SELECT c.msg_partition, c.msg_offset, c.order_id, p.msg_partition AS previous_partition,
    p.msg_offset AS previous_offset, {differing("c.before_", "p.after_")} AS differing
FROM numbered c JOIN numbered p ON c.order_id = p.order_id AND c.turn = p.turn + 1
WHERE c.operation = 'u' AND c.has_before AND p.has_after AND differing <> ''
"""

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    [
        _primary_key_check_sql("shop_customers", "customer_id"),
        _primary_key_check_sql("shop_products", "product_id"),
        _primary_key_check_sql("shop_orders", "order_id"),
        _primary_key_check_sql("shop_order_items", "order_item_id"),
        _primary_key_check_sql("customer_intake", "customer_id"),
        _primary_key_check_sql("order_log", "order_id", "operation = 'c'"),
    ]
)

CHECK_UNIQUE_EMAILS = """
SELECT email, coalesce(stored, 0) AS existing_rows, coalesce(waiting, 0) AS requests, first_request_id
FROM (SELECT email, count(*) AS stored FROM shop_customers GROUP BY 1)
FULL JOIN (
    SELECT email, count(DISTINCT request_id) AS waiting, min(request_id) AS first_request_id
    FROM customer_intake GROUP BY 1
) USING (email)
WHERE email IS NOT NULL AND existing_rows + requests > 1
"""

CHECK_REQUIRED_FIELDS = " UNION ALL ".join(
    [
        _not_null_check_sql("customer_intake", "email"),
        _not_null_check_sql("shop_products", "product_name"),
        _not_null_check_sql("shop_order_items", "quantity"),
        _not_null_check_sql("shop_orders", "customer_id"),
        _not_null_check_sql("shop_orders", "total_amount"),
        _not_null_check_sql("order_intake", "customer_id", _ORDER_REQUESTS),
        _not_null_check_sql("order_intake", "total_amount", _ORDER_REQUESTS),
    ]
)

CHECK_FOREIGN_KEYS = """
SELECT * FROM (
    SELECT 'order_customer' AS rule_name, order_id AS row_id, customer_id AS missing_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'item_order', order_item_id, order_id FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', order_item_id, product_id FROM shop_order_items ANTI JOIN shop_products USING (product_id)
) WHERE missing_id IS NOT NULL
"""

CHECK_TEXT_LENGTHS = " UNION ALL ".join(
    [
        _length_check_sql("customer_intake", "email", 255),
        _length_check_sql("customer_intake", "first_name", 100),
        _length_check_sql("customer_intake", "last_name", 100),
        _length_check_sql("customer_intake", "phone", 20),
        _length_check_sql("shop_products", "product_name", 255),
        _length_check_sql("shop_products", "category", 100),
        _length_check_sql("order_intake", "status", 50, _ORDER_REQUESTS),
    ]
)

CHECK_DECIMAL_AMOUNTS = f"""
SELECT DISTINCT request_id, total_amount AS amount_text,
    CASE WHEN NOT regexp_full_match(total_amount, {DECIMAL_TEXT}) THEN 'not_a_number'
        WHEN {money("total_amount")} IS NULL THEN 'out_of_range'
        WHEN length(rtrim(split_part(total_amount, '.', 2), '0')) > 2 THEN 'too_precise'
    END AS problem
FROM {_ORDER_REQUESTS} WHERE total_amount IS NOT NULL AND problem IS NOT NULL
"""

CHECK_ORDER_TOTALS = f"""
SELECT order_id, total_amount, count(order_item_id) AS item_count, coalesce({exact_sum("subtotal")}, 0) AS items_total,
    count(order_item_id) FILTER (NOT coalesce(subtotal = quantity * unit_price::DECIMAL(28, 2), false)) AS bad_items,
    total_amount - items_total AS difference
FROM shop_orders LEFT JOIN shop_order_items USING (order_id) GROUP BY 1, 2
HAVING item_count = 0 OR bad_items > 0 OR difference IS DISTINCT FROM 0
"""

RECONCILE_DAILY_TOTALS = f"""
WITH source AS (
    SELECT order_date::DATE AS day, count(*) AS n, {exact_sum("total_amount")} AS revenue FROM {ORDERS} GROUP BY 1
), lake AS (
    SELECT order_date::DATE AS day, count(*) AS n, {exact_sum("total_amount")} AS revenue
    FROM {live_orders()} GROUP BY 1
)
SELECT coalesce(s.day, l.day) AS order_day, coalesce(s.n, 0) AS source_orders, coalesce(l.n, 0) AS lake_orders,
    coalesce(s.revenue, 0) AS source_revenue, coalesce(l.revenue, 0) AS lake_revenue,
    source_orders = lake_orders AND source_revenue = lake_revenue AS matches
FROM source s FULL JOIN lake l ON s.day IS NOT DISTINCT FROM l.day
"""

_NORMALIZED_COLUMNS = "* REPLACE (date_trunc('second', order_date) AS order_date, total_amount::DECIMAL(20, 2) AS total_amount)"

RECONCILE_ORDER_ROWS = f"""
SELECT order_id,
    CASE WHEN l.order_id IS NULL THEN 'missing_in_lake' WHEN s.order_id IS NULL THEN 'missing_in_source'
        ELSE 'different' END AS problem,
    CASE WHEN problem = 'different' THEN {differing("s.", "l.")} END AS differing
FROM (SELECT {_NORMALIZED_COLUMNS} FROM {ORDERS}) s FULL JOIN (SELECT {_NORMALIZED_COLUMNS} FROM {live_orders()}) l USING (order_id)
WHERE differing IS DISTINCT FROM ''
"""
