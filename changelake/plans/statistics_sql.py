"""What the statistics queries must return, in DuckDB's SQL."""

from changelake.plans.common_sql import (
    DUMPED_AT,
    LOG,
    ORDERS,
    SHOP,
    bigint,
    daily_stats,
    exact_sum,
    from_millis,
    live_orders,
    money,
    text,
)

DAILY_ORDER_STATS = daily_stats(LOG)

WRITE_HIDDEN_DAY_PARTITIONS = f"""
SELECT unnest(['orders', 'daily_order_stats']) AS table_name, order_date::DATE AS partition_day,
    unnest([count(*), count(DISTINCT [status])]) AS row_count, {exact_sum("total_amount")}::DECIMAL(20, 2) AS amount
FROM {LOG} GROUP BY partition_day
"""

DAILY_STATS_CURRENT = daily_stats(live_orders())

QUALITY_GATED_PUBLISH = f"""
SELECT order_date::DATE AS order_day, count(*) AS row_count,
    count(*) FILTER (order_id IS NULL OR total_amount < 0 OR order_date > {DUMPED_AT}) AS bad_rows,
    bad_rows * 100 <= row_count AS published,
    CASE WHEN published THEN count(DISTINCT [status]) ELSE 0 END AS stats_rows,
    CASE WHEN published THEN coalesce({exact_sum("total_amount")}, 0) ELSE 0 END::DOUBLE AS published_revenue
FROM {LOG} GROUP BY 1
"""

SOURCE_ORDER_TOTALS = f"""
SELECT count(*) AS total_orders, coalesce({exact_sum("total_amount")}, 0) AS total_revenue,
    format('{{:,.2f}}', total_revenue) AS revenue_text
FROM shop_orders
"""

ORDER_STATS_ROLLUP = f"""
WITH periods AS (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
        unnest([order_date::DATE, date_trunc('month', order_date)::DATE, NULL]) AS period_start
    FROM {ORDERS}
), scopes AS (
    SELECT *, unnest([false, true]) AS all_statuses, unnest([status, NULL]) AS shown_status FROM periods
)
SELECT grain, period_start, all_statuses, shown_status AS status, count(*) AS order_count,
    {exact_sum("total_amount")} AS total_revenue,
    total_revenue::DOUBLE / nullif(count(total_amount), 0) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM scopes GROUP BY 1, 2, 3, 4
"""

ORDER_DETAILS_WIDE = f"""
WITH totals AS (
    SELECT order_id, count(*) AS item_count, sum(quantity)::BIGINT AS units, {exact_sum("subtotal")} AS items_total
    FROM shop_order_items GROUP BY 1
), top_lines AS (
    SELECT order_id, product_id FROM shop_order_items
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY subtotal DESC NULLS LAST, order_item_id) = 1
)
SELECT order_id, order_date, status, total_amount, customer_id, email, coalesce(item_count, 0) AS item_count,
    coalesce(units, 0) AS units, coalesce(items_total, 0) AS items_total,
    product_name AS top_product_name, category AS top_category
FROM {ORDERS}
LEFT JOIN shop_customers USING (customer_id) LEFT JOIN totals USING (order_id)
LEFT JOIN top_lines USING (order_id) LEFT JOIN shop_products USING (product_id)
"""

DAILY_CATEGORY_REVENUE = f"""
SELECT order_date::DATE AS order_day, category, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS unique_customers, sum(quantity)::BIGINT AS units,
    coalesce({exact_sum("subtotal")}, 0) AS revenue
FROM shop_order_items JOIN {ORDERS} USING (order_id) LEFT JOIN shop_products USING (product_id) GROUP BY 1, 2
"""

ITEM_PRICES_AS_OF = f"""
WITH lines AS (
    SELECT {bigint("order_item_id")} AS order_item_id, {bigint("product_id")} AS product_id,
        {from_millis(bigint("created_at"))} AS created_at, {money(text("unit_price"))} AS unit_price
    FROM {SHOP} WHERE topic = 'shopdb.store.order_items' AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY msg_time, msg_partition, msg_offset) = 1
), prices AS (
    SELECT {bigint("product_id")} AS product_id, {from_millis(bigint("updated_at"))} AS updated_at,
        {money(text("price"))} AS price
    FROM {SHOP} WHERE topic = 'shopdb.store.products'
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT l.*, CASE WHEN c.product_id IS NULL THEN p.price ELSE c.price END AS list_price,
    CASE WHEN c.product_id IS NOT NULL THEN 'change' WHEN p.product_id IS NOT NULL THEN 'export' END AS price_source
FROM lines l
ASOF LEFT JOIN prices c ON l.product_id = c.product_id AND l.created_at >= c.updated_at
LEFT JOIN shop_products p ON l.product_id = p.product_id
"""

# The true numbers, which the query estimates.
EXACT_UNIQUE_CUSTOMERS = f"""
WITH visits AS (
    SELECT order_date::DATE AS day, customer_id FROM {LOG} WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT order_day, count(*) FILTER (day = order_day) AS row_count,
    count(DISTINCT customer_id) FILTER (day = order_day) AS customers_1d,
    count(DISTINCT customer_id) FILTER (day > order_day - 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_30d
FROM (SELECT DISTINCT day AS order_day FROM visits) JOIN visits ON day BETWEEN order_day - 29 AND order_day GROUP BY 1
"""
