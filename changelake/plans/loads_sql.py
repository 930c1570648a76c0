"""DuckDB reference SQL defining the expected output of the loads and merges."""

from changelake.plans.common_sql import (
    CHANGES,
    CUSTOMERS,
    ENVELOPES,
    EXPORTED_AT,
    FLAT,
    ARRIVAL_ORDER_DESC,
    LAST_CHANGES,
    LATEST_COMMITS,
    LOG,
    LOG_COLUMNS,
    ORDER_FIELDS,
    ORDERS,
    SHOP,
    bigint,
    from_millis,
    in_utc,
    is_object,
    live_orders,
    money,
    parse_messages,
    row_id,
    text,
    with_change_columns,
)

# All columns except processed_time, which depends on when the job runs.
TYPED_FLAT_ORDERS = f"""
SELECT {bigint("order_id")} AS order_id, {bigint("customer_id")} AS customer_id, {text("order_date")} AS order_date,
    {text("status")} AS status,
    CASE WHEN regexp_matches({text("total_amount")}, '[0-9]') THEN TRY_CAST({text("total_amount")} AS DOUBLE) END
        AS total_amount,
    {text("shipping_address")} AS shipping_address, {text("created_at")} AS created_at,
    {text("updated_at")} AS updated_at
FROM {FLAT} WHERE order_id IS NOT NULL
"""

BATCH_ORDERS_TO_ARCHIVE = f"""
SELECT {bigint("order_id")} AS order_id, {bigint("customer_id")} AS customer_id, {bigint("order_date")} AS order_date,
    {text("status")} AS status, {text("total_amount")} AS total_amount, {text("shipping_address")} AS shipping_address,
    msg_time AS kafka_timestamp, topic
FROM {FLAT}
"""

ARCHIVE_SCHEMA_REPORT = f"""
WITH archive AS ({BATCH_ORDERS_TO_ARCHIVE})
SELECT unnest(range(1, 9))::INT AS position,
    unnest([
        'order_id', 'customer_id', 'order_date', 'status', 'total_amount', 'shipping_address',
        'kafka_timestamp', 'topic'
    ]) AS column_name,
    unnest(['bigint', 'bigint', 'bigint', 'string', 'string', 'string', 'timestamp', 'string']) AS data_type,
    unnest([
        count(order_id), count(customer_id), count(order_date), count(status), count(total_amount),
        count(shipping_address), count(kafka_timestamp), count(topic)
    ]) AS filled_rows,
    count(*) AS row_count
FROM archive
"""

BATCH_READ_FROM_BOOKMARK = f"""
SELECT DISTINCT msg_partition, msg_offset, msg_time, {bigint("order_id")} AS order_id, {text("status")} AS status,
    msg_value IS NULL AS is_tombstone
FROM {FLAT}
LEFT JOIN (SELECT * FROM {LATEST_COMMITS} WHERE consumer_group = 'archiver') USING (topic, msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""

SNAPSHOT_THEN_CHANGES = f"""
SELECT {LOG_COLUMNS}, 'snapshot' AS origin
FROM (
    SELECT * REPLACE (total_amount::DOUBLE AS total_amount), 'r' AS operation, {EXPORTED_AT} AS event_time
    FROM {ORDERS}
)
UNION ALL
SELECT {LOG_COLUMNS}, 'topic' FROM (SELECT DISTINCT * FROM {CHANGES})
"""

_PARSED_FIELDS = {
    "before": "nullif(has_before, false)",
    "after": "nullif(has_after, false)",
    "ts_ms": "ts_ms",
} | {
    f"{row_image}.{field}": f"{row_image}_{field}"
    for row_image in ("before", "after")
    for field in ("order_id", "customer_id", "order_date", "total_amount")
}
_HAS_TYPE_MISMATCH = " OR ".join(
    f"(json_type(doc, '$.{path}') <> 'NULL' AND {parsed_expr} IS NULL)"
    for path, parsed_expr in _PARSED_FIELDS.items()
)

QUARANTINE_BAD_MESSAGES = f"""
SELECT DISTINCT topic, msg_partition, msg_offset, msg_time,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN order_id IS NULL THEN 'missing_key' WHEN {_HAS_TYPE_MISMATCH} THEN 'bad_field'
    END AS reason,
    msg_key, msg_value
FROM {ENVELOPES} WHERE msg_value IS NOT NULL AND reason IS NOT NULL
"""

_UNWRAPPED_DEAD_LETTERS = f"""(
    SELECT * REPLACE (CASE WHEN {is_object("payload")} THEN {text("payload")} ELSE doc END AS doc)
    FROM {parse_messages("dead_letters")}
)"""

DEAD_LETTER_REPLAY = f"""
WITH recovered AS (
    SELECT msg_partition, msg_offset, {LOG_COLUMNS} FROM {with_change_columns(_UNWRAPPED_DEAD_LETTERS)} WHERE order_id IS NOT NULL
)
SELECT * FROM recovered r
WHERE NOT EXISTS (
    SELECT 1 FROM {LOG} l
    WHERE l.order_id = r.order_id AND l.operation IS NOT DISTINCT FROM r.operation
        AND l.event_time IS NOT DISTINCT FROM r.event_time
)
QUALIFY row_number() OVER (PARTITION BY order_id, operation, event_time ORDER BY msg_partition, msg_offset) = 1
"""

MERGE_CHANGES_INTO_ORDERS = f"""
WITH applied AS (
    SELECT c.* FROM {LAST_CHANGES} c LEFT JOIN {ORDERS} o USING (order_id)
    WHERE NOT coalesce(c.event_time < o.updated_at, false)
)
SELECT order_id, customer_id, order_date, status, total_amount::DOUBLE AS total_amount, shipping_address, updated_at
FROM {ORDERS} WHERE order_id NOT IN (SELECT order_id FROM applied)
UNION ALL
SELECT order_id, {ORDER_FIELDS}, event_time FROM applied WHERE operation IS DISTINCT FROM 'd'
"""


def _merge_changes_sql(
    export_table: str, topic: str, key: str, column_exprs: dict[str, str]
) -> str:
    timestamp_cols = [name for name in column_exprs if name.endswith("_at")]
    changed_at = (
        "coalesce(updated_at, msg_time)" if "updated_at" in column_exprs else "msg_time"
    )
    is_stale = (
        "c.changed_at < e.updated_at" if "updated_at" in column_exprs else "false"
    )
    return f"""
        WITH exported AS {in_utc(export_table, *timestamp_cols)}, changes AS (
            SELECT {row_id(key)} AS {key}, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())},
                msg_value IS NULL AS is_delete, {changed_at} AS changed_at
            FROM {SHOP} WHERE topic = '{topic}' AND {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, {ARRIVAL_ORDER_DESC}) = 1
        ), applied AS (
            SELECT c.* FROM changes c LEFT JOIN exported e USING ({key}) WHERE NOT coalesce({is_stale}, false)
        )
        SELECT * FROM exported WHERE {key} NOT IN (SELECT {key} FROM applied)
        UNION ALL
        SELECT * EXCLUDE (is_delete, changed_at) FROM applied WHERE NOT is_delete
    """


MERGE_CHANGES_INTO_PRODUCTS = _merge_changes_sql(
    "shop_products",
    "shopdb.store.products",
    "product_id",
    {
        "product_name": text("product_name"),
        "category": text("category"),
        "price": money(text("price")),
        "stock_quantity": f"TRY_CAST({bigint('stock_quantity')} AS INT)",
        "created_at": from_millis(bigint("created_at")),
        "updated_at": from_millis(bigint("updated_at")),
    },
)

MERGE_CHANGES_INTO_ORDER_ITEMS = _merge_changes_sql(
    "shop_order_items",
    "shopdb.store.order_items",
    "order_item_id",
    {
        "order_id": bigint("order_id"),
        "product_id": bigint("product_id"),
        "quantity": f"TRY_CAST({bigint('quantity')} AS INT)",
        "unit_price": money(text("unit_price")),
        "subtotal": money(text("subtotal")),
        "created_at": from_millis(bigint("created_at")),
    },
)

REPAIR_LOG_FROM_SOURCE = f"""
WITH source AS (
    SELECT order_id, customer_id, date_trunc('second', order_date) AS order_date, status,
        total_amount::DOUBLE AS total_amount, shipping_address
    FROM {ORDERS}
), lake AS (
    SELECT order_id, {ORDER_FIELDS} FROM {live_orders()}
)
SELECT *, {EXPORTED_AT} AS event_time FROM (
    SELECT *, 'r' AS operation FROM (SELECT * FROM source EXCEPT SELECT * FROM lake)
    UNION ALL BY NAME
    SELECT order_id, 'd' AS operation FROM lake WHERE order_id NOT IN (SELECT order_id FROM source)
) ANTI JOIN (SELECT order_id FROM {LOG} WHERE event_time >= {EXPORTED_AT}) USING (order_id)
"""

MERGE_CUSTOMER_HISTORY = f"""
WITH changes AS (
    SELECT customer_id, email, first_name, last_name, phone, updated_at AS valid_from, false AS is_delete, 0 AS turn
    FROM {CUSTOMERS}
    UNION ALL
    SELECT {row_id("customer_id")} AS id, {text("email")}, {text("first_name")}, {text("last_name")}, {text("phone")},
        msg_time, msg_value IS NULL, row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset)
    FROM {SHOP} WHERE topic = 'shopdb.store.customers' AND id IS NOT NULL
), effective AS (
    SELECT * FROM changes WINDOW earlier AS (PARTITION BY customer_id ORDER BY turn)
    QUALIFY is_delete OR coalesce(lag(is_delete) OVER earlier, true)
        OR [email, first_name, last_name, phone]
            IS DISTINCT FROM lag([email, first_name, last_name, phone]) OVER earlier
), closed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY turn) AS valid_to FROM effective
)
SELECT customer_id, email, first_name, last_name, phone,
    row_number() OVER (PARTITION BY customer_id ORDER BY turn) AS version, valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM closed WHERE NOT is_delete
"""
