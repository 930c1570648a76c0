"""DuckDB reference SQL defining the expected results of the decoding queries."""

from changelake.plans.common_sql import (
    CHANGES,
    DECIMAL_TEXT,
    ENVELOPES,
    FLAT,
    ARRIVAL_ORDER_DESC,
    bigint,
    differing,
    from_millis,
    money,
    row_id,
    text,
)

DECODE_ENVELOPES = f"""
SELECT DISTINCT msg_partition, msg_offset, operation, event_time,
    before_order_id, before_customer_id, {from_millis("before_order_date")} AS before_order_date,
    before_status, before_total_amount, before_shipping_address,
    after_order_id, after_customer_id, {from_millis("after_order_date")} AS after_order_date,
    after_status, after_total_amount, after_shipping_address
FROM {ENVELOPES} WHERE doc IS NOT NULL
"""

UNWRAP_ENVELOPES = f"""
SELECT DISTINCT msg_partition, msg_offset, msg_value IS NULL AS is_tombstone,
    CASE WHEN msg_value IS NULL THEN {bigint("order_id", "key_doc")} ELSE after_order_id END AS order_id,
    customer_id, after_order_date AS order_date, status, total_amount, shipping_address
FROM {ENVELOPES} WHERE msg_value IS NULL OR has_after
"""

CHANGED_COLUMNS = f"""
SELECT DISTINCT msg_partition, msg_offset, order_id, event_time, {differing("before_", "after_")} AS changed,
    before_status AS old_status, after_status AS new_status,
    round(after_total_amount - before_total_amount, 2) AS amount_delta
FROM {CHANGES} WHERE operation = 'u' AND has_before AND has_after
"""


def _parse_timestamp_sql(column: str) -> str:
    epoch = f"TRY_CAST({column} AS BIGINT)"
    iso_pattern = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z'"
    return f"""
        CASE WHEN regexp_full_match({column}, {iso_pattern}) THEN TRY_CAST(rtrim({column}, 'Z') AS TIMESTAMP)
            WHEN NOT regexp_full_match({column}, '-?[0-9]+') THEN NULL
            WHEN abs({epoch}) < 100000000000000 THEN {from_millis(epoch)}
            WHEN {epoch} BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamp({epoch})
        END AS {column}
    """


DECODE_CONNECTOR_ENCODINGS = f"""
WITH sent AS (
    SELECT DISTINCT msg_partition, msg_offset, {bigint("order_id")} AS order_id, {text("total_amount")} AS amount,
        {text("order_date")} AS order_date, {text("created_at")} AS created_at, {text("updated_at")} AS updated_at
    FROM {FLAT}
), encoded AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount, {DECIMAL_TEXT}) THEN 'decimal'
            WHEN regexp_full_match(amount, '[A-Za-z0-9+/]+={{0,2}}')
                AND octet_length(try(from_base64(amount))) BETWEEN 1 AND 5 THEN 'base64'
        END AS amount_encoding,
        CASE WHEN amount_encoding = 'base64' THEN hex(from_base64(amount)) END AS digits,
        ('0x' || digits)::BIGINT - CASE WHEN digits >= '8' THEN 1::BIGINT << 4 * length(digits) ELSE 0 END AS cents
    FROM sent WHERE order_id IS NOT NULL
)
SELECT msg_partition, msg_offset, order_id,
    coalesce({money("amount", 12)}, (cents * 0.01)::DECIMAL(12, 2)) AS total_amount, amount_encoding,
    {_parse_timestamp_sql("order_date")}, {_parse_timestamp_sql("created_at")}, {_parse_timestamp_sql("updated_at")}
FROM encoded
"""

CURRENT_ORDERS_FROM_FLAT = f"""
SELECT order_id, {bigint("customer_id")} AS customer_id, {text("status")} AS status,
    {money(text("total_amount"))} AS total_amount, {text("shipping_address")} AS shipping_address, msg_time
FROM (
    SELECT *, {row_id("order_id")} AS order_id FROM {FLAT}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
) WHERE order_id IS NOT NULL AND msg_value IS NOT NULL
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_time, {text("after")} AS body, false AS is_flat
    FROM {ENVELOPES} WHERE has_after
    UNION ALL
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_time, doc, true FROM {FLAT} WHERE doc IS NOT NULL
), members AS (
    SELECT *, unnest(json_keys(body)) AS field_name FROM objects
)
SELECT topic, field_name,
    CASE json_type(body, '$."' || field_name || '"')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS json_kind,
    count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    field_name IN ('order_id', 'customer_id', 'order_date', 'status', 'total_amount', 'shipping_address')
        OR (is_flat AND field_name IN ('created_at', 'updated_at')) AS is_declared
FROM members GROUP BY topic, field_name, json_kind, is_flat
"""
