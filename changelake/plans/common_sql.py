"""Shared SQL fragments for the DuckDB reference queries that define each query's expected result.

The reference queries read the exports as views of the same name and return timezone-naive UTC timestamps.
"""

ORDER_FIELDS = "customer_id, order_date, status, total_amount, shipping_address"
DECIMAL_TEXT = r"'-?[0-9]+(\.[0-9]+)?'"
EXPORTED_AT = "TIMESTAMP '2025-11-01 00:00:00'"
DUMPED_AT = "TIMESTAMP '2025-11-11 00:00:00'"


def in_utc(table: str, *timestamp_cols: str) -> str:
    replacements = ", ".join(
        f"timezone('UTC', {name}) AS {name}" for name in timestamp_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def is_object(path: str, doc: str = "doc") -> str:
    return f"coalesce(json_type({doc}, '$.{path}') = 'OBJECT', false)"


def text(path: str, doc: str = "doc") -> str:
    return f"json_extract_string({doc}, '$.{path}')"


def bigint(path: str, doc: str = "doc") -> str:
    is_integer = f"json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({text(path, doc)} AS BIGINT) END"


def double(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {text(path)}::DOUBLE END"


def from_millis(millis: str) -> str:
    return f"epoch_ms(CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN {millis} END)"


def money(amount: str, precision: int = 10) -> str:
    decimal_expr = (
        f"TRY_CAST(TRY_CAST({amount} AS DECIMAL(38, 2)) AS DECIMAL({precision}, 2))"
    )
    return (
        f"CASE WHEN regexp_full_match({amount}, {DECIMAL_TEXT}) THEN {decimal_expr} END"
    )


def exact_sum(amount: str) -> str:
    return f"sum(TRY_CAST({amount} AS DECIMAL(20, 2)))::DECIMAL(20, 2)"


def double_sum(amount: str) -> str:
    """Like ``exact_sum``, but use a wider decimal to fit oversized message amounts and return a double."""
    return f"sum(CAST({amount} AS DECIMAL(38, 2)))::DOUBLE"


def differing(left: str, right: str) -> str:
    """Build an expression listing the order fields that differ between two column prefixes."""
    names = ORDER_FIELDS.split(", ")
    cases = [
        f"CASE WHEN {left}{name} IS DISTINCT FROM {right}{name} THEN '{name}' END"
        for name in names
    ]
    return f"concat_ws(',', {', '.join(cases)})"


def messages(*tables: str) -> str:
    columns = "msg_key, msg_value, topic, msg_partition, msg_offset, timezone('UTC', msg_time) AS msg_time"
    return (
        "("
        + " UNION ALL ".join(f"SELECT {columns} FROM {table}" for table in tables)
        + ")"
    )


def parse_messages(*tables: str) -> str:
    """Build a subquery that parses each message's JSON value into ``doc`` and its key into ``key_doc``."""
    return f"""(
        SELECT *, {json_object("try(decode(msg_value))")} AS doc, {json_object("try(decode(msg_key))")} AS key_doc
        FROM {messages(*tables)}
    )"""


def row_id(field: str) -> str:
    """Build an expression that extracts a flat message's ID from its value, or from its key for a tombstone."""
    return f"CASE WHEN msg_value IS NULL THEN {bigint(field, 'key_doc')} ELSE {bigint(field)} END"


def image(prefix: str) -> str:
    """Build a select list of the before or after image's raw fields, aliased as ``<prefix>_<field>``."""
    extractors = {"order_id": bigint, "customer_id": bigint, "order_date": bigint}
    extractors |= {"status": text, "total_amount": double, "shipping_address": text}
    return ", ".join(
        f"{extract(f'{prefix}.{name}')} AS {prefix}_{name}"
        for name, extract in extractors.items()
    )


def with_change_columns(relation: str) -> str:
    """Build a subquery that extracts both row images and the change event columns from ``doc``."""
    return f"""(
        SELECT *,
            coalesce(after_order_id, before_order_id) AS order_id, after_customer_id AS customer_id,
            {from_millis("after_order_date")} AS order_date, after_status AS status,
            after_total_amount AS total_amount, after_shipping_address AS shipping_address,
            {from_millis("ts_ms")} AS event_time
        FROM (
            SELECT *, {image("before")}, {image("after")}, {text("op")} AS operation, {bigint("ts_ms")} AS ts_ms,
                {is_object("before")} AS has_before, {is_object("after")} AS has_after
            FROM {relation}
        )
    )"""


def live_orders(condition: str = "true") -> str:
    """Build a subquery for each order's latest log row matching ``condition``, unless that row is a delete."""
    return f"""(
        SELECT * FROM (
            SELECT *, count(*) OVER (PARTITION BY order_id) AS change_count
            FROM {LOG} WHERE order_id IS NOT NULL AND {condition}
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, log_id DESC) = 1
        ) WHERE operation IS DISTINCT FROM 'd'
    )"""


def daily_stats(relation: str) -> str:
    return f"""
        SELECT date_trunc('day', order_date)::TIMESTAMP AS date, status, count(*) AS order_count,
            {double_sum("total_amount")} AS total_revenue,
            total_revenue / nullif(count(total_amount), 0) AS avg_order_value,
            count(DISTINCT customer_id) AS unique_customers
        FROM {relation} GROUP BY 1, 2
    """


LOG = in_utc("order_log", "order_date", "event_time", "processed_time")
ORDERS = in_utc("shop_orders", "order_date", "created_at", "updated_at")
CUSTOMERS = in_utc("shop_customers", "created_at", "updated_at")
COMMITS = in_utc("consumer_commits", "committed_at")
PAYLOADS = f"(SELECT *, {json_object('payload')} AS doc FROM {in_utc('order_intake', 'received_at')})"

DATA_MESSAGES = messages("order_topic", "order_flat_topic", "shop_topics")
ALL_MESSAGES = messages(
    "order_topic", "order_flat_topic", "shop_topics", "dead_letters"
)
FLAT = parse_messages("order_flat_topic")
SHOP = parse_messages("shop_topics")
ENVELOPES = with_change_columns(parse_messages("order_topic"))
CHANGES = f"(SELECT * FROM {ENVELOPES} WHERE order_id IS NOT NULL)"
LAST_CHANGES = f"""(
    SELECT * FROM {CHANGES} QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY ts_ms DESC NULLS LAST, msg_partition DESC, msg_offset DESC
    ) = 1
)"""
LOG_COLUMNS = """
    order_id, customer_id, date_trunc('second', order_date) AS order_date, status, total_amount, shipping_address,
    operation, date_trunc('second', event_time) AS event_time
"""
LATEST_COMMITS = f"""(
    SELECT * FROM {COMMITS} QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, msg_partition ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)"""
ARRIVAL_ORDER_DESC = "msg_time DESC, msg_partition DESC, msg_offset DESC"
