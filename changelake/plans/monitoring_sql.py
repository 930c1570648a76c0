"""DuckDB reference SQL defining the expected results of the monitoring queries."""

from changelake.plans.common_sql import (
    ALL_MESSAGES,
    COMMITS,
    DATA_MESSAGES,
    DUMPED_AT,
    EXPORTED_AT,
    LATEST_COMMITS,
    LOG,
    daily_stats,
    exact_sum,
    in_utc,
    messages,
)


def _header_value_sql(key: str) -> str:
    return f"try(decode([header FOR header IN headers IF header.header_key = '{key}'][-1].header_value))"


def _freshness_sql(table: str, timestamp_col: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, max({timestamp_col}) AS last_update,
            date_diff('second', date_trunc('second', last_update), {EXPORTED_AT}) AS age_seconds,
            coalesce(age_seconds > 3600, true) AS is_stale
        FROM {in_utc(table, timestamp_col)}
    """


HOURLY_MONITORING_RUN = f"""
WITH capture AS (
    SELECT max(msg_time) AS last_message_time,
        coalesce(last_message_time >= {DUMPED_AT} - INTERVAL 1 HOUR, false) AS capture_ok
    FROM {messages("order_topic")}
), lags AS (
    SELECT greatest(max(msg_offset) + 1 - coalesce(max(next_offset), min(msg_offset)), 0) AS behind
    FROM order_topic
    LEFT JOIN (SELECT * FROM {LATEST_COMMITS} WHERE consumer_group = 'lake_writer') USING (topic, msg_partition)
    GROUP BY topic, msg_partition
), findings AS (
    SELECT (SELECT coalesce(sum(behind), 0)::BIGINT FROM lags) AS total_lag,
        (SELECT count(*) FROM ({daily_stats(LOG)})) AS stats_rows,
        coalesce({exact_sum("total_amount")}, 0)::DOUBLE AS stats_revenue,
        count(*) AS log_rows, max(processed_time) AS last_update
    FROM {LOG}
)
SELECT * FROM capture LEFT JOIN findings ON capture_ok
"""

TOPIC_EXTENT = f"""
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
    count(*) AS row_count, count(DISTINCT msg_offset) AS message_count,
    count(DISTINCT msg_offset) FILTER (msg_value IS NULL) AS tombstones,
    coalesce(sum(octet_length(msg_value)) FILTER (copy = 1), 0)::BIGINT AS value_bytes,
    min(msg_time) AS first_time, max(msg_time) AS last_time
FROM (SELECT *, row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) AS copy FROM {ALL_MESSAGES})
GROUP BY 1, 2
"""

TOPIC_PROBE = f"""
SELECT topic, msg_partition, count(*) AS probed, max(msg_offset) AS last_offset,
    count(*) FILTER (regexp_matches(hex(msg_value), '^(..)*' || hex(encode('order_id')))) AS matches
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM {DATA_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) <= 3
) GROUP BY 1, 2
"""

CAPTURE_GAPS = f"""
SELECT topic, msg_time AS gap_start, coalesce(next_time, {DUMPED_AT}) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds, next_time IS NULL AS is_open
FROM (
    SELECT *, lead(msg_time) OVER (PARTITION BY topic ORDER BY msg_time) AS next_time
    FROM {DATA_MESSAGES} WHERE msg_time <= {DUMPED_AT}
) WHERE gap_seconds > 900
"""

OFFSET_GAPS = f"""
SELECT topic, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER offsets - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    msg_time AS time_before, lead(msg_time) OVER offsets AS time_after
FROM {ALL_MESSAGES} WINDOW offsets AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

KEYS_ACROSS_PARTITIONS = f"""
SELECT topic, msg_key, count(DISTINCT msg_partition) AS partitions, min(msg_time) AS first_time,
    max(since) AS last_moved, max(msg_time) AS last_time
FROM (SELECT *, min(msg_time) OVER (PARTITION BY topic, msg_key, msg_partition) AS since FROM {DATA_MESSAGES})
WHERE msg_key IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT msg_partition) > 1
"""

DEAD_LETTER_SUMMARY = f"""
SELECT msg_time::DATE AS error_day, {_header_value_sql("errors.topic")} AS source_topic, {_header_value_sql("errors.stage")} AS stage,
    {_header_value_sql("errors.exception")} AS exception,
    count(DISTINCT (topic, msg_partition, msg_offset)) AS message_count, count(DISTINCT msg_key) AS distinct_keys,
    min(msg_time) AS first_time, max(msg_time) AS last_time
FROM {in_utc("dead_letters", "msg_time")} GROUP BY 1, 2, 3, 4
"""

CONSUMER_LAG = f"""
SELECT consumer_group, topic, msg_partition, next_offset AS committed_offset, max(msg_offset) + 1 AS end_offset,
    greatest(end_offset - coalesce(next_offset, min(msg_offset)), 0) AS offset_lag,
    min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_time
FROM {DATA_MESSAGES}
JOIN (SELECT DISTINCT consumer_group, topic FROM consumer_commits) USING (topic)
LEFT JOIN {LATEST_COMMITS} USING (consumer_group, topic, msg_partition)
GROUP BY 1, 2, 3, 4
"""

CONSUMER_LAG_HISTORY = f"""
WITH lags AS (
    SELECT consumer_group, c.topic, committed_at, greatest(max(msg_offset) + 1 - next_offset, 0) AS behind
    FROM (SELECT DISTINCT * FROM {COMMITS}) c
    LEFT JOIN {DATA_MESSAGES} m ON c.topic = m.topic AND c.msg_partition = m.msg_partition AND msg_time <= committed_at
    GROUP BY consumer_group, c.topic, c.msg_partition, committed_at, next_offset
)
SELECT consumer_group, topic, date_trunc('hour', committed_at) AS hour_start, count(*) AS commit_count,
    max(behind) AS max_lag, avg(behind) AS avg_lag
FROM lags GROUP BY 1, 2, 3
"""

TABLE_FRESHNESS = " UNION ALL ".join(
    [
        _freshness_sql("order_log", "processed_time"),
        _freshness_sql("shop_orders", "updated_at"),
        _freshness_sql("shop_customers", "updated_at"),
        _freshness_sql("shop_products", "updated_at"),
        _freshness_sql("shop_order_items", "created_at"),
    ]
)

INGEST_BATCH_METRICS = f"""
SELECT processed_time, count(*) AS row_count, count(*) FILTER (operation = 'c') AS creates,
    count(*) FILTER (operation = 'u') AS updates, count(*) FILTER (operation = 'd') AS deletes,
    count(*) FILTER (operation = 'r') AS snapshot_reads, count(DISTINCT order_id) AS order_count,
    (epoch_us(processed_time) - epoch_us(min(event_time))) / 1e6 AS max_delay_seconds
FROM {LOG} GROUP BY 1
"""

# Exact values for validating the approximate ingestion latency and hot key queries.
SORTED_INGEST_DELAYS = f"""
SELECT processed_time::DATE AS processed_day,
    list_sort(list((epoch_us(processed_time) - epoch_us(event_time)) / 1e6)) AS delays
FROM {LOG} WHERE event_time IS NOT NULL GROUP BY 1
"""

EXACT_KEY_COUNTS = f"""
SELECT topic, msg_key, count(*) AS key_rows, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_rows
FROM {DATA_MESSAGES} WHERE msg_key IS NOT NULL GROUP BY 1, 2
"""
