"""DuckDB reference SQL for the final results of :mod:`understudy.queries.streams`."""

from understudy.queries.raw_records_sql import SPLIT_RECORDS, matches_type
from understudy.queries.tables_sql import (
    ITEM_NUMERIC_COLUMNS,
    deviation,
    finite_or_null,
    union,
)

STREAM_CONVERT_ORDERS = f"""
WITH {SPLIT_RECORDS}
SELECT record_no, texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_status,
       try_cast(texts[4] AS TIMESTAMP) AS order_purchase_timestamp,
       try_cast(texts[5] AS TIMESTAMP) AS approved_at,
       try_cast(texts[6] AS TIMESTAMP) AS delivered_at,
       try_cast(texts[7] AS BOOLEAN) AS is_gift
FROM split
WHERE file_name = 'orders.csv' AND len(texts) = 7 AND texts[1] IS DISTINCT FROM 'order_id'
  AND {matches_type("texts[4]", "TIMESTAMP")} AND {matches_type("texts[5]", "TIMESTAMP")}
  AND {matches_type("texts[6]", "TIMESTAMP")} AND {matches_type("texts[7]", "BOOLEAN")}
"""

STREAM_BATCH_LEDGER = union(
    f"""SELECT '{table}' AS dataset, batch_date, count(*) AS row_count, max(run_ts) AS last_run_ts,
               min({date_column})::DATE AS first_date, max({date_column})::DATE AS last_date,
               first_date IS NOT DISTINCT FROM batch_date AS passed
        FROM {table} GROUP BY batch_date"""
    for table, date_column in (
        ("order_batches", "order_purchase_timestamp"),
        ("item_batches", "shipping_limit_date"),
    )
)

STREAM_RUNNING_PROFILE = union(
    f"""SELECT '{name}' AS column_name, count(*) AS total_count,
               count(*) - count({name}) AS null_count, null_count / total_count AS null_rate,
               min({finite_or_null(name)}) AS min_value, max({finite_or_null(name)}) AS max_value,
               avg({finite_or_null(name)}) AS mean, {deviation(finite_or_null(name))} AS std
        FROM shop_order_items HAVING count(*) > 0""" for name in ITEM_NUMERIC_COLUMNS
)

STREAM_KEY_POOL = """
SELECT order_id, count(*) AS times_seen, min(batch_date) AS first_batch_date,
       max(batch_date) AS last_batch_date
FROM order_batches WHERE order_id IS NOT NULL GROUP BY order_id
"""

STREAM_ORPHAN_ITEMS = """
SELECT row_id, batch_date, order_id FROM item_batches i
WHERE NOT EXISTS (FROM order_batches o
                  WHERE o.order_id = i.order_id AND i.batch_date - o.batch_date BETWEEN 0 AND 6)
"""

STREAM_DAILY_ORDERS = """
SELECT order_purchase_timestamp::DATE AS purchase_day, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count, row_count - order_count AS duplicates
FROM shop_orders WHERE purchase_day IS NOT NULL GROUP BY purchase_day
"""
