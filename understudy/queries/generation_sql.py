"""DuckDB SQL equivalents of the reports in :mod:`understudy.queries.generation`.

These queries assume that every historical table has rows, dates and keys.
"""

from understudy.queries.tables_sql import count_where, union

_LEVELS = {
    "shop_products": 0,
    "shop_sellers": 0,
    "shop_customers": 0,
    "shop_geolocation": 1,
    "shop_orders": 1,
    "shop_order_items": 2,
    "shop_payments": 2,
    "shop_reviews": 2,
}
_ROWS_PER_FIVE_ORDERS = {
    "shop_orders": 5,
    "shop_order_items": 10,
    "shop_payments": 5,
    "shop_reviews": 4,
}
_DATE_COLUMNS = {
    "shop_orders": "order_purchase_timestamp",
    "shop_order_items": "shipping_limit_date",
}
_BATCH_TABLES = {"shop_orders": "order_batches", "shop_order_items": "item_batches"}
_TODAY = """(SELECT max(run_ts)::DATE
             FROM (SELECT run_ts FROM order_batches UNION ALL SELECT run_ts FROM item_batches))"""


def _history_end(table: str) -> str:
    return f"(SELECT max({_DATE_COLUMNS.get(table, 'NULL::DATE')})::DATE FROM {table})"


GENERATE_ALL_DATASETS = union(
    f"""SELECT '{table}' AS dataset, {level} AS level, 'success' AS status,
               {_history_end(table)} + 1 AS batch_date, count(*) AS row_count,
               0::BIGINT AS orphan_rows
        FROM {table}""" for table, level in _LEVELS.items()
)

BOOTSTRAP_BACKFILL = (
    union(
        f"""SELECT '{table}' AS dataset, n::INT AS batch_no,
               {_history_end(table)} + n::INT AS batch_date,
               (SELECT {row_count} * ceil(count(*) / 2045)::BIGINT FROM shop_orders) AS row_count,
               0::BIGINT AS off_day_rows, 0::BIGINT AS orphan_rows
        FROM generate_series(1, 409) days(n)"""
        for table, row_count in _ROWS_PER_FIVE_ORDERS.items()
    )
    + "".join(
        f" UNION ALL SELECT '{table}', 1, NULL, count(*), 0, 0 FROM {table}"
        for table in _LEVELS
        if table not in _ROWS_PER_FIVE_ORDERS
    )
)

GENERATION_STATUS = union(
    f"""SELECT '{table}' AS dataset,
               CASE WHEN count(*) > 0 THEN 'active' ELSE 'never_generated' END AS status,
               count(*) AS batch_count, max(batch_date) AS last_batch_date,
               arg_max(n, batch_date) AS last_batch_rows, max(run)::DATE AS last_run_date,
               coalesce(max(run)::DATE != {_TODAY}, true) AS can_generate_today,
               {_history_end(table)} AS history_max_date,
               CASE WHEN {_history_end(table)} IS NOT NULL
                    THEN coalesce(max(batch_date), {_history_end(table)}) + 1 END AS next_batch_date
        FROM (SELECT batch_date, count(*) AS n, max(run_ts) AS run FROM {batch_table} GROUP BY ALL)"""
    for table, batch_table in _BATCH_TABLES.items()
)

GUARD_DAILY_RUN = union(
    f"""WITH calls AS (
            SELECT unnest([1, 2, 3]) AS call_no, count(DISTINCT batch_date) AS batches,
                   count(*) AS n,
                   coalesce(max(run_ts)::DATE < {_TODAY}, true) AS is_due,
                   coalesce(max(batch_date), {_history_end(table)}) AS last_day
            FROM {batch_table})
        SELECT '{table}' AS dataset, call_no,
               CASE WHEN runs THEN 'success' ELSE 'skipped' END AS status,
               CASE WHEN runs THEN last_day + made END AS batch_date,
               batches + made AS stored_batches,
               n + made * (SELECT count(*) FROM {table}) AS stored_rows
        FROM (SELECT *, call_no = 3 OR (call_no = 1 AND is_due) AS runs,
                     is_due::INT + (call_no = 3)::INT AS made FROM calls)"""
    for table, batch_table in _BATCH_TABLES.items()
)

RESUME_STOPPED_RUN = f"""
WITH o AS (SELECT batch_date, count(*) AS n, count(order_id) AS ids FROM order_batches
           GROUP BY ALL),
i AS (SELECT batch_date, count(*) AS n, {count_where("known IS NULL")} AS unlinked
      FROM item_batches
      LEFT JOIN (SELECT DISTINCT batch_date, order_id, true AS known FROM order_batches)
          USING (batch_date, order_id)
      GROUP BY ALL)
SELECT batch_date, coalesce(ids, 0) > 0 AND i.n IS NULL AS resumed, coalesce(o.n, 0) AS order_rows,
       CASE WHEN resumed THEN 2 * o.n ELSE coalesce(i.n, 0) END AS item_rows,
       coalesce(unlinked, 0) AS unlinked_items
FROM o FULL JOIN i USING (batch_date)
"""
