"""DuckDB SQL equivalents of the queries in :mod:`understudy.queries.integrity`."""

from understudy.queries.tables_sql import (
    ITEM_NUMERIC_COLUMNS,
    FOREIGN_KEYS,
    COMPARISON_SIDES,
    finite_or_null,
    count_where,
    union,
)

_DECLARED_KEYS = {
    "shop_products": ["product_id"],
    "shop_sellers": ["seller_id"],
    "shop_customers": ["customer_id", "customer_unique_id"],
    "shop_geolocation": ["geolocation_zip_code_prefix"],
    "shop_orders": ["order_id"],
    "shop_order_items": ["order_id", "order_item_id"],
    "shop_payments": ["order_id"],
    "shop_reviews": ["review_id", "order_id"],
}

CHECK_BATCH_DATES = """
SELECT file_name, first_date, last_date, (last_date - first_date)::INT AS span_days,
       first_date IS NOT NULL AND (named OR suffix(file_name, 'bootstrap.parquet')) AS passed,
       first_date IS NOT NULL AND named AND first_date = last_date AS all_on_date
FROM (SELECT file_name, min(order_purchase_timestamp)::DATE AS first_date,
             max(order_purchase_timestamp)::DATE AS last_date,
             suffix(file_name, strftime(first_date, '_%Y%m%d.parquet')) AS named
      FROM order_batches GROUP BY file_name)
"""

CHECK_BATCH_CALENDAR = f"""
WITH stored AS (
    SELECT 'order_batches' AS dataset, row_id, batch_date, order_purchase_timestamp::DATE AS day
    FROM order_batches
    UNION ALL
    SELECT 'item_batches', row_id, batch_date, shipping_limit_date::DATE FROM item_batches),
days AS (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
                    AS batch_date FROM stored),
expected AS (SELECT unnest(['order_batches', 'item_batches']) AS dataset, batch_date FROM days)
SELECT dataset, batch_date, count(row_id) AS row_count,
       {count_where("day < batch_date")} AS early_rows,
       {count_where("day > batch_date")} AS late_rows,
       count(row_id) - count(day) AS undated_rows, min(day) AS first_date, max(day) AS last_date,
       CASE WHEN row_count = 0 THEN 'missing' WHEN count(day) = 0 THEN 'undated'
            WHEN early_rows + late_rows > 0 THEN 'off_day' ELSE 'ok' END AS verdict
FROM expected LEFT JOIN stored USING (dataset, batch_date) GROUP BY dataset, batch_date
"""

CHECK_FOREIGN_KEYS = union(
    f"""WITH c AS (SELECT {child_key} AS k FROM {child}), p AS (SELECT {parent_key} AS k FROM {parent})
        SELECT '{child}' AS child_table, '{child_key}' AS child_column, '{parent}' AS parent_table, *,
               child_rows / nullif(parent_rows, 0) AS fanout, orphan_keys = 0 AS passed
        FROM (SELECT (SELECT count(*) FROM c) AS child_rows,
                     (SELECT count(*) FROM p) AS parent_rows,
                     (SELECT count(*) FROM (SELECT DISTINCT k FROM c)) AS child_keys,
                     (SELECT count(*) FROM (SELECT DISTINCT k FROM p)) AS parent_keys,
                     (SELECT count(*) FROM (FROM c EXCEPT FROM p)) AS orphan_keys,
                     (SELECT count(*) FROM c ANTI JOIN p ON c.k IS NOT DISTINCT FROM p.k)
                         AS orphan_rows)"""
    for child, child_key, parent, parent_key in FOREIGN_KEYS
)

CHECK_KEY_COVERAGE = """
WITH g AS (SELECT DISTINCT geolocation_zip_code_prefix FROM shop_geolocation),
c AS (SELECT DISTINCT customer_zip_code_prefix FROM shop_customers)
SELECT *, coalesce(100 * shared_codes / nullif(geolocation_codes, 0), 0) AS coverage_pct,
       CASE WHEN coverage_pct > 90 THEN 'excellent' WHEN coverage_pct > 50 THEN 'partial'
            ELSE 'poor' END AS verdict
FROM (SELECT (SELECT count(*) FROM g) AS geolocation_codes,
             (SELECT count(*) FROM c) AS customer_codes,
             (SELECT count(*) FROM (FROM g INTERSECT FROM c)) AS shared_codes)
"""

CHECK_DECLARED_KEYS = union(
    f"""SELECT '{table}' AS dataset, *, row_count - distinct_keys AS duplicates,
               row_count = distinct_keys AS passed
        FROM (SELECT count(*) AS row_count,
                     (SELECT count(*) FROM (SELECT DISTINCT {", ".join(keys)} FROM {table}))
                         AS distinct_keys,
                     (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM {table})
                                            GROUP BY {", ".join(keys)} HAVING count(*) > 1))
                         AS conflicting_keys,
                     {count_where(" OR ".join(f"{key} IS NULL" for key in keys))} AS null_key_rows
              FROM {table})""" for table, keys in _DECLARED_KEYS.items()
)

CHECK_UNIQUE_KEYS = union(
    f"""SELECT 'shop_{entity}s' AS dataset, count(*) AS row_count,
               count(DISTINCT [{entity}_id]) AS distinct_keys,
               row_count - distinct_keys AS duplicates, row_count = distinct_keys AS passed
        FROM shop_{entity}s"""
    for entity in ("product", "seller", "customer", "order", "review")
)

LIST_DUPLICATE_IDS = """
SELECT * FROM (
    SELECT order_id, count(*) AS batch_rows,
           (SELECT count(*) FROM shop_orders h WHERE h.order_id = b.order_id) AS history_rows,
           min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
           list_sort(list(DISTINCT file_name)) AS file_names
    FROM order_batches b WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE batch_rows > 1 OR history_rows > 0
"""

_ITEMS_WITH_PURCHASE_TIME = """{items} JOIN (SELECT order_id, min(order_purchase_timestamp) AS purchase
                            FROM {orders} GROUP BY order_id) USING (order_id)"""

CHECK_DATE_ORDER = union(
    f"""SELECT '{side}' AS side, '{rule}' AS rule_name, count(*) AS checked_rows,
               {count_where(f"{later} < {earlier}")} AS violations,
               violations / nullif(checked_rows, 0) AS violation_rate
        FROM {source.format(orders=orders, items=items)}
        WHERE {later} IS NOT NULL AND {earlier} IS NOT NULL"""
    for side, orders, items in COMPARISON_SIDES
    for rule, later, earlier, source in (
        (
            "approved_after_purchase",
            "approved_at",
            "order_purchase_timestamp",
            "{orders}",
        ),
        (
            "delivered_after_purchase",
            "delivered_at",
            "order_purchase_timestamp",
            "{orders}",
        ),
        ("delivered_after_approval", "delivered_at", "approved_at", "{orders}"),
        (
            "shipping_after_purchase",
            "shipping_limit_date",
            "purchase",
            _ITEMS_WITH_PURCHASE_TIME,
        ),
    )
)

CHECK_PROFILE_CONFORMANCE = union(
    [
        """SELECT 'order_batches' AS dataset, row_id, 'order_status' AS column_name, batch_date,
              'unseen_category' AS reason
       FROM order_batches ANTI JOIN shop_orders USING (order_status)
       WHERE order_status IS NOT NULL""",
        *(f"""FROM (SELECT 'item_batches', row_id, '{column}', batch_date,
                  CASE WHEN NOT isfinite({column}::DOUBLE) THEN 'not_finite'
                       WHEN {column} < (SELECT min({finite_or_null(column)}) FROM shop_order_items)
                       THEN 'below_min'
                       WHEN {column} > (SELECT max({finite_or_null(column)}) FROM shop_order_items)
                       THEN 'above_max'
                  END AS reason FROM item_batches)
            WHERE reason IS NOT NULL""" for column in ITEM_NUMERIC_COLUMNS),
    ]
)

CHECK_HISTORY_LEAKS = """
SELECT row_id, batch_date, count(*) AS history_rows, count(DISTINCT h.order_id) AS history_orders
FROM item_batches JOIN shop_order_items h USING (product_id, seller_id, price, freight_value)
WHERE isfinite(price) AND isfinite(freight_value) GROUP BY ALL
"""
