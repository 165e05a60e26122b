"""DuckDB reference queries for :mod:`understudy.queries.curation`."""

from understudy.queries.tables_sql import (
    HISTORY_SCHEMAS,
    FOREIGN_KEYS,
    count_where,
    union,
)


def _has_parents(table: str) -> str:
    conditions = [
        f"coalesce({foreign_key} IN (SELECT {parent_key} FROM {parent}), false)"
        for child, foreign_key, parent, parent_key in FOREIGN_KEYS
        if child == table
    ]
    return " AND ".join(conditions) or "true"


def _has_valid_order(table: str) -> str:
    if table not in ("shop_order_items", "shop_payments", "shop_reviews"):
        return "true"
    return f"order_id IN (SELECT order_id FROM shop_orders WHERE {_has_parents('shop_orders')})"


DROP_ORPHANS_BY_LEVEL = union(
    f"""SELECT '{table}' AS dataset, {count_where("NOT linked")} AS direct_orphans,
               {count_where("linked AND NOT stays")} AS cascaded_rows,
               {count_where("linked AND stays")} AS kept_rows
        FROM (SELECT {_has_parents(table)} AS linked, {_has_valid_order(table)} AS stays
              FROM {table})""" for table in HISTORY_SCHEMAS
)

EXTRACT_RELATED_SUBSET = """
WITH customers AS (FROM shop_customers WHERE customer_id IN (
         SELECT customer_id FROM shop_customers WHERE customer_state = 'BQ')),
     orders AS (FROM shop_orders SEMI JOIN customers USING (customer_id)),
     order_items AS (FROM shop_order_items SEMI JOIN orders USING (order_id)),
     payments AS (FROM shop_payments SEMI JOIN orders USING (order_id)),
     reviews AS (FROM shop_reviews SEMI JOIN orders USING (order_id)),
     products AS (FROM shop_products SEMI JOIN order_items USING (product_id)),
     sellers AS (FROM shop_sellers SEMI JOIN order_items USING (seller_id)),
     geolocation AS (FROM shop_geolocation
                     SEMI JOIN customers ON geolocation_zip_code_prefix = customer_zip_code_prefix)
""" + union(
    f"""SELECT '{table}' AS dataset, count(*) AS source_rows,
               (SELECT count(*) FROM {table.removeprefix("shop_")}) AS subset_rows FROM {table}"""
    for table in HISTORY_SCHEMAS
)

MERGE_BATCHES_INTO_HISTORY = """
SELECT * EXCLUDE (row_id, file_name, run_ts),
       CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'updated' ELSE 'inserted' END
           AS action
FROM order_batches WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC, row_id DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM shop_orders ANTI JOIN order_batches USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY delivered_at DESC NULLS LAST, approved_at DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_status DESC NULLS LAST,
             customer_id DESC NULLS LAST, is_gift DESC NULLS LAST) = 1
"""
