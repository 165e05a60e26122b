"""DuckDB SQL equivalents of the queries in :mod:`understudy.queries.keys`."""

from understudy.queries.tables_sql import STRING_COLUMNS, union

KEY_POOLS = """
SELECT 'order_id' AS key_column, order_id AS key_value, 'synthetic' AS source
FROM order_batches WHERE order_id IS NOT NULL
UNION SELECT 'order_id', order_id, 'history' FROM shop_orders
      WHERE (SELECT count(order_id) FROM order_batches) = 0
UNION SELECT 'customer_id', customer_id, 'history' FROM shop_customers
UNION SELECT 'product_id', product_id, 'history' FROM shop_products
UNION SELECT 'seller_id', seller_id, 'history' FROM shop_sellers
"""

SAMPLE_RECENT_KEYS = """
WITH newest AS (
    SELECT * FROM order_batches WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC, row_id DESC) = 1)
SELECT order_id, row_number() OVER (ORDER BY batch_date DESC, row_id DESC) AS recency_rank,
       batch_date
FROM newest QUALIFY 5 * recency_rank <= 4 * count(*) OVER ()
"""

RELATED_ROWS = """
SELECT product_id, order_id, seller_id, price,
       count(*) OVER (PARTITION BY product_id) AS matching_rows
FROM shop_order_items WHERE product_id IN (SELECT product_id FROM item_batches)
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY order_id, seller_id NULLS FIRST, price NULLS FIRST) = 1
"""

_ID_VALUES = union(
    f"SELECT '{c.table}.{c.name}' AS name, {c.name} AS v FROM {c.table}"
    for c in STRING_COLUMNS
    if c.name.endswith("_id")
)

DISCOVER_FOREIGN_KEYS = f"""
WITH ids AS (SELECT name, v, count(*) AS n FROM ({_ID_VALUES}) WHERE v IS NOT NULL GROUP BY ALL),
sized AS (SELECT *, count(*) OVER own AS keys, sum(n) OVER own AS filled
          FROM ids WINDOW own AS (PARTITION BY name))
SELECT c.name AS child_column, p.name AS parent_column, c.keys AS child_keys, p.keys AS parent_keys,
       count(*) AS shared_keys, count(*) / c.keys AS containment,
       p.keys / p.filled AS parent_uniqueness
FROM sized c JOIN sized p ON c.v = p.v AND c.name != p.name
GROUP BY c.name, p.name, c.keys, p.keys, p.filled
"""
