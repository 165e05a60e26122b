"""DuckDB reference SQL for :mod:`understudy.queries.storage`."""

READ_ITEM_PRICES = "SELECT order_id, order_item_id, price FROM shop_order_items"

REWRITE_REVIEWS = "SELECT * FROM shop_reviews"

SPLIT_ORDERS_BY_DAY = """
SELECT * REPLACE (strftime(batch_date, 'shop_orders_synthetic_%Y%m%d.parquet') AS file_name)
FROM order_batches
"""
