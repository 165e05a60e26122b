"""DuckDB reference queries for :mod:`understudy.queries.comparisons`."""

from understudy.queries.tables_sql import (
    ITEM_NUMERIC_COLUMNS,
    COMPARISON_SIDES,
    deviation,
    finite_or_null,
    count_where,
    union,
)

PROFILE_BY_BATCH = union(
    f"""WITH h AS (SELECT avg(({column} IS NULL)::INT) AS null_rate, avg({finite_or_null(column)}) AS mean,
                          stddev_samp({finite_or_null(column)}) AS std FROM shop_order_items)
        SELECT batch_date, '{column}' AS column_name, count(*) AS total_count,
               avg(({column} IS NULL)::INT) AS null_rate, avg({finite_or_null(column)}) AS mean,
               {deviation(finite_or_null(column))} AS std, median({finite_or_null(column)}) AS median,
               (SELECT h.null_rate FROM h) AS history_null_rate,
               (avg({finite_or_null(column)}) - (SELECT h.mean FROM h)) / (SELECT nullif(h.std, 0) FROM h)
                   AS mean_shift
        FROM item_batches GROUP BY batch_date"""
    for column in ITEM_NUMERIC_COLUMNS
)

COMPARE_FANOUT = union(f"""SELECT '{side}' AS side, item_count, count(*) AS order_count,
               count(*) / sum(count(*)) OVER () AS order_share
        FROM (SELECT count(i.order_id) AS item_count
              FROM (SELECT DISTINCT order_id FROM {orders_table} WHERE order_id IS NOT NULL) o
              LEFT JOIN {items_table} i ON i.order_id = o.order_id GROUP BY o.order_id)
        GROUP BY item_count""" for side, orders_table, items_table in COMPARISON_SIDES)

COMPARE_DISTRIBUTIONS = union(
    f"""WITH sides AS (SELECT {finite_or_null(column)} AS h, NULL::DOUBLE AS s FROM shop_order_items
                       UNION ALL SELECT NULL, {finite_or_null(column)} FROM item_batches)
        SELECT '{column}' AS column_name, count(h) AS history_count, count(s) AS synthetic_count,
               avg(h) AS history_mean, avg(s) AS synthetic_mean, stddev_samp(h) AS history_std,
               stddev_samp(s) AS synthetic_std, max(abs(gap)) AS ks_distance
        FROM (SELECT *, count(h) OVER upto / nullif(count(h) OVER (), 0)
                        - count(s) OVER upto / nullif(count(s) OVER (), 0) AS gap
              FROM sides WINDOW upto AS (ORDER BY coalesce(h, s)))"""
    for column in ITEM_NUMERIC_COLUMNS
)

COMPARE_CATEGORY_SHARES = union(
    f"""WITH h AS (SELECT {column} AS v, count(*) / sum(count(*)) OVER () AS p FROM {history_table}
                   GROUP BY v),
             s AS (SELECT {column} AS v, count(*) / sum(count(*)) OVER () AS q FROM {synthetic_table} GROUP BY v)
        SELECT '{column}' AS column_name, count(p + q) AS shared_values,
               {count_where("q IS NULL")} AS history_only,
               {count_where("p IS NULL")} AS synthetic_only,
               CASE WHEN count(p) > 0 AND count(q) > 0
                    THEN sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2 END AS total_variation
        FROM h FULL JOIN s ON h.v IS NOT DISTINCT FROM s.v"""
    for column, history_table, synthetic_table in (
        ("order_status", "shop_orders", "order_batches"),
        ("customer_id", "shop_orders", "order_batches"),
        ("product_id", "shop_order_items", "item_batches"),
        ("seller_id", "shop_order_items", "item_batches"),
    )
)

COMPARE_CORRELATIONS = union(
    f"""WITH pairs AS (SELECT {finite_or_null(column_a)} AS x, {finite_or_null(column_b)} AS y
                       FROM {items_table} LEFT JOIN shop_products USING (product_id)
                       WHERE x IS NOT NULL AND y IS NOT NULL)
        SELECT '{side}' AS side, '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS pair_count,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
        FROM (SELECT *, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS rx,
                        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS ry
              FROM pairs)"""
    for side, _, items_table in COMPARISON_SIDES
    for column_a, column_b in (
        ("freight_value", "price"),
        ("freight_value", "weight_g"),
        ("price", "weight_g"),
    )
)
