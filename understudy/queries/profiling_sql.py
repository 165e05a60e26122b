"""DuckDB reference SQL for :mod:`understudy.queries.profiling`."""

from understudy.queries.tables_sql import (
    HISTORY_COLUMNS,
    HISTORY_SCHEMAS,
    STRING_COLUMNS,
    HistoryColumn,
    deviation,
    count_where,
    union,
)

_ISO_TEXT = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def _nearest_rank(expr: str, quantile: float) -> str:
    index = f"floor({quantile} * (count({expr}) - 1) + 0.5)::BIGINT + 1"
    return f"list({expr} ORDER BY {expr} NULLS LAST)[{index}]"


def _distinct_with_null(column: HistoryColumn) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {column.name} FROM {column.table}))"


def _kind(column: HistoryColumn) -> str:
    if column.type == "string":
        return f"CASE WHEN count(*) = 0 THEN 'unknown' ELSE {column.string_kind} END"
    return f"""CASE WHEN count({column.number}) > 0 THEN 'numeric'
                    WHEN count({column.time}) > 0 THEN 'datetime'
                    WHEN count(*) > 0 AND '{column.type}' = 'boolean' THEN 'boolean'
                    ELSE 'unknown' END"""


def _count_for_type(column: HistoryColumn, data_type: str, count: str) -> str:
    if column.type != data_type:
        return "NULL::BIGINT"
    return f"CASE WHEN count(*) > 0 THEN {count} END"


TABLE_SHAPE = union(
    f"""SELECT {c.label}, {c.ordinal} AS ordinal, '{c.type}' AS data_type, count(*) AS row_count,
               {len(HISTORY_SCHEMAS[c.table].split(";"))} AS column_count
        FROM {c.table}"""
    for c in HISTORY_COLUMNS
)

NULL_COUNTS = union(
    f"SELECT {c.label}, count(*) - count({c.name}) AS null_count FROM {c.table}"
    for c in HISTORY_COLUMNS
)

DISTINCT_COUNTS = union(
    f"SELECT {c.label}, {_distinct_with_null(c)} AS distinct_count"
    for c in HISTORY_COLUMNS
)

PREVIEW_SELLERS = "SELECT * FROM shop_sellers ORDER BY seller_id LIMIT 20"

PREVIEW_FILES = """
SELECT * EXCLUDE (batch_date, run_ts),
       (row_number() OVER (PARTITION BY file_name ORDER BY row_id))::INT AS row_no
FROM order_batches QUALIFY row_no <= 20
"""

EXPLORE_TABLES = union(
    f"""SELECT {c.label}, {c.ordinal} AS ordinal, '{c.type}' AS data_type, count(*) AS row_count,
               count(*) - count({c.name}) AS null_count, {_distinct_with_null(c)} AS distinct_count,
               avg({c.number}) AS mean, stddev_samp({c.number}) AS std,
               min({c.number}) AS min_number, {_nearest_rank(c.number, 0.25)} AS q25,
               {_nearest_rank(c.number, 0.5)} AS q50, {_nearest_rank(c.number, 0.75)} AS q75,
               max({c.number}) AS max_number, min({c.text}) AS min_text, max({c.text}) AS max_text,
               min({c.time}) AS min_ts, max({c.time}) AS max_ts
        FROM {c.table}"""
    for c in HISTORY_COLUMNS
    if c.table in ("shop_customers", "shop_order_items", "shop_reviews")
)

PROFILE_HISTORY = union(
    f"""SELECT {c.label}, {_kind(c)} AS kind, count(*) AS total_count,
               count(*) - count({c.name}) AS null_count,
               coalesce(null_count / nullif(total_count, 0), 1) AS null_rate,
               min({c.number}) AS min_value, max({c.number}) AS max_value, avg({c.number}) AS mean,
               {deviation(c.number)} AS std, quantile_cont({c.number}, 0.5) AS median,
               {_nearest_rank(c.number, 0.25)} AS q25, {_nearest_rank(c.number, 0.75)} AS q75,
               {_count_for_type(c, "string", f"count(DISTINCT {c.name})")} AS n_unique,
               min({c.time}) AS min_ts, max({c.time}) AS max_ts,
               date_sub('day', min_ts, max_ts) AS range_days,
               {_count_for_type(c, "boolean", count_where(c.name))} AS true_count,
               true_count / nullif(total_count, 0) AS true_rate
        FROM {c.table}""" for c in HISTORY_COLUMNS
)


def _select_profile_fields(fields: str, condition: str) -> str:
    return f"SELECT dataset, column_name, {fields} FROM ({PROFILE_HISTORY}) WHERE {condition}"


PROFILE_NULLS = _select_profile_fields("total_count, null_count, null_rate", "true")
PROFILE_NUMERIC = _select_profile_fields(
    "min_value, max_value, mean, std", "kind = 'numeric'"
)
PROFILE_QUANTILES = _select_profile_fields("median, q25, q75", "kind = 'numeric'")
PROFILE_DATETIME = _select_profile_fields(
    "min_ts, max_ts, range_days", "kind = 'datetime'"
)
PROFILE_BOOLEAN = _select_profile_fields("true_count, true_rate", "kind = 'boolean'")
CLASSIFY_STRINGS = _select_profile_fields(
    "kind, n_unique", "kind IN ('id', 'categorical', 'text')"
)

# The choice of sample values is arbitrary, so these two queries exclude them.
ID_COLUMN_MEASURES = union(
    f"""SELECT {c.label}, count(*) AS n_unique, coalesce(min(length(v)), 0) AS min_length,
               coalesce(max(length(v)), 0) AS max_length, coalesce(avg(length(v)), 0) AS avg_length
        FROM (SELECT DISTINCT {c.name} AS v FROM {c.table} WHERE v IS NOT NULL)
        HAVING (SELECT {_kind(c)} FROM {c.table}) = 'id'"""
    for c in STRING_COLUMNS
)

TEXT_COLUMN_MEASURES = union(
    f"""SELECT {c.label}, count(DISTINCT {c.name}) AS n_unique, avg(length({c.name})) AS avg_length
        FROM {c.table} HAVING {c.string_kind} = 'text'"""
    for c in STRING_COLUMNS
)

PROFILE_CATEGORIES = union(
    f"""SELECT {c.label}, {c.name} AS category_value, count(*) AS row_count,
               count(*) OVER () AS n_unique
        FROM {c.table}
        WHERE {c.name} IS NOT NULL AND (SELECT {c.string_kind} FROM {c.table}) = 'categorical'
        GROUP BY {c.name}""" for c in STRING_COLUMNS
)

PROFILE_LOOKBACK_WINDOW = union(
    f"""SELECT {c.label}, max({date_column})::DATE - 4 AS window_start, count(*) AS total_count,
               count(*) - count({c.name}) AS null_count, count(DISTINCT {c.name}) AS n_unique,
               min({c.number}) AS min_value, max({c.number}) AS max_value, avg({c.number}) AS mean,
               {deviation(c.number)} AS std
        FROM {table} WHERE {date_column}::DATE > (SELECT max({date_column})::DATE - 5 FROM {table})
        HAVING count(*) > 0"""
    for table, date_column in (
        ("shop_orders", "order_purchase_timestamp"),
        ("shop_order_items", "shipping_limit_date"),
    )
    for c in HISTORY_COLUMNS
    if c.table == table
)

ORDERS_IN_LOOKBACK = """
SELECT * FROM shop_orders
QUALIFY order_purchase_timestamp::DATE > (max(order_purchase_timestamp) OVER ())::DATE - 5
"""

LATEST_DATES = f"""
SELECT 'shop_reviews' AS dataset, 'answered_at' AS column_name, max(day) AS max_date,
       count(answered_at) - count(day) AS unreadable_count
FROM (SELECT answered_at, CASE WHEN regexp_full_match(answered_at, '{_ISO_TEXT}')
                               THEN try_cast(answered_at[:10] AS DATE) END AS day
      FROM shop_reviews)
UNION ALL SELECT 'shop_orders', 'order_purchase_timestamp', max(order_purchase_timestamp)::DATE, 0
          FROM shop_orders
UNION ALL SELECT 'shop_order_items', 'shipping_limit_date', max(shipping_limit_date)::DATE, 0
          FROM shop_order_items
UNION ALL SELECT 'shop_customers', 'signup_day', max(signup_day), 0 FROM shop_customers
"""
