"""Copies of the test tables with edge-case rows that still conform to their schemas.

All data corruption here is synthetic and exists only for testing.
"""

from pathlib import Path

from tests.support import open_duckdb

_EDGE_CASE_NUMBERS = "['NaN'::DOUBLE, 'inf', '-inf', '-0.0', 0, NULL, -5, 1e7]"
_EDGE_CASE_STRINGS = (
    """['', ' ', NULL, 'it''s', '${env:HOME}', 'a\\b', 'É ', 'é', '\U0001f600', '￮']"""
)
_EDGE_CASE_POSTAL_CODES = (
    "[999, 1000, 2500, 99999, 100000, 9999999, 45000123, 100000000, -45000]"
)
_EDGE_CASE_TIMESTAMPS = (
    "[NULL, TIMESTAMP '2024-03-10 02:30:00', '1969-12-31 23:59:59.5']"
)
_EDGE_CASE_ISO_STRINGS = """['2031-02-30', '2030-01-01T25:00:00', ' 2029-01-01', '2028-01-01' || chr(10),
    '2027-1-1', '2026-12-31T23:59:59.123-03:00', '2027-01-01Z']"""
_EDGE_CASE_POSTAL_STRINGS = """['20040-020', '01310-100', '01310', '+1310', '1310' || chr(10), '1.310', '',
    '88 010', '00000000000000000000001310', '99999999999999999999999', '١٣١٠']"""


def _inject_edge_cases(column: str, values: str) -> str:
    """Return SQL that replaces about one in eight values with an edge case."""
    hash_expr = f"hash(n, '{column}')"
    edge_case_expr = f"{values}[({hash_expr} // 8 % len({values}))::INT + 1]"
    return f"if({hash_expr} % 8 = 0, {edge_case_expr}, {column}) AS {column}"


def _inject_key_skew(column: str, table: str, else_expr: str | None = None) -> str:
    """Return SQL that assigns a single hot key to a third of the rows."""
    return f"if(n % 3 = 0, (SELECT min({column}) FROM {table}), {else_expr or column}) AS {column}"


def _inject_nulls(column: str) -> str:
    return f"if(hash(n, '{column}') % 10 = 0, NULL, {column})"


_ITEM_CORRUPTIONS = [
    _inject_key_skew("seller_id", "shop_sellers", _inject_nulls("seller_id")),
    _inject_edge_cases("product_id", _EDGE_CASE_STRINGS),
    _inject_edge_cases("price", _EDGE_CASE_NUMBERS),
    _inject_edge_cases("freight_value", _EDGE_CASE_NUMBERS),
    _inject_edge_cases("shipping_limit_date", _EDGE_CASE_TIMESTAMPS),
]
_ORDER_CORRUPTIONS = [
    _inject_key_skew("customer_id", "shop_customers", _inject_nulls("customer_id")),
    _inject_edge_cases("order_status", _EDGE_CASE_STRINGS),
    _inject_edge_cases("order_purchase_timestamp", _EDGE_CASE_TIMESTAMPS),
]
_CORRUPTIONS_BY_TABLE = {
    "shop_customers": [
        _inject_edge_cases(
            "customer_zip_code_prefix", f"({_EDGE_CASE_POSTAL_CODES} || [NULL])"
        ),
        _inject_edge_cases("customer_unique_id", _EDGE_CASE_STRINGS),
        _inject_edge_cases("customer_state", f"({_EDGE_CASE_STRINGS} || ['BQ'])"),
    ],
    "shop_sellers": [
        f"{_EDGE_CASE_POSTAL_STRINGS}[n % 14] AS seller_zip_code",
        "NULL::BOOLEAN AS is_active",
    ],
    "shop_products": [
        _inject_edge_cases("weight_g", "[0, NULL, -1]"),
        "NULL::VARCHAR AS category",
    ],
    "shop_geolocation": [
        _inject_edge_cases("geolocation_zip_code_prefix", _EDGE_CASE_POSTAL_CODES),
        _inject_edge_cases("geolocation_lat", _EDGE_CASE_NUMBERS),
        _inject_edge_cases("geolocation_lng", _EDGE_CASE_NUMBERS),
        _inject_edge_cases("geolocation_city", _EDGE_CASE_STRINGS),
        _inject_edge_cases("geolocation_state", _EDGE_CASE_STRINGS),
    ],
    "shop_orders": _ORDER_CORRUPTIONS,
    "shop_order_items": [
        _inject_key_skew("order_id", "shop_orders"),
        *_ITEM_CORRUPTIONS,
    ],
    "shop_payments": [
        _inject_edge_cases("payment_method", _EDGE_CASE_STRINGS),
        "7 AS installments",
    ],
    "shop_reviews": [
        _inject_edge_cases("answered_at", _EDGE_CASE_ISO_STRINGS),
        _inject_edge_cases("order_id", _EDGE_CASE_STRINGS),
    ],
    "order_batches": [
        _inject_key_skew("order_id", "shop_orders", _inject_nulls("order_id")),
        *_ORDER_CORRUPTIONS,
    ],
    "item_batches": [
        _inject_key_skew("order_id", "shop_orders", _inject_nulls("order_id")),
        *_ITEM_CORRUPTIONS,
    ],
}
_TABLES_WITH_DUPLICATES = (
    "customers",
    "geolocation",
    "orders",
    "order_items",
    "payments",
    "reviews",
)
_UNCHANGED_TABLES = ("postal_regions", "lineitem")

_EDGE_CASE_CSV_FILES = {
    "edge cases.csv": [
        'whole,"wi,de",real,flag,day,time,empty,""',
        '007,9223372036854775808,1e3,TRUE,2024-02-29,2024-03-10 02:30:00,,"a""\r\nb"',
        '"-1",1,-2.50,false,2023-02-29,2024-01-01 24:00:00,,""',
    ],
    "one_column.csv": ["only", "", '"\n"', '"\n"', " 1"],
    "bad_header.csv": ['a,"b', "1,2"],
    "bad_records.csv": ["a,b", "", '1,2"', '"1"x,2', "1,2,", "1\r,2", "1,2"],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write tables with NaN, infinities, edge-case strings and codes, duplicates and key skew."""
    connection = open_duckdb(source_dir)
    table_queries = {name: f"FROM {name}" for name in _UNCHANGED_TABLES}
    for name, corruptions in _CORRUPTIONS_BY_TABLE.items():
        source = f"SELECT *, row_number() OVER () AS n FROM {name}"
        if name.removeprefix("shop_") in _TABLES_WITH_DUPLICATES:
            source = f"{source} UNION ALL {source} QUALIFY n % 9 = 0"
        table_queries[name] = (
            f"SELECT * EXCLUDE (n) REPLACE ({', '.join(corruptions)}) FROM ({source})"
        )
    connection.execute("CREATE TABLE records AS FROM raw_csv_records")
    connection.executemany(
        "INSERT INTO records VALUES (?, ?, ?)",
        [
            (name, 5 + 3 * index, record)
            for name, records in _EDGE_CASE_CSV_FILES.items()
            for index, record in enumerate(records)
        ],
    )
    table_queries["raw_csv_records"] = "FROM records ORDER BY hash(record_text)"
    for name, query in table_queries.items():
        connection.execute(f"COPY ({query}) TO '{target_dir / name}.parquet'")


def write_empty_tables(
    source_dir: str, target_dir: Path, *tables_to_empty: str
) -> None:
    """Copy the tables, emptying the named ones (default: all) except the static postal_regions."""
    connection = open_duckdb(source_dir)
    names = [*_CORRUPTIONS_BY_TABLE, *_UNCHANGED_TABLES, "raw_csv_records"]
    for name in names:
        keep_rows = name == "postal_regions" or name not in (tables_to_empty or names)
        connection.execute(
            f"COPY (FROM {name} WHERE {keep_rows}) TO '{target_dir / name}.parquet'"
        )
