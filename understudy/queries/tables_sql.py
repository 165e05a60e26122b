"""Shared schemas and helpers for the DuckDB reference queries.

These are deliberately independent of the library's settings and expressions, so that a bug in
the library shows up as a result mismatch.
"""

from collections.abc import Iterable
from typing import NamedTuple

HISTORY_SCHEMAS = {
    "shop_customers": """customer_id string; customer_unique_id string;
        customer_zip_code_prefix bigint; customer_city string; customer_state string;
        signup_day date""",
    "shop_sellers": """seller_id string; seller_zip_code string; seller_city string;
        seller_state string; is_active boolean; contract_hash string; seller_rating double""",
    "shop_products": """product_id string; product_sku string; category string; photo_count int;
        weight_g bigint; length_cm int; height_cm int; width_cm int; product_tags array<string>""",
    "shop_geolocation": """geolocation_zip_code_prefix bigint; geolocation_lat double;
        geolocation_lng double; geolocation_city string; geolocation_state string""",
    "shop_orders": """order_id string; customer_id string; order_status string;
        order_purchase_timestamp timestamp_ntz; approved_at timestamp_ntz;
        delivered_at timestamp_ntz; is_gift boolean""",
    "shop_order_items": """order_id string; order_item_id bigint; product_id string;
        seller_id string; shipping_limit_date timestamp_ntz; price double; freight_value double""",
    "shop_payments": """order_id string; payment_sequence int; payment_method string;
        installments int; payment_amount decimal(12,2); transaction_id string; paid string""",
    "shop_reviews": """review_id string; order_id string; review_score int; review_title string;
        review_comment string; created_at timestamp_ntz; answered_at string""",
}

# Child table, child column, parent table, parent column.
FOREIGN_KEYS = [
    (
        "shop_geolocation",
        "geolocation_zip_code_prefix",
        "shop_customers",
        "customer_zip_code_prefix",
    ),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_order_items", "seller_id", "shop_sellers", "seller_id"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
    ("shop_reviews", "order_id", "shop_orders", "order_id"),
]

# Comparison side, orders table, items table.
COMPARISON_SIDES = [
    ("history", "shop_orders", "shop_order_items"),
    ("synthetic", "order_batches", "item_batches"),
]
ITEM_NUMERIC_COLUMNS = ("order_item_id", "price", "freight_value")


class HistoryColumn(NamedTuple):
    table: str
    ordinal: int
    name: str
    type: str

    @property
    def label(self) -> str:
        return f"'{self.table}' AS dataset, '{self.name}' AS column_name"

    @property
    def number(self) -> str:
        is_numeric = self.type in ("int", "bigint", "double") or self.type.startswith(
            "decimal"
        )
        return finite_or_null(self.name) if is_numeric else "NULL::DOUBLE"

    @property
    def text(self) -> str:
        return self.name if self.type == "string" else "NULL::VARCHAR"

    @property
    def time(self) -> str:
        return f"{self.name if self.type in ('date', 'timestamp_ntz') else 'NULL'}::TIMESTAMP"

    @property
    def string_kind(self) -> str:
        """SQL aggregate that classifies a string column. Assumes the table is not empty."""
        return f"""CASE WHEN regexp_matches('{self.name}', '_id|id$')
                          OR 20 * count(DISTINCT {self.name}) > 19 * count({self.name}) THEN 'id'
                        WHEN count(DISTINCT {self.name}) < 100 THEN 'categorical' ELSE 'text' END"""


HISTORY_COLUMNS = [
    HistoryColumn(table, ordinal, *field.split())
    for table, schema in HISTORY_SCHEMAS.items()
    for ordinal, field in enumerate(schema.split(";"), start=1)
]
STRING_COLUMNS = [column for column in HISTORY_COLUMNS if column.type == "string"]


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def deviation(expr: str) -> str:
    return f"CASE WHEN count({expr}) = 1 THEN 0 ELSE stddev_samp({expr}) END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"
