"""Joint model of the eight marketplace tables, used to generate complete orders.

The model is a chain of conditional frequency tables, so each sampled value is consistent with
those sampled before it::

    postal code, city, state, account age
    postal code (or state, if the code has no known coordinates) -> coordinates
    state -> status, gift, hour, approval, shipping and delivery lags, item and payment counts
    state, basket size -> seller state, product category
    seller state, category -> product, seller
    product -> price
    weight, price, whether seller and customer share a state -> freight
    amount due -> payment method, installments, paid
    status, weeks until delivery -> review score, review and answer lags
    review score -> title, comment

The model is fitted on all historical rows. Invalid values, such as a negative price or a delivery
before the purchase, are treated as null. Sampled prices and freight values are jittered so that
generated items do not reproduce real sales.

Generated customers and orders are keyed by row number; full IDs appear only in the output tables.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.ids import IdSpec
from understudy.functions.numbers import is_finite, round_to_decimals
from understudy.functions.sql import (
    aggregate,
    ident,
    idents,
    literal,
    union_all,
    with_columns,
)
from understudy.operators.columns import Tables
from understudy.operators.frequencies import Frequencies
from understudy.operators.geolocation import (
    VALID_COORDINATES_EXPR,
    standardise_geolocation,
)
from understudy.operators.joins import lookup_join
from understudy.operators.ordering import expand_ranges
from understudy.operators.synthesize import generate_row_numbers
from understudy.session import map_concurrently
from understudy.settings import Catalog
from understudy.sources.scratch import pin

ORDER_TIME_COLUMNS = ("order_purchase_timestamp", "approved_at", "delivered_at")

# Log-scale standard deviation of the multiplicative noise applied to amounts.
JITTER = 0.05

_PURCHASE_TIME_COLUMN = ORDER_TIME_COLUMNS[0]
_SHIPPING_LIMIT_COLUMN = "shipping_limit_date"
_LAGGED_TIME_COLUMNS = (*ORDER_TIME_COLUMNS[1:], _SHIPPING_LIMIT_COLUMN)
_ZIP_CODE_COLUMN = "customer_zip_code_prefix"
_ADDRESS_COLUMNS = (_ZIP_CODE_COLUMN, "customer_city", "customer_state")
_AREAS_EXPR = "explode(array(string(code), state)) AS area"
_UNSAMPLED_COLUMNS = ("order_id", "customer_state", _PURCHASE_TIME_COLUMN)
_PAYMENT_COLUMNS = ["payment_method", "installments", "paid"]
_REVIEW_COLUMNS = ["review_score", "review_lag", "answer_lag"]
_MONEY_TYPE = "decimal(18,2)"
_BASKET_SIZE_EXPR = "least(item_count, 3) AS basket"
_DELIVERY_WEEKS_EXPR = """CASE WHEN delivered_at_lag IS NOT NULL
    THEN least(extract(DAY FROM delivered_at_lag) DIV 7, 4) END AS delivery_weeks"""
_FULFILLED_AT_EXPR = (
    f"coalesce({_PURCHASE_TIME_COLUMN} + delivered_at_lag, {_PURCHASE_TIME_COLUMN})"
)
_FREIGHT_CLASS_EXPRS = {
    "weight_band": "floor(2 * log2(weight_g))",
    "price_band": "floor(log2(price))",
    "is_local": "seller_state = customer_state",
}
# Links whose conditioning values are sampled from the same rows as their frequency counts.
_AS_COUNTED = ("offer", "price", "freight", "wording")

_pin = partial(pin, dense=True)


@dataclass(frozen=True)
class MarketplaceModel:
    """Deduplicated products and sellers, plus a frequency table for each link in the chain."""

    products: DataFrame
    sellers: DataFrame
    located_codes: DataFrame
    persons_per_account: float
    links: dict[str, Frequencies]

    @classmethod
    def learn(cls, tables: Tables) -> "MarketplaceModel":
        customers = tables["customers"]
        points = _build_jittered_points(tables)
        spark = customers.sparkSession
        products, sellers, located_codes, orders = map_concurrently(
            spark,
            _pin,
            [
                _deduplicate_by_id(tables["products"], "product_id"),
                _deduplicate_by_id(tables["sellers"], "seller_id"),
                points.selectExpr(
                    f"code AS {_ZIP_CODE_COLUMN}", "string(code) AS area"
                ).distinct(),
                _enrich_orders(tables),
            ],
        )
        last_signup, persons_per_account = customers.selectExpr(
            "max(signup_day)",
            "try_divide(count(DISTINCT customer_unique_id), count(DISTINCT customer_id))",
        ).first()
        age_expr = f"datediff({literal(last_signup)}, signup_day) AS age"
        items = _pin(_enrich_order_items(tables, orders, products, sellers))
        offer_keys = ["seller_state", "category"]
        # Each link is specified as (source DataFrame, conditioning columns, sampled columns).
        link_specs = {
            "account": (customers, [], [*_ADDRESS_COLUMNS, age_expr]),
            "point": (points.selectExpr("*", _AREAS_EXPR), ["area"], ["lat", "lng"]),
            "order": (
                orders,
                ["customer_state"],
                [f"* EXCEPT ({idents(_UNSAMPLED_COLUMNS)})"],
            ),
            "taste": (items, ["customer_state", "basket"], offer_keys),
            "offer": (items, offer_keys, ["product_id", "seller_id", "weight_g"]),
            "price": (items, ["product_id"], ["price"]),
            "freight": (items, list(_FREIGHT_CLASS_EXPRS), ["freight_value"]),
            "payment": (
                _with_amount_band(tables["payments"]),
                ["band"],
                _PAYMENT_COLUMNS,
            ),
            "review": (
                _enrich_reviews(tables, orders),
                ["order_status", "delivery_weeks"],
                _REVIEW_COLUMNS,
            ),
            "wording": (
                tables["reviews"],
                ["review_score"],
                ["review_title", "review_comment"],
            ),
        }

        def count_frequencies(
            link_spec: tuple[DataFrame, list[str], list[str]],
        ) -> Frequencies:
            df, condition_columns, sampled_columns = link_spec
            return Frequencies.of(
                df.selectExpr(*condition_columns, *sampled_columns), condition_columns
            )

        links = dict(
            zip(
                link_specs,
                map_concurrently(spark, count_frequencies, link_specs.values()),
            )
        )
        return cls(
            products,
            sellers,
            located_codes,
            min(persons_per_account or 1.0, 1.0),
            links,
        )

    def generate(
        self,
        spark: SparkSession,
        order_count: int,
        customer_count: int,
        day: date,
        seed: int = DEFAULT_SEED,
    ) -> dict[str, DataFrame]:
        """Generate all eight tables for one day of orders by new customers.

        The tables have the same columns as the historical data. Products and sellers are the
        historical records referenced by the generated items. An order's payments, if any, sum to
        the non-null amounts of its items.
        """
        draws = Draws.of(seed, "row_no").within("marketplace", str(day))
        customers = _pin(
            self._customers(generate_row_numbers(spark, customer_count), day, draws)
        )
        customer_no_expr = f"{draws.below(max(1, customer_count), 'buyer')} + 1"
        order_keys_df = with_columns(
            generate_row_numbers(spark, order_count), customer_no=customer_no_expr
        )
        orders = _pin(self._orders(order_keys_df, customers, day, draws))
        items = _pin(self._items_of(orders, draws))
        location_columns = (_ZIP_CODE_COLUMN, "lat", "lng", *_ADDRESS_COLUMNS[1:])
        geolocation_exprs = (
            f"{name} AS geolocation_{name.removeprefix('customer_')}"
            for name in location_columns
        )
        person_no_expr = f"ceil(customer_no * {literal(self.persons_per_account)})"
        person_id = _aliased_id_expr("customer_unique_id", draws, person_no_expr)
        customer_id = _aliased_id_expr("customer_id", draws, "customer_no")
        order_id = _aliased_id_expr("order_id", draws)
        order_exprs = (
            order_id,
            customer_id,
            "order_status",
            *ORDER_TIME_COLUMNS,
            "is_gift",
        )
        return {
            "customers": customers.selectExpr(
                customer_id, person_id, *_ADDRESS_COLUMNS, "signup_day"
            ),
            "geolocation": customers.selectExpr(*geolocation_exprs),
            "products": self.products.join(
                items.select("product_id").distinct(), "product_id"
            ),
            "sellers": self.sellers.join(
                items.select("seller_id").distinct(), "seller_id"
            ),
            "orders": orders.selectExpr(*order_exprs),
            "order_items": items.selectExpr(order_id, "* EXCEPT (row_no)"),
            "payments": self._payments_of(orders, items, draws),
            "reviews": self._reviews_of(orders, draws),
        }

    def _draw(self, df: DataFrame, draws: Draws, *links: str) -> DataFrame:
        for link in links:
            df = self.links[link].draw(
                df, draws.within(link), as_counted=link in _AS_COUNTED
            )
        return df

    def _customers(self, df: DataFrame, day: date, draws: Draws) -> DataFrame:
        accounts = _pin(self._draw(df, draws, "account"))
        joined_df = lookup_join(
            accounts, self.located_codes, [_ZIP_CODE_COLUMN], "left"
        )
        areas = with_columns(joined_df, area="coalesce(area, customer_state)")
        return self._draw(areas, draws, "point").selectExpr(
            "row_no AS customer_no",
            *_ADDRESS_COLUMNS,
            f"date_sub({literal(day)}, age) AS signup_day",
            "lat",
            "lng",
        )

    def _orders(
        self, df: DataFrame, customers: DataFrame, day: date, draws: Draws
    ) -> DataFrame:
        customer_states = customers.select("customer_no", "customer_state")
        sampled_df = self._draw(
            df.join(customer_states, "customer_no", "left"), draws, "order"
        )
        second_of_day = (
            f"3600 * coalesce(purchase_hour, 12) + {draws.below(3600, 'purchase')}"
        )
        purchase_time = f"timestampadd(SECOND, {second_of_day}, cast({literal(day)} AS timestamp_ntz))"
        return sampled_df.selectExpr(
            "*",
            f"{purchase_time} AS {_PURCHASE_TIME_COLUMN}",
            *(
                f"{purchase_time} + {name}_lag AS {name}"
                for name in _LAGGED_TIME_COLUMNS
            ),
        )

    def _items_of(self, orders: DataFrame, draws: Draws) -> DataFrame:
        baskets = orders.selectExpr(
            "row_no",
            "customer_state",
            _SHIPPING_LIMIT_COLUMN,
            "item_count",
            _BASKET_SIZE_EXPR,
        )
        items = expand_ranges(baskets, "1", "item_count", "order_item_id")
        item_draws = draws.keyed_by(_id_expr("order_id", draws), "order_item_id")
        priced_items = with_columns(
            self._draw(items, item_draws, "taste", "offer", "price"),
            **_FREIGHT_CLASS_EXPRS,
        )

        def jitter_expr(column: str) -> str:
            scaled_expr = f"{column} * exp({JITTER}D * {item_draws.normal(column)})"
            return f"{round_to_decimals(scaled_expr, 2)} AS {column}"

        return self._draw(priced_items, item_draws, "freight").selectExpr(
            "row_no",
            "order_item_id",
            "product_id",
            "seller_id",
            _SHIPPING_LIMIT_COLUMN,
            jitter_expr("price"),
            jitter_expr("freight_value"),
        )

    def _payments_of(
        self, orders: DataFrame, items: DataFrame, draws: Draws
    ) -> DataFrame:
        item_cents = (
            "coalesce(rint(price * 100), 0) + coalesce(rint(freight_value * 100), 0)"
        )
        totals = aggregate(items, ["row_no"], f"sum({item_cents}) AS total")
        amounts_due = orders.join(totals, "row_no", "left").selectExpr(
            "row_no", "payment_count", "try_cast(coalesce(total, 0) AS bigint) AS cents"
        )
        # Split the total evenly, allocating any remaining cents to the first payments.
        payment_cents = (
            "cents DIV payment_count + int(payment_sequence <= cents % payment_count)"
        )
        payments = expand_ranges(
            amounts_due, "1", "payment_count", "payment_sequence"
        ).selectExpr(
            _aliased_id_expr("order_id", draws),
            "int(payment_sequence) AS payment_sequence",
            f"try_cast(({payment_cents}) * 0.01 AS {_MONEY_TYPE}) AS payment_amount",
        )
        keys = ("order_id", "payment_sequence")
        return self._draw(
            _with_amount_band(payments), draws.keyed_by(*keys), "payment"
        ).selectExpr(
            *keys,
            "payment_method",
            "installments",
            "payment_amount",
            _aliased_id_expr(
                "transaction_id", draws, f"xxhash64({idents(keys)})", "uuid"
            ),
            "paid",
        )

    def _reviews_of(self, orders: DataFrame, draws: Draws) -> DataFrame:
        reviewed_orders = orders.filter("is_reviewed").selectExpr(
            "*", _DELIVERY_WEEKS_EXPR
        )
        return self._draw(reviewed_orders, draws, "review", "wording").selectExpr(
            _aliased_id_expr("review_id", draws),
            _aliased_id_expr("order_id", draws),
            "review_score",
            "review_title",
            "review_comment",
            f"{_FULFILLED_AT_EXPR} + review_lag AS created_at",
            "replace(string(created_at + answer_lag), ' ', 'T') AS answered_at",
        )


def summarise_orders(tables: Tables) -> DataFrame:
    """Return one row per generated order with its customer, review, and item and payment totals."""
    items = aggregate(
        tables["order_items"],
        ["order_id"],
        "count(*) AS item_count",
        "min(if(order_item_id = 1, product_id, NULL)) AS first_product_id",
        "min(if(order_item_id = 1, seller_id, NULL)) AS first_seller_id",
        f"min({_SHIPPING_LIMIT_COLUMN}) AS {_SHIPPING_LIMIT_COLUMN}",
        f"{round_to_decimals('sum(price)', 2)} AS price_total",
        f"{round_to_decimals('sum(freight_value)', 2)} AS freight_total",
    )
    payments = aggregate(
        tables["payments"],
        ["order_id"],
        "count(*) AS payment_count",
        "min_by(payment_method, payment_sequence) AS first_payment_method",
        "min_by(installments, payment_sequence) AS first_installments",
        "double(sum(payment_amount)) AS paid_total",
    )
    orders = tables["orders"].join(tables["customers"], "customer_id", "left")
    for child_df in (
        items,
        payments,
        tables["reviews"].withColumnRenamed("created_at", "reviewed_at"),
    ):
        orders = orders.join(child_df, "order_id", "left")
    return orders.fillna(
        0, ["item_count", "payment_count", "price_total", "freight_total"]
    )


def _aliased_id_expr(
    name: str, draws: Draws, number_expr: str = "row_no", pattern: str = "hash32"
) -> str:
    return f"{_id_expr(name, draws, number_expr, pattern)} AS {name}"


def _id_expr(
    name: str, draws: Draws, number_expr: str = "row_no", pattern: str = "hash32"
) -> str:
    return IdSpec(pattern, draws.salt(name)).mint(number_expr)


def _deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    non_null_df = df.filter(f"{id_column} IS NOT NULL")
    value_columns = idents(df.drop(id_column).columns)
    deduplicated_df = aggregate(
        non_null_df, [id_column], f"max(struct({value_columns})) AS own"
    )
    return deduplicated_df.select(id_column, "own.*").select(*map(ident, df.columns))


def _build_jittered_points(tables: Tables) -> DataFrame:
    """Return the valid observed coordinates of each postal code, rounded to about a kilometre."""
    locations = standardise_geolocation(
        tables["geolocation"], Catalog.marketplace()["geolocation"].places
    )
    rounded_exprs = (
        f"{round_to_decimals(axis, 2)} AS {axis}" for axis in ("lat", "lng")
    )
    return locations.filter(VALID_COORDINATES_EXPR).selectExpr(
        "code", "state", *rounded_exprs
    )


def _enrich_orders(tables: Tables) -> DataFrame:
    """Return one row per order with its customer's state, time lags and child table aggregates."""
    child_dfs = [
        tables["order_items"].selectExpr(
            "order_id", "'item' AS kind", _SHIPPING_LIMIT_COLUMN
        ),
        tables["payments"].selectExpr(
            "order_id", "'payment' AS kind", f"NULL AS {_SHIPPING_LIMIT_COLUMN}"
        ),
        tables["reviews"].selectExpr(
            "order_id", "'review' AS kind", f"NULL AS {_SHIPPING_LIMIT_COLUMN}"
        ),
    ]
    counts_df = aggregate(
        union_all(child_dfs),
        ["order_id"],
        "count_if(kind = 'item') AS items",
        f"min({_SHIPPING_LIMIT_COLUMN}) AS {_SHIPPING_LIMIT_COLUMN}",
        "count_if(kind = 'payment') AS payments",
        "count_if(kind = 'review') AS reviews",
    )
    customer_states = _deduplicate_by_id(
        tables["customers"].select("customer_id", "customer_state"), "customer_id"
    )
    orders = _deduplicate_by_id(tables["orders"], "order_id").join(
        counts_df, "order_id", "left"
    )
    orders = lookup_join(
        orders, customer_states, ["customer_id"], "left", keys_like=tables["orders"]
    )
    valid_delivered_at = "if(delivered_at < approved_at, NULL, delivered_at)"
    return orders.selectExpr(
        *_UNSAMPLED_COLUMNS,
        "order_status",
        "is_gift",
        f"hour({_PURCHASE_TIME_COLUMN}) AS purchase_hour",
        f"{_lag('approved_at', _PURCHASE_TIME_COLUMN)} AS approved_at_lag",
        f"{_lag(valid_delivered_at, _PURCHASE_TIME_COLUMN)} AS delivered_at_lag",
        f"{_lag(_SHIPPING_LIMIT_COLUMN, _PURCHASE_TIME_COLUMN)} AS {_SHIPPING_LIMIT_COLUMN}_lag",
        "coalesce(items, 0) AS item_count",
        "coalesce(payments, 0) AS payment_count",
        "coalesce(reviews, 0) > 0 AS is_reviewed",
    )


def _enrich_order_items(
    tables: Tables, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Join items to their order, product and seller attributes. Unmatched IDs become null."""
    enriched_df = items = tables["order_items"]
    for parent_df in (
        orders.selectExpr("order_id", "customer_state", _BASKET_SIZE_EXPR),
        products.selectExpr(
            "product_id", "product_id AS product", "category", "weight_g"
        ),
        sellers.selectExpr("seller_id", "seller_id AS seller", "seller_state"),
    ):
        enriched_df = lookup_join(
            enriched_df, parent_df, parent_df.columns[:1], "left", keys_like=items
        )
    amount_exprs = {
        name: f"if({name} >= 0 AND {is_finite(name)}, {name}, NULL)"
        for name in ("price", "freight_value")
    }
    enriched_df = with_columns(
        enriched_df, product_id="product", seller_id="seller", **amount_exprs
    )
    return with_columns(enriched_df, **_FREIGHT_CLASS_EXPRS).drop(
        "order_id", "product", "seller"
    )


def _enrich_reviews(tables: Tables, orders: DataFrame) -> DataFrame:
    return lookup_join(tables["reviews"], orders, ["order_id"], "left").selectExpr(
        "order_status",
        _DELIVERY_WEEKS_EXPR,
        "review_score",
        f"{_lag('created_at', _FULFILLED_AT_EXPR)} AS review_lag",
        f"{_lag('try_cast(answered_at AS timestamp_ntz)', 'created_at')} AS answer_lag",
    )


def _lag(end_time: str, start_time: str) -> str:
    return f"if({end_time} >= {start_time}, {end_time} - {start_time}, NULL)"


def _with_amount_band(payments: DataFrame) -> DataFrame:
    return with_columns(payments, band="floor(log2(1 + payment_amount))")
