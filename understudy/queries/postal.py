"""Queries for postal code normalization, region lookups and geocoding."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.sql import union_all
from understudy.operators import geolocation
from understudy.operators.regions import (
    postal_prefix_expr,
    with_sampled_locations,
    with_region,
)
from understudy.queries import tables as t
from understudy.settings import PlaceColumns

_CUSTOMER_CODE = "customer_zip_code_prefix"
_SELLER_CODE = "seller_zip_code"


def normalize_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize seller and customer postal codes to a five-digit prefix, or null if invalid."""
    postal_columns = {t.SELLERS: _SELLER_CODE, t.CUSTOMERS: _CUSTOMER_CODE}
    return union_all(
        df.selectExpr(
            f"'{name}' AS dataset",
            f"{t.SHOP[name].id_column} AS owner_id",
            f"string({postal_columns[name]}) AS raw_code",
            f"{postal_prefix_expr(df, postal_columns[name])} AS prefix",
        )
        for name, df in t.load_all(spark, data_dir, *postal_columns).items()
    )


def postal_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each customer's region and state by postal code and compare to the recorded state."""
    customers = t.load(spark, data_dir, t.CUSTOMERS)
    regions = t.load_regions(spark, data_dir)
    return with_region(customers, _CUSTOMER_CODE, regions).selectExpr(
        "customer_id",
        "prefix",
        "region_key",
        "state_code",
        "customer_state = state_code AS state_matches",
    )


def postal_region_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes whose state changes when the two-digit region overrides are applied."""
    locations = t.load_places(spark, data_dir)
    regions = t.load_regions(spark, data_dir)
    return geolocation.find_special_region_changes(locations, regions)


def place_sellers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each seller a plausible state, city and coordinates based on the raw postal code."""
    sellers = t.load(spark, data_dir, t.SELLERS)
    regions = t.load_regions(spark, data_dir)
    columns = PlaceColumns(_SELLER_CODE, "lat", "lng", "city", "state_code")
    enriched_df = with_sampled_locations(
        sellers, columns, regions, Draws.of(seed, "seller_id")
    )
    return enriched_df.select("seller_id", "state_code", "city", "lat", "lng")


def geolocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct postal codes, states and cities in the geolocation table."""
    return geolocation.summarise_places(t.load_places(spark, data_dir))


def geocode_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each customer postal prefix using the nearest prefix with known coordinates."""
    customers = t.load(spark, data_dir, t.CUSTOMERS)
    locations = t.load_places(spark, data_dir)
    geocoded_df = geolocation.geocode_prefixes(customers, _CUSTOMER_CODE, locations)
    return geocoded_df.withColumnRenamed("row_count", "customer_rows")


def check_geolocation_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geolocation rows that match their postal code's region, and mismatches by reason."""
    return geolocation.check_region_consistency(
        t.load_places(spark, data_dir), t.load_regions(spark, data_dir)
    )


def derive_postal_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a finer-grained region table with a state and top three cities per two-digit prefix."""
    return geolocation.derive_regions(t.load_places(spark, data_dir))
