"""Postal region validation, geocoding and region derivation from geolocation data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from understudy.functions.postal import HIGHEST_PREFIX, LOWEST_PREFIX
from understudy.functions.sql import aggregate, ident, with_columns
from understudy.operators.joins import lookup_join, with_accurate_size_stats
from understudy.operators.quantiles import exact_quantiles
from understudy.operators.regions import (
    CITY_RADIUS,
    Regions,
    postal_prefix_expr,
    with_region,
)
from understudy.settings import PlaceColumns
from understudy.sources.scratch import pin

VALID_COORDINATES_EXPR = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"

# Generated coordinates are rounded to six decimals, so they may exceed the radius by up to 5e-7.
_RADIUS_WITH_MARGIN = f"{CITY_RADIUS + 0.0000005:.7f}D"


def standardise_geolocation(df: DataFrame, columns: PlaceColumns) -> DataFrame:
    """Select the geolocation columns under their standard names: code, lat, lng, city and state."""
    return df.selectExpr(
        *(f"{ident(name)} AS {alias}" for alias, name in vars(columns).items())
    )


def summarise_places(places_df: DataFrame) -> DataFrame:
    """Count rows and distinct postal codes, states and cities, counting null as a value."""
    return places_df.selectExpr(
        "count(*) AS row_count",
        "count(DISTINCT struct(code)) AS postal_codes",
        "count(DISTINCT struct(state)) AS states",
        "count(DISTINCT struct(city)) AS cities",
    )


def find_special_region_changes(places_df: DataFrame, regions: Regions) -> DataFrame:
    """Return postal codes whose state changes when two-digit regions override one-digit ones."""
    code_counts_df = aggregate(places_df, ["code"], "count(*) AS row_count")
    return (
        with_region(code_counts_df, "code", regions)
        .selectExpr(
            "code AS postal_code",
            "prefix",
            "state_code AS default_state",
            f"{regions.state(regions.key('prefix', special=True))} AS special_state",
            "row_count",
        )
        .where("special_state != default_state")
    )


def check_region_consistency(places_df: DataFrame, regions: Regions) -> DataFrame:
    """Count rows and distinct postal codes by region and first failed check (``ok`` if none)."""
    cities_expr = regions.cities("region_key")
    with_centre_df = with_columns(
        with_region(places_df, "code", regions, special=True),
        centre=f"get({cities_expr}, int(array_position({cities_expr}.city, city)) - 1)",
    )
    finding_expr = f"""CASE WHEN prefix IS NULL THEN 'invalid_code'
                       WHEN NOT state <=> state_code THEN 'wrong_state'
                       WHEN centre IS NULL THEN 'unknown_city'
                       WHEN abs(lat - centre.lat) <= {_RADIUS_WITH_MARGIN}
                        AND abs(lng - centre.lng) <= {_RADIUS_WITH_MARGIN} THEN 'ok'
                       ELSE 'off_centre' END"""
    return aggregate(
        with_columns(with_centre_df, finding=finding_expr),
        ["region_key", "finding"],
        "count(*) AS row_count",
        "count(DISTINCT code) AS code_count",
    )


def geocode_prefixes(df: DataFrame, code_col: str, places_df: DataFrame) -> DataFrame:
    """Geocode each postal prefix to the median point of the nearest prefix with coordinates."""
    points_df = places_df.where(VALID_COORDINATES_EXPR).selectExpr(
        f"{postal_prefix_expr(places_df, 'code')} AS matched_prefix", "lat", "lng"
    )
    centres_df = pin(
        median_points(points_df.where("matched_prefix IS NOT NULL"), ["matched_prefix"])
    )
    prefixes_df = aggregate(
        df, [f"{postal_prefix_expr(df, code_col)} AS prefix"], "count(*) AS row_count"
    )
    matched_df = _match_nearest_prefix(
        prefixes_df.where("prefix IS NOT NULL"), centres_df
    )
    return matched_df.join(centres_df, "matched_prefix", "left").select(
        "prefix", "row_count", "matched_prefix", "point_count", "lat", "lng"
    )


def derive_regions(places_df: DataFrame, cities_per_region: int = 3) -> DataFrame:
    """Return the most frequent state and cities per two-digit prefix, with median city coordinates.

    City names are normalised for surrounding spaces, case and Unicode form before ranking.
    """
    points_df = (
        places_df.where(
            f"code BETWEEN {LOWEST_PREFIX} AND {HIGHEST_PREFIX} AND {VALID_COORDINATES_EXPR}"
        )
        .selectExpr(
            "*", "int(code DIV 1000) AS two_digits", "lower(trim(city)) AS spelling"
        )
        .where("spelling != '' AND state IS NOT NULL")
    )
    # Spark has no Unicode normalisation. Aggregate first so the UDF runs per spelling, not per row.
    normalise_udf = pandas_udf(lambda names: names.str.normalize("NFC"), "string")
    counts_df = aggregate(
        points_df, ["two_digits", "state", "spelling"], "count(*) AS n"
    )
    spellings_df = pin(counts_df.withColumn("city", normalise_udf("spelling")))

    def get_top_values(column: str, limit: int) -> DataFrame:
        totals_df = aggregate(spellings_df, ["two_digits", column], "sum(n) AS n")
        rank_expr = (
            f"row_number() OVER (PARTITION BY two_digits ORDER BY n DESC, {column})"
        )
        return totals_df.selectExpr("two_digits", column, f"{rank_expr} AS rank").where(
            f"rank <= {limit}"
        )

    top_cities_df = pin(
        get_top_values("city", cities_per_region).withColumnRenamed("rank", "city_rank")
    )
    ranks_df = spellings_df.join(top_cities_df, ["two_digits", "city"])
    ranks_df = with_accurate_size_stats(
        ranks_df.select("two_digits", "spelling", "city_rank").distinct()
    )
    ranked_points_df = lookup_join(points_df, ranks_df, ["two_digits", "spelling"])
    return (
        median_points(ranked_points_df, ["two_digits", "city_rank"])
        .join(top_cities_df, ["two_digits", "city_rank"])
        .join(get_top_values("state", 1), "two_digits")
        .selectExpr(
            "two_digits",
            "city_rank",
            "city",
            "state AS state_code",
            "point_count AS row_count",
            "lat",
            "lng",
        )
    )


def median_points(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``point_count`` and exact per-axis medians of ``lat`` and ``lng``."""
    unpivoted_df = points_df.selectExpr(
        *group_cols, "posexplode(array(lat, lng)) AS (axis, value)"
    )
    return aggregate(
        exact_quantiles(unpivoted_df, [*group_cols, "axis"]),
        group_cols,
        "max(value_count) AS point_count",
        "max(if(axis = 0, median, NULL)) AS lat",
        "max(if(axis = 1, median, NULL)) AS lng",
    )


def _match_nearest_prefix(prefixes_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Add the nearest known ``matched_prefix`` to each ``prefix``, choosing the lower on a tie.

    Prefixes are partitioned into blocks of 1,000. Each block also receives the minimum and maximum
    known prefix of the other 98, since the nearest match may be in another block.
    """
    known_blocks_df = known_df.selectExpr(
        "matched_prefix DIV 1000 AS block", "matched_prefix AS known"
    )
    bounds_df = aggregate(
        known_blocks_df, ["block"], "array(min(known), max(known)) AS edges"
    )
    replicated_bounds_df = bounds_df.selectExpr("explode(edges) AS known").selectExpr(
        f"explode(sequence(1L, {HIGHEST_PREFIX // 1000})) AS block", "known"
    )
    combined_df = prefixes_df.selectExpr("*", "prefix DIV 1000 AS block").unionByName(
        known_blocks_df.unionByName(replicated_bounds_df), allowMissingColumns=True
    )
    window = "PARTITION BY block ORDER BY coalesce(prefix, known)"
    neighbours_df = combined_df.selectExpr(
        "*",
        f"max(known) OVER ({window}) AS below",
        f"min(known) OVER ({window} DESC) AS above",
    )
    nearest_expr = "if(above - prefix < prefix - below, above, coalesce(below, above))"
    return neighbours_df.where("prefix IS NOT NULL").selectExpr(
        *prefixes_df.columns, f"{nearest_expr} AS matched_prefix"
    )
