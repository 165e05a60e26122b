"""Postal region lookups and location sampling by postal code."""

import csv
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from understudy.errors import SettingsError
from understudy.functions.draws import Draws
from understudy.functions.numbers import round_to_decimals
from understudy.functions.postal import postal_prefix
from understudy.functions.sql import constant, ident, with_columns
from understudy.settings import PlaceColumns, read_default_resource

# Fallback region for postal codes that are invalid or whose region is not in the lookup table.
DEFAULT_REGION = 1
# Maximum offset of generated coordinates from the city centre, in degrees per axis.
CITY_RADIUS = 0.1
# The lookup table is embedded in query plans, so it must stay small.
MAX_CITIES = 10_000

_REGION_KEYS = range(100)
_CITY_TYPE = "struct<region_key: int, state_code: string, city: string, lat: double, lng: double>"


class City(NamedTuple):
    region_key: int
    state_code: str
    city: str
    lat: float
    lng: float


class Regions:
    """City lookup keyed by region: the first digit of a postal prefix, or two for special regions.

    Lookups are SQL expressions over constant arrays, so they need no join.
    """

    def __init__(self, cities: Iterable[City]) -> None:
        cities = sorted(cities)
        by_region = [
            [city for city in cities if city.region_key == key] for key in _REGION_KEYS
        ]
        if not by_region[DEFAULT_REGION]:
            raise SettingsError(
                f"the postal regions lack the default region {DEFAULT_REGION}"
            )
        self._states = constant(
            [group[0].state_code if group else None for group in by_region],
            "array<string>",
        )
        self._cities = constant(
            [[city._asdict() for city in group] for group in by_region],
            f"array<array<{_CITY_TYPE}>>",
        )

    @classmethod
    def of(cls, df: DataFrame) -> "Regions":
        """Build the lookup from a DataFrame with the columns of :class:`City`."""
        rows = df.select(*City._fields).take(MAX_CITIES + 1)
        if len(rows) > MAX_CITIES:
            raise SettingsError(
                f"the postal regions have more than {MAX_CITIES} cities"
            )
        return cls(City(*row) for row in rows)

    @classmethod
    def brazil(cls) -> "Regions":
        """Load the default lookup table of Brazilian regions."""
        lines = read_default_resource("postal_regions.csv").splitlines()
        _header, *rows = csv.reader(line for line in lines if not line.startswith("#"))
        return cls(
            City(int(key), state, city, float(lat), float(lng))
            for key, state, city, lat, lng in rows
        )

    def key(self, prefix: str, *, special: bool = False) -> str:
        """Return SQL for a prefix's region key. Two-digit regions apply only if ``special``."""
        candidates = [self._if_known(f"int({prefix} DIV 10000)"), str(DEFAULT_REGION)]
        if special:
            candidates.insert(
                0, self._if_known(f"if({prefix} < 10000, NULL, int({prefix} DIV 1000))")
            )
        return f"coalesce({', '.join(candidates)})"

    def state(self, key: str) -> str:
        """Return SQL for a region's state code."""
        return f"get({self._states}, {key})"

    def cities(self, key: str) -> str:
        """Return SQL for the array of cities in a region."""
        return f"get({self._cities}, {key})"

    def _if_known(self, key: str) -> str:
        return f"if({self.state(key)} IS NULL, NULL, {key})"


def postal_prefix_expr(
    df: DataFrame, postal_col: str, *, count_leading_zeros: bool = False
) -> str:
    """Return SQL for the postal prefix of a string or numeric column."""
    data_type = df.schema[postal_col].dataType
    return postal_prefix(
        ident(postal_col), data_type, count_leading_zeros=count_leading_zeros
    )


def with_region(
    df: DataFrame, postal_col: str, regions: Regions, *, special: bool = False
) -> DataFrame:
    """Add the ``prefix``, ``region_key`` and ``state_code`` of each row's postal code."""
    df = with_columns(df, prefix=postal_prefix_expr(df, postal_col))
    df = with_columns(df, region_key=regions.key("prefix", special=special))
    return with_columns(df, state_code=regions.state("region_key"))


def with_sampled_locations(
    df: DataFrame,
    columns: PlaceColumns,
    regions: Regions,
    rng: Draws,
    *,
    special: bool = False,
) -> DataFrame:
    """Add a city sampled uniformly from each row's region, its state and jittered coordinates."""
    df = with_columns(df, _prefix=postal_prefix_expr(df, columns.code))
    df = with_columns(
        df, _cities=regions.cities(regions.key("_prefix", special=special))
    )
    df = with_columns(df, _city=rng.pick("_cities", "city"))

    def jitter_coordinate(axis: str) -> str:
        return round_to_decimals(
            f"(_city.{axis} + {CITY_RADIUS}D * (2 * {rng.uniform(axis)} - 1))", 6
        )

    location_exprs = {
        columns.state: "_city.state_code",
        columns.city: "_city.city",
        columns.lat: jitter_coordinate("lat"),
        columns.lng: jitter_coordinate("lng"),
    }
    return with_columns(df, **location_exprs).drop("_prefix", "_cities", "_city")
