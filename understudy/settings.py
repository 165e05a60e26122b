"""Dataset settings: historical data locations, foreign key dependencies and target row counts."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from graphlib import CycleError, TopologicalSorter
from importlib import resources
from typing import Any

import yaml

from understudy.errors import SettingsError
from understudy.functions.ids import PATTERN_BY_LENGTH
from understudy.functions.sql import ident

RANDOM, RECENT = "random", "recent"


@dataclass(frozen=True)
class Dependency:
    """A foreign key referencing the ``reference_key`` column of a parent ``dataset``.

    The ``random`` strategy samples from all parent batches, ``recent`` from only the latest.
    """

    dataset: str
    foreign_key: str
    reference_key: str
    sample_strategy: str = RANDOM

    def __post_init__(self) -> None:
        if self.sample_strategy not in (RANDOM, RECENT):
            raise SettingsError(f"unknown sample_strategy {self.sample_strategy!r}")

    @property
    def parent_key_as_foreign(self) -> str:
        """SQL expression that aliases the parent's key to the child's foreign key name."""
        return f"{ident(self.reference_key)} AS {ident(self.foreign_key)}"


@dataclass(frozen=True)
class PlaceColumns:
    """The names of a dataset's postal code and geolocation columns."""

    code: str
    lat: str
    lng: str
    city: str
    state: str


@dataclass(frozen=True)
class Dataset:
    """Settings for one table. See the README for a description of each field."""

    name: str
    file_pattern: str
    target_rows_per_day: int
    key_columns: tuple[str, ...] = ()
    id_column: str | None = None
    id_pattern: str | None = None
    date_column: str | None = None
    lookback_days: int = 5
    apply_lookback: bool = False
    skip_unreadable: bool = False
    dependencies: tuple[Dependency, ...] = ()
    level: int = 0
    places: PlaceColumns | None = None
    special_regions: bool = False
    time_sequence: tuple[str, ...] = ()
    backfill_rows: int | None = None
    daily_ratio: float | None = None

    def __post_init__(self) -> None:
        if self.time_sequence and self.time_sequence[0] != self.date_column:
            raise SettingsError(
                f"{self.name}: time_sequence must start with the date_column"
            )
        if self.id_pattern not in (None, *PATTERN_BY_LENGTH.values()):
            raise SettingsError(f"{self.name}: unknown id_pattern {self.id_pattern!r}")

    @classmethod
    def from_settings(cls, name: str, settings: Mapping[str, Any]) -> "Dataset":
        kwargs = {"file_pattern": f"{name}.parquet", **settings}
        try:
            for key in ("key_columns", "time_sequence"):
                kwargs[key] = tuple(kwargs.get(key) or ())
            kwargs["dependencies"] = tuple(
                Dependency(**{"reference_key": dep.get("foreign_key"), **dep})
                for dep in kwargs.get("dependencies") or ()
            )
            if kwargs.get("places"):
                kwargs["places"] = PlaceColumns(**kwargs["places"])
            return cls(name, **kwargs)
        except TypeError as error:
            raise SettingsError(f"{name}: {error}") from error

    @property
    def batch_column(self) -> str:
        """The stored column that identifies a batch, by date or by sequence number."""
        return "batch_date" if self.date_column else "batch_no"

    @property
    def steered_columns(self) -> set[str]:
        """The columns whose generated values depend on settings, not just on their profile."""
        place_columns = vars(self.places).values() if self.places else ()
        foreign_keys = (dep.foreign_key for dep in self.dependencies)
        return {
            self.date_column,
            *self.time_sequence,
            *foreign_keys,
            *place_columns,
        } - {None}

    @property
    def named_columns(self) -> set[str]:
        """All columns referenced in the settings."""
        return self.steered_columns | {self.id_column, *self.key_columns} - {None}

    def batch_key(self, batch_expr: str) -> str:
        """Return a SQL expression that converts a batch column value to a number for hashing."""
        return f"unix_date({batch_expr})" if self.date_column else batch_expr

    def daily_rows(self, base_row_count: int) -> int:
        """Return the daily row count: ``base_row_count`` scaled by ``daily_ratio``."""
        return int(Fraction(str(self.daily_ratio)) * base_row_count)


class Catalog:
    """A set of datasets with acyclic dependencies, iterated in topological order, parents first."""

    def __init__(self, datasets: Iterable[Dataset]) -> None:
        by_name = {dataset.name: dataset for dataset in datasets}
        parents = {
            name: {dep.dataset for dep in by_name[name].dependencies}
            for name in by_name
        }
        if unknown := set().union(*parents.values()) - set(by_name):
            raise SettingsError(f"dependencies on unknown datasets: {sorted(unknown)}")
        levels: dict[str, int] = {}
        try:
            for name in TopologicalSorter(parents).static_order():
                levels[name] = max(
                    [by_name[name].level, *(levels[p] + 1 for p in parents[name])]
                )
        except CycleError as error:
            raise SettingsError(f"circular dependencies: {error.args[1]}") from error
        self._datasets = {
            name: replace(by_name[name], level=levels[name])
            for name in sorted(by_name, key=levels.get)
        }

    @classmethod
    def from_yaml(cls, text: str) -> "Catalog":
        document = yaml.safe_load(text)
        if not isinstance(document, dict) or not document.get("datasets"):
            raise SettingsError("the settings have no 'datasets' section")
        return cls(
            Dataset.from_settings(*entry) for entry in document["datasets"].items()
        )

    @classmethod
    def marketplace(cls) -> "Catalog":
        """Load the default catalog of eight related online marketplace tables."""
        return cls.from_yaml(read_default_resource("marketplace.yaml"))

    def __iter__(self) -> Iterator[Dataset]:
        return iter(self._datasets.values())

    def __getitem__(self, name: str) -> Dataset:
        if name not in self._datasets:
            raise SettingsError(
                f"unknown dataset {name!r}; known are {list(self._datasets)}"
            )
        return self._datasets[name]

    @property
    def names(self) -> list[str]:
        return list(self._datasets)

    def referenced_columns(self, name: str) -> set[str]:
        """Return the columns of a dataset that are referenced by other datasets' foreign keys."""
        dependencies = (dep for dataset in self for dep in dataset.dependencies)
        return {dep.reference_key for dep in dependencies if dep.dataset == name}

    def levels(self) -> list[list[Dataset]]:
        """Group datasets by dependency level, so each group depends only on earlier groups."""
        levels = sorted({dataset.level for dataset in self})
        return [
            [dataset for dataset in self if dataset.level == level] for level in levels
        ]

    def with_prefix(self, prefix: str) -> "Catalog":
        """Return a copy with ``prefix`` prepended to all dataset names and file patterns."""
        return Catalog(
            replace(
                dataset,
                name=prefix + dataset.name,
                file_pattern=prefix + dataset.file_pattern,
                dependencies=tuple(
                    replace(dep, dataset=prefix + dep.dataset)
                    for dep in dataset.dependencies
                ),
            )
            for dataset in self
        )


def read_default_resource(file_name: str) -> str:
    """Read a text file bundled in the package's ``defaults`` directory."""
    return (
        resources.files("understudy").joinpath("defaults", file_name).read_text("utf-8")
    )
