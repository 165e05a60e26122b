"""Read and profile the historical tables that data generation is based on."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from understudy import __version__
from understudy.operators.calendar import Dated, filter_last_days, get_latest_day
from understudy.operators.profile import TableProfile, profile_tables, with_quartiles
from understudy.session import map_concurrently_to_dict, memoize, create_local_df
from understudy.settings import Dataset
from understudy.sources import parquet
from understudy.sources.folders import Folder
from understudy.sources.parts import Listing, fingerprint, list_parts

_ORIGIN_SCHEMA = """dataset string, column_count int, analyzed_at timestamp_ntz,
    file_pattern string, date_column string, lookback_days int"""


class History:
    """Reads each dataset by its file pattern. An instance profiles each dataset only once.

    If ``profile_dir`` is set, profiles are also cached there across runs, so a daily job rescans
    the history only when its files change.
    """

    def __init__(
        self, spark: SparkSession, path: str, profile_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._kept_profiles = Folder(spark, profile_dir) if profile_dir else None
        self._listing = memoize(self._list)
        self._table = memoize(self._open)
        self._profiles: dict[Dataset, TableProfile] = {}

    def read(self, dataset: Dataset) -> DataFrame:
        return self._table(dataset.file_pattern, dataset.skip_unreadable)

    def fingerprint(self, dataset: Dataset, *settings: object) -> str:
        """Hash ``settings`` and the files' names, sizes and timestamps without opening them."""
        tables = self._listing(dataset.file_pattern).values()
        return fingerprint((part for parts in tables for part in parts), *settings)

    def read_all(self, datasets: Iterable[Dataset]) -> dict[str, DataFrame]:
        tables = map_concurrently_to_dict(self.spark, self.read, datasets)
        return {dataset.name: df for dataset, df in tables.items()}

    def profile(self, dataset: Dataset) -> TableProfile:
        """Return the profile used for generation, covering the full history or lookback window."""
        if dataset not in self._profiles:
            if self._kept_profiles:
                profile = self._kept_profile(dataset)
            else:
                profile = TableProfile.of(self.profiled_rows(dataset))
            if dataset.id_pattern:
                profile = profile.with_id_pattern(dataset.id_column, dataset.id_pattern)
            self._profiles[dataset] = profile
        return self._profiles[dataset]

    def profiled_rows(self, dataset: Dataset) -> DataFrame:
        df = self.read(dataset)
        if dataset.apply_lookback and dataset.date_column:
            df, _ = filter_last_days(
                Dated(df, dataset.date_column), dataset.lookback_days
            )
        return df

    def last_day(self, dataset: Dataset) -> date | None:
        """Return the latest date in the date column, using the cached profile if available."""
        if not dataset.date_column:
            return None
        profile = self._profiles.get(dataset)
        column_profile = profile and profile.columns.get(dataset.date_column)
        if column_profile and column_profile.max_ts:
            return column_profile.max_ts.date()
        return get_latest_day(Dated(self.read(dataset), dataset.date_column))

    def full_profile(
        self, datasets: Iterable[Dataset], analyzed_at: datetime
    ) -> DataFrame:
        """Profile every column, including exact quartiles, table shape and profiling metadata."""
        tables, metadata_rows = {}, []
        for dataset, df in map_concurrently_to_dict(
            self.spark, self.profiled_rows, datasets
        ).items():
            tables[dataset.name] = df
            settings = (
                dataset.file_pattern,
                dataset.date_column,
                dataset.lookback_days,
            )
            metadata_rows.append(
                (dataset.name, len(df.columns), analyzed_at, *settings)
            )
        profile_df = with_quartiles(profile_tables(tables), tables).drop("column_no")
        return profile_df.join(
            create_local_df(self.spark, metadata_rows, _ORIGIN_SCHEMA), "dataset"
        )

    def _list(self, pattern: str) -> Listing:
        return list_parts(
            self.folder, parquet.require_table_names(self.folder, pattern)
        )

    def _open(self, pattern: str, skip_unreadable: bool) -> DataFrame:
        return parquet.read_listed(self.folder, self._listing(pattern), skip_unreadable)

    def _kept_profile(self, dataset: Dataset) -> TableProfile:
        """Load the cached profile for these exact files and settings, creating it on a miss."""
        digest = self.fingerprint(dataset, __version__, dataset)
        folder = self._kept_profiles
        name = f"{dataset.name}-{digest[:16]}"
        if not folder.exists(name + parquet.SUFFIX):
            profile_df = profile_tables(
                {name: self.profiled_rows(dataset)}, count_named_ids=False
            )
            parquet.replace_tables(folder, {name: profile_df})
        stored_df = parquet.read_table(self.spark, folder.path(name + parquet.SUFFIX))
        return TableProfile.from_rows(stored_df.collect())
