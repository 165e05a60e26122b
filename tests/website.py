"""Test data and helpers for job tests: a fictional website with three related datasets."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from understudy.settings import Catalog

CATALOG = Catalog.from_yaml("""
    datasets:
      users: {target_rows_per_day: 20, id_column: user_id}
      visits:
        target_rows_per_day: 10
        daily_ratio: 1
        id_column: visit_id
        date_column: began
        dependencies: [{dataset: users, foreign_key: user_id}]
      clicks:
        target_rows_per_day: 20
        daily_ratio: 2
        date_column: clicked
        dependencies: [{dataset: visits, foreign_key: visit_id, sample_strategy: recent}]
    """)
HISTORY_END = date(2024, 1, 10)

# Simulated file corruption for tests.
FILE_CORRUPTIONS = {
    "no bytes": lambda data: b"",
    "no footer": lambda data: data[:-20],
    "zeroed pages": lambda data: data[:4] + bytes(600) + data[604:],
}


def day(offset):
    return HISTORY_END + timedelta(days=offset)


def changed(name, **overrides):
    return Catalog(replace(d, **overrides) if d.name == name else d for d in CATALOG)


def write_history(folder):
    timestamps = [datetime(2024, 1, 1 + n % 10, n % 24) for n in range(30)]
    ids = [f"{n:032x}" for n in range(30)]
    tables = {
        "users": {"user_id": ids, "age": list(range(30))},
        "visits": {
            "visit_id": ids,
            "ticket": list(range(0, 30_000, 1000)),
            "user_id": ids,
            "began": timestamps,
            "ended": [ts + timedelta(minutes=5) for ts in timestamps],
        },
        "clicks": {
            "visit_id": ids,
            "ticket": list(range(30)),
            "clicked": [str(ts) for ts in timestamps],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def stored(workspace, name):
    return workspace.output.read(workspace.catalog[name])


def count_rows_by_day(workspace, name):
    return dict(stored(workspace, name).groupBy("batch_date").count().collect())


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
