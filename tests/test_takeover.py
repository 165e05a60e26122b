"""Tests for validating, migrating and resuming generation on mixed timestamp schemas."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import column, stop_at_rename
from tests.website import CATALOG, get_file_mtimes, count_rows_by_day, stored
from understudy.errors import MissingInputError, RunRefusedError
from understudy.plans.compaction import compact
from understudy.plans.generation import generate_dataset
from understudy.plans.takeover import take_over
from understudy.plans.validation import validate
from understudy.sources.output import OutputFolder


def make_march_date(day, *time):
    return datetime(2024, 3, day, *time) if time else date(2024, 3, day)


def visits(ids, began, ended=None):
    tickets = list(range(len(ids)))
    user_ids = ["u"] * len(ids)
    return dict(
        visit_id=ids,
        ticket=tickets,
        user_id=user_ids,
        began=began,
        ended=ended or began,
    )


MIXED_SCHEMA_TABLES = {
    "users_synthetic_20240301_120000": {
        "user_id": ["u"],
        "age": pa.array([30], pa.int32()),
    },
    "users_synthetic_20240302_120000": {"user_id": ["v"], "age": [40]},
    "visits_bootstrap": visits(
        ["a", "b"], ["2024-03-01T08:00:00.000001", "2024-03-09 01:00:00"]
    ),
    "visits_synthetic_20240302": visits(["c", None], [make_march_date(2, 9), None]),
    "visits_synthetic_20240304": visits(["d"], ["2024-03-03T23:30:00-05:00"]),
    "clicks_synthetic_20240302": {
        "visit_id": ["a", "x", "x", None],
        "clicked": [make_march_date(2, 1)] * 4,
    },
    "clicks_synthetic_20240399": {"visit_id": ["d"], "clicked": ["2024-03-07"]},
}


def write_folder(folder, tables):
    folder.mkdir()
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def findings(workspace, *check_names):
    checks = validate(workspace.output, CATALOG).checks.collect()
    selected_checks = (row for row in checks if row.check_name in check_names)
    return {
        (row.check_name, row.subject): (row.verdict, row.measure)
        for row in selected_checks
    }


def test_validation_reports_all_checks_for_mixed_schemas(restart, tmp_path):
    # The date is intentionally malformed.
    invalid_tables = {
        "visits_synthetic_20240305": visits(["a", "e"], ["2024-03-05", "soon"])
    }
    write_folder(tmp_path / "output", MIXED_SCHEMA_TABLES | invalid_tables)
    assert findings(restart(), "batch_date", "orphans", "fanout", "duplicates") == {
        ("batch_date", "visits_bootstrap.parquet"): ("pass", 8),
        ("batch_date", "visits_synthetic_20240302.parquet"): ("pass", 0),
        ("batch_date", "visits_synthetic_20240304.parquet"): ("fail", 0),
        ("batch_date", "visits_synthetic_20240305.parquet"): ("fail", 0),
        ("batch_date", "clicks_synthetic_20240302.parquet"): ("pass", 0),
        ("batch_date", "clicks_synthetic_20240399.parquet"): ("fail", 0),
        ("orphans", "visits.user_id"): ("pass", 0),
        ("fanout", "visits.user_id"): ("info", 7 / 2),
        ("orphans", "clicks.visit_id"): ("fail", 1),
        ("fanout", "clicks.visit_id"): ("info", 5 / 7),
        ("duplicates", "users.user_id"): ("pass", 0),
        ("duplicates", "visits.visit_id"): ("fail", 1),
    }


def test_foreign_key_checks_handle_mixed_key_types(restart, tmp_path):
    tables = {
        "visits_synthetic_1": {"visit_id": [1, 2], "began": [5, 6]},
        "visits_synthetic_2": {"visit_id": ["three"]},
        "clicks_bootstrap": {"visit_id": [2, 4], "clicked": [make_march_date(1)] * 2},
    }
    write_folder(tmp_path / "output", tables)
    assert findings(restart(), "orphans", "fanout") == {
        ("orphans", "visits.user_id"): ("error", None),
        ("fanout", "visits.user_id"): ("error", None),
        ("orphans", "clicks.visit_id"): ("fail", 1),
        ("fanout", "clicks.visit_id"): ("info", 2 / 3),
    }


def test_samples_foreign_keys_from_mixed_schema_parent(restart, tmp_path):
    write_folder(tmp_path / "output", MIXED_SCHEMA_TABLES)
    assert set(
        column(generate_dataset(restart(), "clicks").batch.rows, "visit_id")
    ) == {"b"}


@pytest.mark.usefixtures("as_if_large")
def test_takeover_unifies_schemas_and_generation_resumes(restart, tmp_path):
    write_folder(tmp_path / "older", MIXED_SCHEMA_TABLES)
    mtimes_before = get_file_mtimes(tmp_path / "older")
    report_df = take_over(restart(folder="older").output, restart().output, CATALOG)
    assert [row[2:] for row in report_df.collect()] == [
        (None, 1, None, None, None, None, None, None),
        (None, 1, None, None, None, None, None, None),
        (
            "text",
            2,
            make_march_date(1, 8, 0, 0, 1),
            make_march_date(9, 1),
            "pass",
            0,
            make_march_date(5),
            None,
        ),
        (
            "timestamp",
            2,
            make_march_date(2, 9),
            make_march_date(2, 9),
            "pass",
            0,
            make_march_date(5),
            None,
        ),
        (
            "text",
            1,
            make_march_date(3, 23, 30),
            make_march_date(3, 23, 30),
            "fail",
            0,
            make_march_date(5),
            None,
        ),
        (
            "timestamp",
            4,
            make_march_date(2, 1),
            make_march_date(2, 1),
            "pass",
            1,
            make_march_date(3),
            None,
        ),
        (
            "text",
            1,
            make_march_date(7, 0),
            make_march_date(7, 0),
            "fail",
            0,
            make_march_date(3),
            None,
        ),
    ]
    assert get_file_mtimes(tmp_path / "older") == mtimes_before
    migrated_df = stored(restart(), "visits").select(
        "row_id", "batch_date", "visit_id", "ended"
    )
    assert sorted(migrated_df.collect()) == [
        (1, make_march_date(1), "a", make_march_date(1, 8, 0, 0, 1)),
        (2, make_march_date(4), "b", make_march_date(9, 1)),
        (3, make_march_date(2), "c", make_march_date(2, 9)),
        (4, make_march_date(2), None, None),
        (5, make_march_date(4), "d", make_march_date(3, 23, 30)),
    ]
    for part_file in (tmp_path / "output").glob("*.parquet/part-*"):
        assert (
            pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
        )

    assert generate_dataset(restart(), "users").batch.run.first_no == 3
    assert generate_dataset(restart(), "clicks").batch.run.first_day == make_march_date(
        3
    )
    assert generate_dataset(restart(), "visits").batch.run.first_row_id == 6
    compact(restart().output, CATALOG["visits"])
    assert count_rows_by_day(restart(), "visits") == {
        make_march_date(1): 1,
        make_march_date(2): 2,
        make_march_date(4): 2,
        make_march_date(5): 10,
    }


def test_takeover_skips_invalid_tables_and_continues(restart, tmp_path):
    # The dates are intentionally malformed.
    tables = {
        "visits_synthetic_20240301": visits(["a"], [make_march_date(1, 1)]),
        "visits_synthetic_20240302": visits(["b", "c"], ["2024-03-02", "2024-02-30"]),
        "visits_synthetic_20240303": visits(["d"], ["2024-03-03"], ["later"]),
        "visits_synthetic_20240304": {"began": pa.array([], pa.string())},
    }
    write_folder(tmp_path / "older", tables)
    (tmp_path / "older" / "visits_synthetic_20240305.parquet").touch()
    report_df = take_over(restart(folder="older").output, restart().output, CATALOG)
    assert report_df.select("verdict", "row_count", "error").collect() == [
        ("pass", 1, None),
        ("error", 2, "1 values of began are no ISO time"),
        ("error", 1, "1 values of ended are no ISO time"),
        ("fail", 0, None),
        ("error", None, "visits_synthetic_20240305.parquet: it has no bytes"),
    ]
    assert len(restart().output.table_names(CATALOG["visits"])) == 2
    generate_dataset(restart(), "visits")
    assert count_rows_by_day(restart(), "visits") == {
        make_march_date(1): 1,
        make_march_date(6): 10,
    }


def test_infers_timestamp_columns_from_strings_without_typed_file(
    spark, restart, tmp_path
):
    table = visits(["a", "b"], ["2024-03-01T08:00:00", "2024-03-06T08:00:00"])
    write_folder(
        tmp_path / "older",
        {"export": table | {"note": ["2024-03-01T08:00:00", "late"]}},
    )
    source = OutputFolder(
        spark, tmp_path / "older", extra_tables={"visits": ["export.parquet"]}
    )
    assert column(take_over(source, restart().output, CATALOG), "next_batch_date") == [
        make_march_date(7)
    ]
    dtypes = dict(stored(restart(), "visits").dtypes)
    assert (dtypes["began"], dtypes["ended"], dtypes["note"]) == (
        "timestamp_ntz",
    ) * 2 + ("string",)


def test_interrupted_takeover_is_atomic(restart, tmp_path):
    write_folder(tmp_path / "older", dict(list(MIXED_SCHEMA_TABLES.items())[:2]))
    source = restart(folder="older").output
    with stop_at_rename(0):
        take_over(source, restart().output, CATALOG)
    assert stored(restart(), "users") is None
    with stop_at_rename(2):
        take_over(source, restart().output, CATALOG)
    with pytest.raises(RunRefusedError):
        take_over(source, restart().output, CATALOG)
    users_df = stored(restart(), "users").select("batch_no", "age")
    assert sorted(users_df.collect()) == [(1, 30), (2, 40)]


def test_takeover_rejects_missing_folder_but_accepts_empty_folder(restart, tmp_path):
    with pytest.raises(MissingInputError):
        take_over(restart(folder="older").output, restart().output, CATALOG)
    write_folder(tmp_path / "older", {})
    assert take_over(
        restart(folder="older").output, restart().output, CATALOG
    ).isEmpty()
