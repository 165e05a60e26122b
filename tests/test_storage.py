"""Tests for glob-based reads, table inventories and crash-safe commits."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import column, get_physical_plan, stop_at_rename
from understudy.errors import (
    MissingInputError,
    SchemaMismatchError,
    UnreadableFileError,
)
from understudy.sources import parquet, versioned
from understudy.sources.changes import recover_pending_commit
from understudy.sources.folders import Folder
from understudy.sources.versioned import VersionedTable


@pytest.fixture
def root(tmp_path):
    path = tmp_path / "a b+c%20é"
    path.mkdir()
    return path


def test_files_and_folders_are_read_as_one_table(spark, root):
    pq.write_table(pa.table({"id": [1], "other": [0]}), root / "t_a [1]+.parquet")
    spark.range(2, 3).selectExpr("id", "0L AS other").write.parquet(
        str(root / "t_b.parquet")
    )
    for unmatched_name in ("T_c.parquet", "t_d.parquet.bak", "at_e.parquet"):
        pq.write_table(pa.table({"x": ["no"]}), root / unmatched_name)
    df = parquet.read_matching(
        Folder(spark, root), "t_*.parquet", ["id"], source_column="origin"
    )
    assert sorted(df.collect()) == [(1, "t_a [1]+.parquet"), (2, "t_b.parquet")]
    assert "ReadSchema: struct<id:bigint>" in get_physical_plan(df)


def test_no_matching_file_raises(spark, root):
    with pytest.raises(MissingInputError):
        parquet.read_matching(Folder(spark, root), "*.parquet")


@pytest.mark.parametrize("second", [{"a": ["1"]}, {"a": [1], "b": [2]}, {"b": [1]}])
def test_schema_mismatch_raises(spark, root, second):
    pq.write_table(pa.table({"a": [1]}), root / "1.parquet")
    pq.write_table(pa.table(second), root / "2.parquet")
    with pytest.raises(SchemaMismatchError):
        parquet.read_matching(Folder(spark, root), "*.parquet")


def test_unreadable_files_are_skipped_on_request(spark, root):
    pq.write_table(pa.table({"a": [1]}), root / "good.parquet")
    (root / "bad.parquet").write_text("made up for the test: this is not Parquet")
    df = parquet.read_matching(Folder(spark, root), "*.parquet", skip_unreadable=True)
    assert column(df, "a") == [1]


def test_inventory_reports_counts_and_on_disk_sizes(spark, root):
    pq.write_table(pa.table({"a": [1, 1], "b": [2, 2]}), root / "full.parquet")
    pq.write_table(pa.table({"c": pa.array([], pa.string())}), root / "empty.parquet")
    empty_mib, full_mib = (
        (root / name).stat().st_size / 2**20
        for name in ("empty.parquet", "full.parquet")
    )
    assert sorted(parquet.build_inventory(Folder(spark, root)).collect()) == [
        (False, "empty.parquet", 0, 1, empty_mib),
        (False, "full.parquet", 2, 2, full_mib),
        (True, None, 2, None, empty_mib + full_mib),
    ]


def test_inventory_of_empty_folder_has_zero_totals(spark, root):
    assert parquet.build_inventory(Folder(spark, root)).collect() == [
        (True, None, 0, None, 0.0)
    ]


@pytest.mark.parametrize("renames_done", range(6))
def test_interrupted_commit_is_atomic_across_tables(spark, root, renames_done):
    folder = Folder(spark, root)
    for name in "ab":
        pq.write_table(pa.table({"id": [0]}), root / f"{name}.parquet")
    with stop_at_rename(renames_done):
        parquet.replace_tables(folder, dict.fromkeys("ab", spark.range(1, 2, 1, 1)))
    recover_pending_commit(folder)
    expected = [1, 1] if renames_done else [0, 0]
    assert column(parquet.read_matching(folder, "*.parquet"), "id") == expected


def test_replaced_tables_are_archived(spark, root):
    pq.write_table(pa.table({"id": [7]}), root / "a.parquet")
    parquet.replace_tables(Folder(spark, root), {"a": spark.range(1)})
    (archived_path,) = root.glob("_retired/*/a.parquet")
    assert pq.read_table(archived_path).to_pydict() == {"id": [7]}


def test_interrupted_write_leaves_previous_version_readable(spark, root):
    table = VersionedTable(spark, root)
    table.replace(spark.range(1))
    with stop_at_rename(0):
        table.replace(spark.range(5, 7))
    assert column(table.read(), "id") == [0]
    table.replace(spark.range(5, 7))
    assert sorted(column(table.read(), "id")) == [5, 6]


def test_upserts_are_compacted_and_replays_ignored(spark, root, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_UPSERTS_IN_A_ROW", 2)
    table = VersionedTable(spark, root, ["id"])
    for batch_id in (0, 1, 2, 3, 4, 1):
        table.add(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS seen_in"
            ),
            batch_id,
        )
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert len(list(root.glob("*-whole"))) == 2


def test_schema_mismatch_between_part_files_raises(spark, root):
    (root / "t.parquet").mkdir()
    pq.write_table(pa.table({"id": [1]}), root / "t.parquet" / "part-0.parquet")
    pq.write_table(
        pa.table({"id": [2], "coupon": ["x"]}), root / "t.parquet" / "part-1.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="part-1.*coupon"):
        parquet.read_matching(Folder(spark, root), "t.parquet")


def test_corrupt_file_is_named_in_error_and_has_null_row_count(spark, root):
    pq.write_table(pa.table({"id": [1]}), root / "a.parquet")
    (root / "b.parquet").write_text("made up for the test: not Parquet")
    with pytest.raises(UnreadableFileError, match="b.parquet"):
        parquet.read_matching(Folder(spark, root), "*.parquet")
    inventory_df = parquet.build_inventory(Folder(spark, root)).select(
        "file_name", "row_count"
    )
    assert dict(inventory_df.collect()) == {
        "a.parquet": 1,
        "b.parquet": None,
        None: None,
    }


def test_job_count_does_not_grow_with_file_count(spark, root):
    def count_jobs(file_count: int) -> int:
        for i in range(file_count):
            pq.write_table(pa.table({"id": [i]}), root / f"t_{i}.parquet")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{file_count} files")
        parquet.read_matching(Folder(spark, root), "t_*.parquet")
        parquet.build_inventory(Folder(spark, root)).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{file_count} files")
        )

    assert count_jobs(2) == count_jobs(30)
