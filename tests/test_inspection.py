"""Tests that every part file is inspected on any file system and jobs detect corrupt tables."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, column, get_physical_plan
from tests.website import (
    CATALOG,
    FILE_CORRUPTIONS,
    get_file_mtimes,
    stored,
    write_history,
)
from understudy.errors import RunRefusedError, SchemaMismatchError, UnreadableFileError
from understudy.plans.audit import audit_parts
from understudy.plans.backfill import backfill
from understudy.plans.compaction import compact
from understudy.plans.daily import run_daily_job
from understudy.plans.generation import generate_dataset
from understudy.plans.takeover import take_over
from understudy.plans.validation import validate
from understudy.plans.workspace import Workspace
from understudy.queries import profiling, storage
from understudy.sources import footers, parquet
from understudy.sources.folders import Folder
from understudy.sources.inspection import Inspection
from understudy.sources.output import OutputFolder
from understudy.sources.parts import list_parts


def write_parts(table_dir, *row_counts):
    """Write a users table with one part file per given row count."""
    table_dir.mkdir(parents=True)
    for index, count in enumerate(row_counts):
        ids = pa.array(
            [f"{table_dir.stem} {index} {n**9:x}" for n in range(count)], pa.string()
        )
        pq.write_table(pa.table({"user_id": ids}), table_dir / f"part-{index}.parquet")
    (table_dir / "_SUCCESS").touch()


def corrupt_part_file(path, corruption):
    path.write_bytes(FILE_CORRUPTIONS[corruption](path.read_bytes()))


def test_list_parts_includes_empty_files_and_excludes_metadata_files(spark, tmp_path):
    table_dir = tmp_path / "a b+c%20é[1].parquet"
    write_parts(table_dir, 1)
    for name in ("part-1 %.parquet", ".part-1.parquet.crc", "_metadata"):
        (table_dir / name).touch()
    (tmp_path / "single.parquet").touch()
    listing = list_parts(Folder(spark, tmp_path), [table_dir.name, "single.parquet"])
    assert [[part[:2] for part in parts] for parts in listing.values()] == [
        [
            (
                f"{table_dir.name}/part-0.parquet",
                (table_dir / "part-0.parquet").stat().st_size,
            ),
            (f"{table_dir.name}/part-1 %.parquet", 0),
        ],
        [("single.parquet", 0)],
    ]


def test_audit_detects_every_corruption_type(spark, tmp_path):
    write_parts(tmp_path / "whole.parquet", 300, 0)
    write_parts(tmp_path / "no parts.parquet")
    (tmp_path / "single.parquet").touch()
    for corruption in FILE_CORRUPTIONS:
        write_parts(tmp_path / f"{corruption}.parquet", 7, 300)
        corrupt_part_file(
            tmp_path / f"{corruption}.parquet" / "part-1.parquet", corruption
        )
    mtimes_before = get_file_mtimes(tmp_path)
    folder = Folder(spark, tmp_path)

    report = audit_parts(folder).collect()
    assert [row[:-1] for row in report] == [
        ("no bytes.parquet", "damaged", 2, 1, 0, 7, None),
        ("no footer.parquet", "damaged", 2, 0, 1, 7, None),
        ("no parts.parquet", "damaged", 0, 0, 0, 0, None),
        ("single.parquet", "damaged", 1, 1, 0, 0, None),
        ("whole.parquet", "whole", 2, 0, 0, 300, 300),
        ("zeroed pages.parquet", "damaged", 2, 0, 1, 7, None),
    ]
    assert all(
        "part-1.parquet" in row.error for row in report if row.readable_rows == 7
    )
    valid_footers_df = audit_parts(folder, decode=False).filter("status = 'whole'")
    assert column(valid_footers_df, "file_name") == [
        "whole.parquet",
        "zeroed pages.parquet",
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("damage", ["no bytes", "no footer"])
def test_jobs_detect_table_with_one_corrupt_part(restart, tmp_path, damage):
    root = tmp_path / "output"
    output = restart().output
    valid, corrupt = (f"users_synthetic_run00000{number}.parquet" for number in (1, 2))
    write_parts(root / valid, 5)
    write_parts(root / corrupt, 5, 5)
    corrupt_part_file(root / corrupt / "part-1.parquet", damage)
    mtimes_before = get_file_mtimes(root)

    inventory_df = parquet.build_inventory(output.folder).select(
        "file_name", "row_count"
    )
    assert dict(inventory_df.collect()) == {valid: 5, corrupt: None, None: None}
    report = validate(output, CATALOG)
    assert not report.passed
    assert sorted(report.checks.select("subject", "verdict").collect()) == [
        ("users.user_id", "pass"),
        (valid, "info"),
        (corrupt, "error"),
    ]
    for job in (
        lambda: parquet.read_matching(output.folder, "users_*"),
        lambda: compact(output, CATALOG["users"]),
        lambda: generate_dataset(restart(), "visits"),
    ):
        with pytest.raises(UnreadableFileError, match=f"{corrupt}/part-1"):
            job()
    visits = generate_dataset(restart(), "visits", skip_unreadable=True).batch
    assert list(visits.skipped) == [corrupt]
    assert all("run000001" in user_id for user_id in column(visits.rows, "user_id"))
    assert mtimes_before.items() <= get_file_mtimes(root).items()


def test_compaction_keeps_concurrently_modified_table(restart, tmp_path, monkeypatch):
    table_dir = tmp_path / "output" / "users_synthetic_run000001.parquet"
    original_write = parquet.write_table
    write_parts(table_dir, 5)

    def write_and_add_late_part(*args):
        original_write(*args)
        (table_dir / "part-late.parquet").touch()

    monkeypatch.setattr(parquet, "write_table", write_and_add_late_part)
    with pytest.raises(RunRefusedError, match="changed"):
        compact(restart().output, CATALOG["users"])
    assert restart().output.table_names(CATALOG["users"]) == [table_dir.name]


@pytest.mark.parametrize("is_mounted", [False, True])
def test_large_footer_reads_run_on_executors_with_hadoop_fallback(
    spark, tmp_path, mount, monkeypatch, is_mounted
):
    write_parts(tmp_path / "a.parquet", *range(8))
    pq.write_table(pa.table({"other": [1]}), tmp_path / "a.parquet" / "part-9.parquet")
    corrupt_part_file(tmp_path / "a.parquet" / "part-2.parquet", "no footer")
    folder = Folder(spark, mount(tmp_path) if is_mounted else tmp_path)
    expected = Inspection.of(folder, ["a.parquet"])
    original_read = footers._read_with_hadoop
    fallback_files = []

    def hadoop_read_spy(folder, names):
        fallback_files.extend(names)
        return original_read(folder, names)

    monkeypatch.setattr(footers, "FOOTERS_PER_TASK", 4)
    monkeypatch.setattr(footers, "_read_with_hadoop", hadoop_read_spy)
    assert Inspection.of(folder, ["a.parquet"]) == expected
    assert len(fallback_files) == (9 if is_mounted else 1)


@pytest.mark.parametrize(
    "odd", [{}, {"user_id": [1]}, {"user_id": ["a"], "coupon": ["x"]}]
)
def test_part_schema_mismatch_is_rejected_on_mounted_path(spark, tmp_path, mount, odd):
    (tmp_path / "t.parquet").mkdir()
    for index, columns in enumerate([{"user_id": ["a"]}, odd, {"user_id": ["b"]}]):
        pq.write_table(
            pa.table({"age": [1]} | columns), tmp_path / "t.parquet" / f"part-{index}"
        )
    with pytest.raises(SchemaMismatchError, match="part-1"):
        parquet.read_matching(Folder(spark, mount(tmp_path)), "*.parquet")


def test_history_is_scanned_and_profiled_on_mounted_path(spark, small_dir, mount):
    prices_df = storage.read_item_prices(spark, mount(small_dir))
    pruned_schema = "struct<order_id:string,order_item_id:bigint,price:double>"
    assert f"ReadSchema: {pruned_schema}" in get_physical_plan(prices_df)
    assert_same_rows(
        prices_df.collect(), storage.read_item_prices(spark, small_dir).collect()
    )
    profile_df = profiling.profile_history(spark, mount(small_dir))
    assert_same_rows(
        profile_df.collect(), profiling.profile_history(spark, small_dir).collect()
    )


def test_every_job_runs_on_mounted_path(spark, tmp_path, mount, restart):
    write_history(tmp_path)
    root = mount(tmp_path)
    options = {"catalog": CATALOG, "clock": lambda: datetime(2025, 2, 1, 9)}
    mounted = Workspace.open(spark, root, f"{root}/mounted", **options)
    for workspace in (mounted, restart()):
        backfill(workspace, days=2, rows_per_day=5)
        generate_dataset(workspace, "users", force=True)
        run_daily_job(workspace, 5)
    assert_same_rows(
        stored(mounted, "visits").collect(), stored(restart(), "visits").collect()
    )
    assert compact(mounted.output, CATALOG["visits"]).count() == 15
    assert set(column(audit_parts(mounted.output.folder), "status")) == {"whole"}
    target_output = OutputFolder(spark, f"{root}/taken")
    take_over(mounted.output, target_output, CATALOG)
    assert validate(target_output, CATALOG).passed
