"""Tests that the parent data read by a daily run does not grow with the number of stored days."""

import os
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_frequencies, column, get_physical_plan, stop_at_rename
from tests.website import CATALOG, FILE_CORRUPTIONS, changed, day, stored, write_history
from understudy.errors import UnreadableFileError
from understudy.functions.draws import Draws
from understudy.operators import keys
from understudy.operators.keys import KeyPool
from understudy.plans.backfill import backfill
from understudy.plans.compaction import compact
from understudy.plans.daily import run_daily_job
from understudy.plans.generation import generate_all, generate_dataset
from understudy.plans.links import ParentKeyPools
from understudy.plans.workspace import Workspace
from understudy.settings import Catalog
from understudy.sources import inspection
from understudy.sources.ledger import VerifiedBatches

TICKET_DEPENDENCY = replace(
    CATALOG["clicks"].dependencies[0], foreign_key="ticket", reference_key="ticket"
)


def zero_files_preserving_metadata(*files):
    """Zero out files but preserve size and timestamps, so only a job that opens them fails."""
    assert files
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def write_users(folder, batch_no, ids):
    folder.mkdir(exist_ok=True)
    path = folder / f"users_synthetic_run{batch_no:06d}.parquet"
    batch_column = pa.array([batch_no] * len(ids), pa.int32())
    pq.write_table(pa.table({"batch_no": batch_column, "user_id": ids}), path)
    return path


def get_pooled_user_ids(workspace):
    """Return the user IDs in the parent key pool for visits, ordered by slot."""
    visits = CATALOG["visits"]
    pool = ParentKeyPools(workspace).key_source(visits, visits.dependencies[0])
    positions, ids = zip(*sorted(pool.table.select("place", "key").collect()))
    assert list(positions) == list(range(1, pool.size + 1))
    return list(ids)


@pytest.fixture
def opened_tables(monkeypatch):
    """Record the name of each table whose footers are read, the first step of every scan."""
    read_footers = inspection.read_footers
    table_names = []

    def spy_read_footers(folder, parts):
        table_names.extend({part.name.partition("/")[0] for part in parts})
        return read_footers(folder, parts)

    monkeypatch.setattr(inspection, "read_footers", spy_read_footers)
    return table_names


def test_key_index_reads_only_new_batches_and_matches_full_build(restart, tmp_path):
    batches = {
        1: ["a", "b", "b", None],
        2: ["b", "c", "d", ""],
        3: ["a"],
        4: ["e", "c"],
    }
    for batch_no, ids in batches.items():
        write_users(tmp_path / "at once", batch_no, ids)
        batch_path = write_users(tmp_path / "output", batch_no, ids)
        indexed_ids = get_pooled_user_ids(restart())
        zero_files_preserving_metadata(batch_path)
    assert [set(indexed_ids[:2]), set(indexed_ids[2:5]), indexed_ids[5:]] == [
        {*"ab"},
        {*"cd", ""},
        ["e"],
    ]
    assert (
        get_pooled_user_ids(restart())
        == indexed_ids
        == get_pooled_user_ids(restart(folder="at once"))
    )
    compact(restart(folder="at once").output, CATALOG["users"])
    assert get_pooled_user_ids(restart(folder="at once")) == indexed_ids


def test_key_index_is_rebuilt_from_first_changed_batch(restart, tmp_path):
    output_dir = tmp_path / "output"
    first_batch_path = write_users(output_dir, 1, ["a"])
    get_pooled_user_ids(restart())
    zero_files_preserving_metadata(first_batch_path)
    write_users(output_dir, 3, ["c"])
    assert get_pooled_user_ids(restart()) == ["a", "c"]
    write_users(output_dir, 2, ["b"])
    assert get_pooled_user_ids(restart()) == ["a", "b", "c"]
    write_users(output_dir, 3, ["other"])
    assert get_pooled_user_ids(restart()) == ["a", "b", "other"]


def test_truncated_index_segment_is_rebuilt(restart, tmp_path):
    write_users(tmp_path / "output", 1, ["a"])
    get_pooled_user_ids(restart())
    for part in tmp_path.glob("output/_keys/**/part-*"):
        part.write_bytes(b"")
    assert get_pooled_user_ids(restart()) == ["a"]


def test_mixed_type_keys_are_cast_to_string(restart, tmp_path):
    write_users(tmp_path / "output", 1, [7])
    assert get_pooled_user_ids(restart()) == [7]
    write_users(tmp_path / "output", 2, ["7", "x"])
    assert get_pooled_user_ids(restart()) == ["7", "x"]


@pytest.mark.parametrize("renames_done", [0, 2])
def test_interrupted_index_update_does_not_lose_or_duplicate_keys(
    restart, tmp_path, renames_done
):
    write_users(tmp_path / "output", 1, ["a"])
    get_pooled_user_ids(restart())
    write_users(tmp_path / "output", 2, ["a", "b"])
    with stop_at_rename(renames_done):
        get_pooled_user_ids(restart())
    restart().output.recover()
    assert get_pooled_user_ids(restart()) == ["a", "b"]


def test_children_sample_keys_uniformly_across_indexed_batches(restart, tmp_path):
    for batch_no, size in enumerate([500, 1500, 3000], 1):
        write_users(
            tmp_path / "output", batch_no, [f"{batch_no} {n}" for n in range(size)]
        )
    sampled_ids = column(
        generate_dataset(restart(), "visits", 1000).batch.rows, "user_id"
    )
    assert len(set(sampled_ids)) == 1000
    assert_frequencies(
        [user_id[0] for user_id in sampled_ids], {"1": 0.1, "2": 0.3, "3": 0.6}
    )


def test_small_lookup_avoids_shuffling_pool_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_POOL_BYTES", 0)
    pool = KeyPool.of(spark.range(1000), "id", Draws.of(1))
    fetched_df = pool.fetch(spark.range(1, 4), "id * 7", "drawn")
    assert "LeftSemi, BuildRight" in get_physical_plan(fetched_df)
    keys_by_position = dict(pool.table.select("place", "key").collect())
    assert dict(fetched_df.collect()) == {n: keys_by_position[7 * n] for n in (1, 2, 3)}


def test_falls_back_to_history_when_parent_batches_have_no_keys(restart, tmp_path):
    generate_dataset(restart(), "visits", 0)
    pq.write_table(
        pa.table({"age": [1]}), tmp_path / "output" / "users_bootstrap.parquet"
    )
    history_keys = {f"{n:032x}" for n in range(30)}
    for name, key in [("clicks", "visit_id"), ("visits", "user_id")]:
        assert (
            set(column(generate_dataset(restart(2), name).batch.rows, key))
            <= history_keys
        )


def test_unchanged_history_is_not_reread(spark, tmp_path):
    def generate_visit_user_ids():
        workspace = Workspace.open(
            spark, str(tmp_path), str(tmp_path / "output"), catalog=CATALOG
        )
        return column(
            generate_dataset(workspace, "visits", force=True).batch.rows, "user_id"
        )

    write_history(tmp_path)
    generate_visit_user_ids()
    zero_files_preserving_metadata(*tmp_path.glob("*.parquet"))
    assert set(generate_visit_user_ids()) <= {f"{n:032x}" for n in range(30)}
    pq.write_table(pa.table({"user_id": ["new"]}), tmp_path / "users.parquet")
    assert set(generate_visit_user_ids()) == {"new"}


def test_parent_batch_is_reread_only_when_changed(restart, tmp_path, opened_tables):
    batch_path = write_users(tmp_path / "output", 1, [f"{n**9:x}" for n in range(300)])
    for today in (1, 2):
        generate_dataset(restart(today), "visits")
    assert opened_tables.count(batch_path.name) == 1
    batch_path.write_bytes(FILE_CORRUPTIONS["zeroed pages"](batch_path.read_bytes()))
    with pytest.raises(UnreadableFileError, match=batch_path.name):
        generate_dataset(restart(today=3), "visits")


def test_daily_job_opens_only_latest_parent_batch(restart, tmp_path, opened_tables):
    catalog = changed("clicks", dependencies=(TICKET_DEPENDENCY,))
    backfill(restart(catalog=catalog), days=3, rows_per_day=10)
    run_daily_job(restart(catalog=catalog), 10)
    zero_files_preserving_metadata(*tmp_path.glob("output/*.parquet/part-*"))
    opened_tables.clear()
    visits, clicks = run_daily_job(restart(2, catalog), 10).written.values()
    assert [name for name in opened_tables if "_" in name] == [
        "visits_synthetic_20240115.parquet"
    ]
    assert set(column(clicks.rows, "ticket")) <= set(column(visits.rows, "ticket"))

    (tmp_path / "output" / "visits_bootstrap.parquet" / "part-lost").touch()
    with pytest.raises(UnreadableFileError, match="visits_bootstrap"):
        run_daily_job(restart(3, catalog), 10)
    result = run_daily_job(restart(3, catalog), 10, skip_unreadable=True)
    assert result.written["clicks"].run.first_day == day(6)


def test_daily_job_bytes_read_do_not_grow_with_stored_days(spark, restart):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()

    def measure_bytes_read(days):
        backfill(restart(folder=str(days)), days=days, rows_per_day=200)
        bytes_before = statistics.get("file").getLong("bytesRead")
        run_daily_job(restart(folder=str(days)), 200)
        return statistics.get("file").getLong("bytesRead") - bytes_before

    short_history_bytes = measure_bytes_read(2)
    long_history_bytes = measure_bytes_read(400)
    assert 0 < long_history_bytes < 1.1 * short_history_bytes


def test_children_share_parent_verification_and_key_pool(restart, monkeypatch):
    clicks = replace(CATALOG["clicks"], dependencies=(TICKET_DEPENDENCY,))
    children = [replace(clicks, name=name) for name in ("clicks", "scrolls", "swipes")]
    workspace = restart(
        catalog=Catalog([CATALOG["users"], CATALOG["visits"], *children])
    )
    calls = Counter()
    verify = VerifiedBatches.of
    build_pool = KeyPool.of

    def spy_verify(output, dataset, columns):
        calls[dataset.name] += 1
        return verify(output, dataset, columns)

    def spy_build_pool(df, key, draws):
        calls[key] += 1
        return build_pool(df, key, draws)

    monkeypatch.setattr(VerifiedBatches, "of", spy_verify)
    monkeypatch.setattr(KeyPool, "of", spy_build_pool)
    assert {outcome.status for outcome in generate_all(workspace)} == {"success"}
    assert calls == {"users": 1, "visits": 1, "ticket": 1}
    tickets = [
        column(stored(workspace, child.name).orderBy("row_id"), "ticket")
        for child in children
    ]
    assert tickets[0] != tickets[1] != tickets[2]
