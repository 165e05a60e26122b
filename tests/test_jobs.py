"""Tests for generation jobs: run guards, resets, backfills, daily runs, restarts and compaction."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_empty_tables
from tests.support import SimulatedCrash, assert_same_rows, column, stop_at_rename
from tests.website import (
    CATALOG,
    FILE_CORRUPTIONS,
    HISTORY_END,
    changed,
    day,
    get_file_mtimes,
    count_rows_by_day,
    stored,
)
from understudy.errors import (
    MissingInputError,
    RunRefusedError,
    SchemaMismatchError,
    SettingsError,
    UnreadableFileError,
)
from understudy.plans.backfill import backfill
from understudy.plans.compaction import compact
from understudy.plans.daily import run_daily_job
from understudy.plans.generation import (
    generate_all,
    generate_dataset,
    reset_dataset,
    status_report,
)
from understudy.plans.key_supply import key_supply_report
from understudy.plans.readiness import find_problems
from understudy.plans.resume import daily_linkage_report, resume
from understudy.plans.validation import audit_runs, validate
from understudy.plans.workspace import Workspace
from understudy.queries import generation
from understudy.queries import tables as t
from understudy.settings import Catalog
from understudy.sources.history import History
from understudy.sources.output import OutputFolder


def test_dataset_runs_once_per_day_unless_forced(restart, tmp_path):
    assert generate_dataset(restart(), "visits").status == "success"
    mtimes_before = get_file_mtimes(tmp_path)
    assert generate_dataset(restart(), "visits").status == "skipped"
    assert status_report(restart(), ["visits", "users"]).collect() == [
        (
            "visits",
            "active",
            1,
            day(1),
            10,
            date(2025, 2, 1),
            False,
            HISTORY_END,
            day(2),
        ),
        ("users", "never_generated", 0, None, None, None, True, None, None),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before
    generate_dataset(restart(), "visits", 3, force=True)
    generate_dataset(restart(today=2), "visits", 4)
    assert count_rows_by_day(restart(), "visits") == {day(1): 10, day(2): 3, day(3): 4}
    assert (tmp_path / "output" / "visits_synthetic_20240113.parquet").exists()


def test_undated_batches_are_append_only(restart):
    generate_dataset(restart(), "users")
    generate_dataset(restart(), "users", force=True)
    reset_dataset(restart(), "users")
    generate_dataset(restart(), "users")
    user_ids = column(stored(restart(), "users"), "user_id")
    assert len(set(user_ids)) == 60
    visits_df = generate_dataset(restart(), "visits", 60).batch.rows
    assert set(column(visits_df, "user_id")) == set(user_ids)


def test_retry_overwrites_only_its_own_batch(restart):
    original_ids = column(generate_dataset(restart(), "visits").batch.rows, "visit_id")
    generate_dataset(restart(), "visits", 5, force=True)
    retry = generate_dataset(restart(), "visits", force=True, day=day(1))
    assert column(retry.batch.rows, "visit_id") == original_ids
    assert count_rows_by_day(restart(), "visits") == {day(1): 10, day(2): 5}
    assert status_report(restart(), ["visits"]).first()[2:5] == (2, day(2), 5)


@pytest.mark.parametrize("renames_done", range(4))
def test_interrupted_batch_is_written_exactly_once(restart, renames_done):
    with stop_at_rename(renames_done):
        generate_dataset(restart(), "users")
    generate_dataset(restart(), "users")
    assert stored(restart(), "users").count() == 20
    assert restart().output.progress(CATALOG["users"]).batch_count == 1


def test_reset_persists_and_new_batches_overwrite_compacted_days(restart):
    backfill(restart(), days=3, rows_per_day=10)
    reset_dataset(restart(), "visits")
    assert count_rows_by_day(restart(), "visits") == {
        day(1): 10,
        day(2): 10,
        day(3): 10,
    }
    generate_dataset(restart(), "visits", 4)
    assert count_rows_by_day(restart(), "visits") == {day(1): 4, day(2): 10, day(3): 10}
    status_df = status_report(restart(), ["visits", "clicks"])
    assert column(status_df, "next_batch_date") == [day(2), day(4)]


def test_misnamed_file_keeps_its_rows_on_batch_name_collision(restart, tmp_path):
    output_dir = tmp_path / "output"
    output_dir.mkdir()
    external_df = generate_dataset(restart(folder="elsewhere"), "visits").batch.rows
    pq.write_table(
        external_df.drop("row_no").toArrow(),
        output_dir / "visits_synthetic_20240112.parquet",
    )
    generate_dataset(restart(today=2), "visits", 4)
    assert count_rows_by_day(restart(), "visits") == {day(1): 10, day(2): 4}
    generate_dataset(restart(today=3), "visits", 2, day=day(1))
    assert count_rows_by_day(restart(), "visits") == {day(1): 2, day(2): 4}


def test_external_output_can_be_extended_compacted_and_overwritten(
    restart, history, tmp_path
):
    output_dir = tmp_path / "output"
    output_dir.mkdir()
    external_df = history.read(CATALOG["visits"]).selectExpr(
        "* EXCEPT (began, ended)",
        "TIMESTAMP_NTZ'2024-01-11 08:00:00' AS began",
        "ended",
    )
    pq.write_table(
        external_df.toArrow(), output_dir / "visits_synthetic_20240111.parquet"
    )
    assert generate_dataset(restart(), "visits").batch.run.first_day == day(2)
    assert count_rows_by_day(restart(), "visits") == {day(1): 30, day(2): 10}
    compact(restart().output, CATALOG["visits"])
    assert count_rows_by_day(restart(), "visits") == {day(1): 30, day(2): 10}
    generate_dataset(restart(today=2), "visits", 2, day=day(1))
    assert count_rows_by_day(restart(), "visits") == {day(1): 2, day(2): 10}


def test_generation_continues_from_read_only_archive(spark, restart, tmp_path):
    archives = {
        "visits": generate_dataset(restart(folder="archive"), "visits").batch.path
    }
    output = OutputFolder(spark, str(tmp_path / "output"), archives=archives)
    workspace = replace(restart(today=2), output=output)
    with pytest.raises(RunRefusedError, match="read-only"):
        generate_dataset(workspace, "visits", day=day(1))
    generate_dataset(workspace, "visits", 4)
    assert count_rows_by_day(workspace, "visits") == {day(1): 10, day(2): 4}


def test_tables_with_conflicting_types_are_not_compacted(restart, tmp_path):
    (tmp_path / "output").mkdir()
    for label, ages in (("a", [1]), ("b", ["one"])):
        pq.write_table(
            pa.table({"age": ages}),
            tmp_path / f"output/users_synthetic_{label}.parquet",
        )
    with pytest.raises(SchemaMismatchError):
        compact(restart().output, CATALOG["users"])


def test_backfill_matches_incremental_daily_runs(restart):
    backfill(restart(folder="at once"), days=3, rows_per_day=10)
    backfill(restart(), days=1, rows_per_day=10)
    run_daily_job(restart(), 10)
    run_daily_job(restart(today=2), 10)
    for name in CATALOG.names:
        backfill_rows, incremental_rows = (
            stored(workspace, name).drop("run_ts", "file_name").collect()
            for workspace in (restart(folder="at once"), restart())
        )
        assert_same_rows(incremental_rows, backfill_rows)


def test_non_id_foreign_keys_reference_matching_parent_batch(spark, restart):
    ticket_dependency = replace(
        CATALOG["clicks"].dependencies[0], foreign_key="ticket", reference_key="ticket"
    )
    catalog = changed("clicks", dependencies=(ticket_dependency,))
    result = backfill(restart(catalog=catalog), days=4, rows_per_day=10)
    audit_df = audit_runs(spark, catalog, result.written).filter("dataset = 'clicks'")
    assert sorted(audit_df.collect()) == [
        ("clicks", n, day(n), 20, 0, 0) for n in range(1, 5)
    ]


def test_audit_detects_orphans_and_timestamps_outside_batch_date(spark, restart):
    runs = backfill(restart(), days=2, rows_per_day=10).written
    visits_df = runs["visits"].rows.filter("row_no <= 10")
    late_df = visits_df.selectExpr(
        "* EXCEPT (ended)", "ended + make_dt_interval(int(row_no <= 3)) AS ended"
    )
    audit_df = audit_runs(
        spark, CATALOG, runs | {"visits": replace(runs["visits"], rows=late_df)}
    )
    assert sorted(audit_df.filter("off_day_rows + orphan_rows > 0").collect()) == [
        ("clicks", 2, day(2), 20, 0, 20),
        ("visits", 1, day(1), 10, 3, 0),
    ]


@pytest.fixture
def stop_before_clicks(monkeypatch):
    """Return a callable that makes the next write of clicks raise SimulatedCrash."""
    original_store_run = OutputFolder.store_run

    def crash_once(output, dataset, *args):
        if dataset.name == "clicks":
            monkeypatch.undo()
            raise SimulatedCrash
        original_store_run(output, dataset, *args)

    return lambda: monkeypatch.setattr(OutputFolder, "store_run", crash_once)


def test_interrupted_backfill_resumes_with_remaining_datasets(
    restart, stop_before_clicks
):
    stop_before_clicks()
    with pytest.raises(SimulatedCrash):
        backfill(restart(), days=2, rows_per_day=10)
    with pytest.raises(RunRefusedError, match="unfinished"):
        run_daily_job(restart(today=2))
    with pytest.raises(RunRefusedError, match="other sizes"):
        backfill(restart(), days=3, rows_per_day=10)
    result = backfill(restart(today=2), days=2, rows_per_day=10)
    assert list(result.written) == ["clicks"]
    assert dict(result.report.select("file_name", "row_count").collect()) == {
        "users_synthetic_run000001.parquet": 20,
        "visits_bootstrap.parquet": 20,
        "clicks_bootstrap.parquet": 40,
        None: 80,
    }
    assert backfill(restart(), days=2, rows_per_day=10).written == {}
    assert validate(restart().output, CATALOG).passed


def test_interrupted_daily_run_resumes_same_batch_date(restart, stop_before_clicks):
    backfill(restart(), days=1, rows_per_day=10)
    stop_before_clicks()
    with pytest.raises(SimulatedCrash):
        run_daily_job(restart(today=2), 5)
    result = run_daily_job(restart(today=2), 5)
    assert column(result.report, "last_batch_date") == [day(2), day(2)]
    assert sorted(daily_linkage_report(restart(), "clicks").collect()) == [
        (day(1), 10, 20, 0),
        (day(2), 5, 10, 0),
    ]
    with pytest.raises(RunRefusedError, match="already"):
        run_daily_job(restart(today=2), 5)


def test_jobs_reject_invalid_output_state(restart):
    with pytest.raises(RunRefusedError, match="backfill first"):
        run_daily_job(restart())
    generate_dataset(restart(), "users")
    with pytest.raises(RunRefusedError, match="empty output"):
        backfill(restart())


def test_resume_generates_missing_child_batches_idempotently(restart, tmp_path):
    generate_dataset(restart(), "users")
    for today in (1, 2, 3):
        generate_dataset(restart(today), "visits", 3 * today)
        if today == 2:
            generate_dataset(restart(today), "clicks", 7, day=day(2))
    with stop_at_rename(0):
        resume(restart(today=4), "clicks")
    assert resume(restart(today=4), "clicks") == [day(1), day(3)]
    expected = [(day(1), 3, 6, 0), (day(2), 6, 7, 0), (day(3), 9, 18, 0)]
    assert sorted(daily_linkage_report(restart(), "clicks").collect()) == expected
    assert sorted(column(stored(restart(), "clicks"), "row_id")) == list(range(1, 32))
    mtimes_before = get_file_mtimes(tmp_path)
    assert resume(restart(today=4), "clicks") == []
    assert validate(restart().output, CATALOG).passed
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("renames_done", [0, 2, 4])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(restart, renames_done):
    backfill(restart(), days=2, rows_per_day=5)
    generate_dataset(restart(today=2), "visits")
    rows_before = stored(restart(), "visits").drop("file_name").collect()
    with stop_at_rename(renames_done):
        compact(restart().output, CATALOG["visits"])
    merged_df = compact(restart().output, CATALOG["visits"])
    assert restart().output.table_names(CATALOG["visits"]) == [
        "visits_bootstrap.parquet"
    ]
    assert sorted(merged_df.select("row_no", "row_id").collect()) == [
        (n, n) for n in range(1, 21)
    ]
    assert_same_rows(
        stored(restart(), "visits").drop("file_name").collect(), rows_before
    )
    clicks_df = generate_dataset(restart(today=2), "clicks").batch.rows
    assert {*column(clicks_df, "visit_id")} <= {
        row.visit_id for row in rows_before if row.batch_date == day(3)
    }


def test_time_sequence_preserves_historical_lags(restart):
    workspace = restart(catalog=changed("visits", time_sequence=("began", "ended")))
    rows = generate_dataset(workspace, "visits").batch.rows.collect()
    assert {(row.began.date(), row.ended - row.began) for row in rows} == {
        (day(1), timedelta(minutes=5))
    }


def test_lookback_window_applies_when_enabled(spark, history):
    dataset = replace(CATALOG["visits"], apply_lookback=True, lookback_days=2)
    assert History(spark, history.folder.root).profile(dataset).row_count == 6


def test_profile_is_cached_until_history_changes(spark, tmp_path):
    def get_profile_row_count():
        workspace = Workspace.open(
            spark, str(tmp_path), str(tmp_path / "output"), catalog=CATALOG
        )
        return workspace.history.profile(CATALOG["users"]).row_count

    pq.write_table(pa.table({"age": [1, 2]}), tmp_path / "users.parquet")
    assert get_profile_row_count() == 2
    mtimes_before = get_file_mtimes(tmp_path)
    assert get_profile_row_count() == 2 and get_file_mtimes(tmp_path) == mtimes_before
    pq.write_table(pa.table({"age": [1, 2, 3]}), tmp_path / "users.parquet")
    assert get_profile_row_count() == 3


def test_ids_use_configured_pattern(restart):
    workspace = restart(catalog=changed("users", id_pattern="uuid"))
    users_df, visits_df = (
        generate_dataset(workspace, name).batch.rows for name in ("users", "visits")
    )
    assert {len(user_id) for user_id in column(users_df, "user_id")} == {36}
    assert set(column(visits_df, "user_id")) <= set(column(users_df, "user_id"))


def test_compacted_part_files_are_sorted_by_row_number(restart, tmp_path):
    for today in (1, 2):
        generate_dataset(restart(today), "users", 40_000)
    compact(restart().output, CATALOG["users"])
    parts = sorted((tmp_path / "output" / "users_bootstrap.parquet").glob("*.parquet"))
    columns = pa.concat_tables(map(pq.read_table, parts)).to_pydict()
    assert len(parts) > 1 and columns["row_no"] == columns["row_id"] == list(
        range(1, 80_001)
    )


def test_all_datasets_are_skipped_on_a_second_run(restart):
    assert {outcome.status for outcome in generate_all(restart())} == {"success"}
    assert {outcome.reason for outcome in generate_all(restart())} == {
        "already generated today"
    }
    assert {outcome.status for outcome in generate_all(restart(), force=True)} == {
        "success"
    }
    assert validate(restart().output, CATALOG).passed


def test_failure_skips_only_downstream_datasets(spark, small_dir, tmp_path):
    write_empty_tables(small_dir, tmp_path, t.SELLERS)
    report_df = generation.generate_all_datasets(spark, str(tmp_path))
    assert sorted(
        report_df.filter("status != 'success' OR NOT orphan_rows <=> 0").collect()
    ) == [
        (t.ITEMS, 2, "skipped", None, None, None),
        (t.SELLERS, 0, "failed", None, None, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        generation.bootstrap_backfill,
        generation.generate_configured_table,
        generation.guard_daily_run,
    ],
)
def test_empty_history_raises_missing_input_error(spark, empty_dir, query):
    with pytest.raises(MissingInputError):
        query(spark, empty_dir)


def test_invalid_arguments_raise_settings_error(restart):
    with pytest.raises(SettingsError):
        generate_dataset(restart(), "returns")
    with pytest.raises(SettingsError):
        generate_dataset(restart(), "users", -1)


def test_readiness_check_reports_missing_files_and_columns(spark, history):
    assert find_problems(history, CATALOG).isEmpty()
    missing = replace(CATALOG["users"], name="lost", file_pattern="lost*")
    problems_df = find_problems(
        history, Catalog([*changed("visits", date_column="day"), missing])
    )
    (_, missing_file_message), missing_column_problem = problems_df.collect()
    assert missing_file_message.startswith("no file matches")
    assert missing_column_problem == ("visits", "the history has no column day")


def test_unreadable_table_does_not_block_other_checks(restart, tmp_path):
    generate_dataset(restart(), "users")
    (tmp_path / "output" / "visits_bootstrap.parquet").write_text(
        "made up for the test: not Parquet"
    )
    report = validate(restart().output, CATALOG)
    assert not report.passed
    assert sorted(report.checks.select("dataset", "verdict").collect()) == [
        ("users", "info"),
        ("users", "pass"),
        ("visits", "error"),
    ]


def test_schemas_are_merged_across_tables_and_part_files(restart, tmp_path):
    parts = {
        "1/a": {},
        "2/a": {"plan": ["gold"]},
        "3/a": {},
        "3/b": {"coupon": ["x"]},
        "4/a": {},
    }
    for name, extra_columns in parts.items():
        path = (
            tmp_path
            / "output"
            / f"users_synthetic_run00000{name.replace('/', '.parquet/')}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"user_id": [name], **extra_columns}), path)
    columns = ("user_id", "plan", "coupon")
    expected = [("2/a", "gold", None), ("3/b", None, "x")]
    expected += [(name, None, None) for name in ("1/a", "3/a", "4/a")]
    assert_same_rows(stored(restart(), "users").select(*columns).collect(), expected)
    compacted_df = compact(restart().output, CATALOG["users"])
    assert_same_rows(compacted_df.select(*columns).collect(), expected)


def failed_checks(workspace):
    report = validate(workspace.output, CATALOG)
    failures = report.checks.filter("verdict IN ('fail', 'error')").collect()
    assert report.passed == (not failures)
    return sorted((row.check_name, row.measure) for row in failures)


def test_missing_folder_or_parent_fails_validation(restart):
    assert failed_checks(restart()) == [("folder", None)]
    generate_dataset(restart(), "clicks")
    assert failed_checks(restart()) == [("orphans", 20.0)]


def test_empty_file_or_missing_date_column_fails_validation(restart, tmp_path):
    users_df = generate_dataset(restart(), "users").batch.rows
    undated_df = users_df.selectExpr("user_id", "user_id AS visit_id")
    undated_df.write.parquet(
        str(tmp_path / "output" / "visits_synthetic_20240101.parquet")
    )
    assert failed_checks(restart()) == [("batch_date", None)]
    generate_dataset(restart(), "visits", 0, day=day(1))
    assert failed_checks(restart()) == [("batch_date", None)] * 2


def test_jobs_report_metrics(restart):
    batch = generate_dataset(restart(), "visits").batch
    report = validate(restart().output, CATALOG)
    assert report.files.filter("NOT is_total").collect() == [
        (False, "visits_synthetic_20240111.parquet", 10, 8, batch.size_mib)
    ]
    assert (batch.run.row_count, batch.column_count) == (10, 8)
    assert ("visits", 1, day(1), datetime(2025, 2, 1, 9)) in report.progress.collect()
    checks = {row.check_name: row for row in report.checks.collect()}
    date_check = checks["batch_date"]
    fk_check = checks["orphans"]
    assert (date_check.row_count, date_check.first_date, date_check.last_date) == (
        10,
        day(1),
        day(1),
    )
    assert (fk_check.row_count, fk_check.parent_rows) == (10, 0)
    assert (fk_check.key_count, fk_check.parent_keys, fk_check.shared_keys) == (
        10,
        0,
        0,
    )


def test_validation_checks_each_file_using_its_own_schema(restart, tmp_path):
    def to_timestamps(*values):
        return pa.array(values, pa.timestamp("us"))

    (tmp_path / "output").mkdir()
    (tmp_path / "output" / "visits_synthetic_20240105.parquet").write_text(
        "made up: not Parquet"
    )
    for name, columns in {
        "bootstrap": {"visit_id": ["a", "b"]},
        "synthetic_20240102": {"visit_id": ["c"], "began": to_timestamps(None)},
        "synthetic_20240103": {"began": to_timestamps()},
        "synthetic_20240104": {
            "began": to_timestamps(datetime(2024, 1, 4), datetime(2024, 1, 6))
        },
    }.items():
        pq.write_table(
            pa.table(columns), tmp_path / "output" / f"visits_{name}.parquet"
        )
    checks_df = validate(restart().output, CATALOG).checks
    fields = (
        "subject",
        "verdict",
        "row_count",
        "has_date_column",
        "first_date",
        "last_date",
    )
    assert sorted(
        checks_df.filter("check_name = 'batch_date'").select(*fields).collect()
    ) == [
        ("visits_bootstrap.parquet", "fail", 2, False, None, None),
        ("visits_synthetic_20240102.parquet", "fail", 1, True, None, None),
        ("visits_synthetic_20240103.parquet", "fail", 0, True, None, None),
        ("visits_synthetic_20240104.parquet", "pass", 2, True, day(-6), day(-4)),
    ]
    unreadable_df = checks_df.filter("check_name = 'file_rows' AND verdict = 'error'")
    assert column(unreadable_df, "subject") == ["visits_synthetic_20240105.parquet"]


def test_batch_count_increments_on_gap_fill_but_not_on_retry(restart):
    for day_number, expected_count in [(1, 1), (3, 2), (2, 3), (2, 3)]:
        generate_dataset(restart(), "visits", force=True, day=day(day_number))
        assert (
            restart().output.progress(CATALOG["visits"]).batch_count == expected_count
        )


@pytest.fixture
def lagging(spark, history, tmp_path):
    """Return a workspace whose clicks history ends 20 days after its visits history."""
    for dataset in CATALOG:
        df = history.read(dataset)
        if dataset.name == "clicks":
            df = df.selectExpr(
                "visit_id", "ticket", "timestamp_ntz'2024-01-30' AS clicked"
            )
        df.write.parquet(str(tmp_path / dataset.file_pattern))
    output = OutputFolder(spark, str(tmp_path / "output"))
    return Workspace(History(spark, str(tmp_path)), output, CATALOG)


def test_resume_preserves_parent_child_date_offset_from_backfill(lagging, tmp_path):
    backfill(lagging, days=3, rows_per_day=4)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        resume(lagging, "clicks") == [] and get_file_mtimes(tmp_path) == mtimes_before
    )
    generate_dataset(lagging, "visits", force=True)
    assert resume(lagging, "clicks") == [day(24)]
    assert set(column(daily_linkage_report(lagging, "clicks"), "unlinked_rows")) == {0}


def test_resume_without_backfill_preserves_start_date_offset(lagging):
    for name in ("visits", "clicks", "visits"):
        generate_dataset(lagging, name, force=True)
    assert resume(lagging, "clicks") == [day(22)]
    linkage = sorted(daily_linkage_report(lagging, "clicks").collect())
    assert linkage == [(day(1), 10, 20, 0), (day(2), 10, 20, 0)]


def test_corrupt_parent_batch_is_skipped_only_when_configured(restart, tmp_path):
    users_df = generate_dataset(restart(), "users").batch.rows
    corrupt_path = tmp_path / "output" / "users_synthetic_run000000.parquet"
    corrupt_path.write_text("made up for the test: not Parquet")
    reset_dataset(restart(), "users")
    with pytest.raises(UnreadableFileError, match=corrupt_path.name):
        generate_dataset(restart(), "visits")
    visits = generate_dataset(
        restart(catalog=changed("users", skip_unreadable=True)), "visits"
    )
    assert set(column(visits.batch.rows, "user_id")) <= set(column(users_df, "user_id"))


@pytest.mark.parametrize("damage", FILE_CORRUPTIONS)
def test_foreign_keys_are_not_sampled_from_corrupt_latest_batch(
    restart, tmp_path, damage
):
    valid_df = generate_dataset(restart(), "visits").batch.rows
    generate_dataset(restart(), "visits", force=True)
    table_dir = tmp_path / "output" / "visits_synthetic_20240112.parquet"
    for part in table_dir.glob("part-*"):
        part.write_bytes(FILE_CORRUPTIONS[damage](part.read_bytes()))
    mtimes_before = get_file_mtimes(table_dir)
    with pytest.raises(UnreadableFileError, match=table_dir.name):
        generate_dataset(restart(), "clicks")

    clicks = generate_dataset(restart(), "clicks", skip_unreadable=True).batch
    assert set(column(clicks.rows, "visit_id")) <= set(column(valid_df, "visit_id"))
    assert get_file_mtimes(table_dir) == mtimes_before
    report_df = key_supply_report(restart(), clicks, CATALOG["clicks"].dependencies[0])
    assert sorted(report_df.collect()) == [
        ("read", "visits_synthetic_20240111.parquet", 10, 10, None, None, None, None),
        (
            "skipped",
            table_dir.name,
            None,
            None,
            None,
            None,
            None,
            clicks.skipped[table_dir.name],
        ),
        ("written", None, 20, 10, 0, 6, clicks.size_mib, None),
    ]


def test_keys_fall_back_to_history_when_all_parent_batches_are_corrupt(
    restart, tmp_path
):
    (tmp_path / "output").mkdir()
    (tmp_path / "output" / "users_bootstrap.parquet").write_text("made up: not Parquet")
    visits = generate_dataset(restart(), "visits", skip_unreadable=True).batch
    report_df = key_supply_report(restart(), visits, CATALOG["visits"].dependencies[0])
    assert sorted(report_df.select("status", "key_count", "orphan_rows").collect()) == [
        ("skipped", None, None),
        ("written", 30, 0),
    ]
    with pytest.raises(MissingInputError):
        generate_dataset(
            restart(2), "visits", use_history_keys=False, skip_unreadable=True
        )


def test_geolocation_batch_reports_distinct_location_counts(spark, small_dir):
    outcome = generate_dataset(t.empty_workspace(spark, small_dir), t.GEOLOCATION, 50)
    columns = ("geolocation_zip_code_prefix", "geolocation_state", "geolocation_city")
    distinct_counts = tuple(
        len(set(column(outcome.batch.rows, name))) for name in columns
    )
    assert tuple(outcome.place_summary.first())[-3:] == distinct_counts
