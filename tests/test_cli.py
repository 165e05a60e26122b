"""End-to-end CLI tests, from raw CSV files to validated output."""

from itertools import groupby

import pytest

from tests.support import fetch_sql_rows
from understudy.cli import main


@pytest.fixture(scope="module")
def project(small_dir, tmp_path_factory):
    project_dir = tmp_path_factory.mktemp("project")
    records = sorted(
        fetch_sql_rows(
            small_dir, "SELECT file_name, record_no, record_text FROM raw_csv_records"
        )
    )
    for name, file_records in groupby(records, lambda record: record[0]):
        path = project_dir / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{text}\n" for *_, text in file_records).encode())
    return project_dir


@pytest.fixture(scope="module")
def history(spark, project):
    """Return the converted history path. Some raw files are malformed, so the exit code is 1."""
    path = str(project / "history")
    assert main(["convert", "--raw", str(project / "raw"), "--history", path]) == 1
    return path


@pytest.fixture
def run(history, tmp_path, capsys):
    """Return a helper that runs a command, checks its exit code and parses the printed tables."""

    def run_command(command, *arguments, exit_code=0):
        dir_args = ["--history", history, "--output", str(tmp_path / "output")]
        assert main([command, *dir_args, *map(str, arguments)]) == exit_code
        lines = capsys.readouterr().out.splitlines()
        return [
            [cell.strip() for cell in line.split("|")[1:-1]]
            for line in lines
            if "|" in line
        ]

    return run_command


def test_ready_explore_and_profile_inspect_history(run, history, tmp_path):
    assert run("ready") == [["dataset", "problem"]]
    explore_rows = run("explore", f"{history}/orders.parquet")
    assert ["approved_at", "5", "timestamp_ntz"] in [row[:3] for row in explore_rows]
    profile_rows = run("profile", "--dataset", "orders", "--save-in", tmp_path)
    assert profile_rows[1][:5] == ["orders", "order_id", "1", "string", "id"]
    assert (tmp_path / "profile.parquet").exists()


def test_backfill_daily_run_compaction_and_validation(run):
    run("daily", exit_code=2)
    base_row_args = [
        f"{name}=50" for name in ("customers", "products", "sellers", "geolocation")
    ]
    files = run(
        "backfill", "--days", 3, "--rows-per-day", 10, "--base-rows", *base_row_args
    )
    assert files[-1][:3] == ["true", "NULL", str(4 * 50 + 3 * 48)]
    assert [row[1] for row in run("daily", "--rows", 20)[1:]] == ["4"] * 4
    run("daily", exit_code=2)
    compacted = run("compact")
    assert compacted[-1][2] == str(4 * 50 + 3 * 48 + 96)
    assert all(row[1].endswith("_bootstrap.parquet") for row in compacted[1:-1])
    run("validate")
    run("reset", "--dataset", "orders")
    assert run("status", "--dataset", "orders")[1][:3] == [
        "orders",
        "never_generated",
        "0",
    ]


def test_generate_runs_once_per_day_for_a_dataset(run):
    output = run("generate", "--dataset", "geolocation", "--rows", 5)
    assert output[1][:3] == ["geolocation", "1", "success"]
    assert output[2:] == [
        ["row_count", "postal_codes", "states", "cities"],
        ["5", "5", *output[3][2:]],
    ]
    assert run("generate", "--dataset", "geolocation")[1][2] == "skipped"
    run("generate", "--dataset", "returns", exit_code=2)


def test_first_day_converts_and_generates_scaled_output(run, project, tmp_path):
    dir_args = ("--history", tmp_path / "converted", "--raw")
    summary = run("first-day", *dir_args, project / "raw", "--scale", 3)[1:9]
    for _, source_rows, generated_rows, *_ in summary:
        assert int(generated_rows) == 3 * int(source_rows)
    run("first-day", *dir_args, tmp_path, exit_code=2)


def test_clean_is_idempotent(spark, run, tmp_path):
    first_report = run("clean", tmp_path / "once")[1:]
    for name, direct, cascaded, _ in first_report:
        if removed_count := int(direct) + int(cascaded):
            quarantined_df = spark.read.parquet(
                f"{tmp_path}/once/quarantine/{name}.parquet"
            )
            assert quarantined_df.count() == removed_count
    second_report = run("clean", tmp_path / "twice", "--history", tmp_path / "once")[1:]
    assert second_report == [
        [name, "0", "0", kept_count] for name, *_, kept_count in first_report
    ]


def test_orders_subset_includes_child_and_parent_rows(spark, run, tmp_path):
    run(
        "subset",
        tmp_path,
        "--dataset",
        "orders",
        "--where",
        "order_purchase_timestamp < '2023-07'",
    )
    orders, items, customers = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("orders", "order_items", "customers")
    )
    assert items.count() and items.join(orders, "order_id", "anti").isEmpty()
    assert customers.count() and customers.join(orders, "customer_id", "anti").isEmpty()


def test_compare_watch_repair_merge_and_resume_on_stored_batches(run, tmp_path):
    run("generate", "--dataset", "order_items", "--rows", 30)
    run("generate", "--dataset", "orders", "--rows", 20)
    compare_labels = [row[0] for row in run("compare", "--dataset", "order_items")]
    assert {"price", "freight_value", "seller_id", "batch_date"} <= set(compare_labels)
    assert [row[2] for row in run("watch", tmp_path / "ledger")[1:]] == ["30", "20"]
    run("generate", "--dataset", "orders", "--rows", 5, "--force")
    assert [row[2] for row in run("watch", tmp_path / "ledger")[1:]] == [
        "30",
        "20",
        "5",
    ]
    # The items were generated before the orders, so they all reference historical orders.
    run("validate", exit_code=1)
    repair_report = run("repair", tmp_path / "repaired", "--dataset", "order_items")
    assert repair_report[1:] == [["true", "false", "false", "30"]]
    assert ["inserted", "25"] in run(
        "merge", tmp_path / "merged", "--dataset", "orders"
    )
    default_lag_report = run("resume", "--dataset", "order_items")
    assert [row[1:] for row in default_lag_report[1:]] == [
        ["20", "30", "30"],
        ["5", "10", "0"],
    ]
    zero_lag_report = run("resume", "--dataset", "order_items", "--lag-days", 0)
    assert [row[1:] for row in zero_lag_report[1:3]] == [
        ["20", "40", "0"],
        ["5", "10", "0"],
    ]


def test_query_lists_and_runs_builtin_queries(run, small_dir, tmp_path, capsys):
    assert main(["query"]) == 0
    assert "geolocation_summary: The distinct" in capsys.readouterr().out
    header, _ = run(
        "query", "geolocation_summary", "--history", small_dir, "--save-in", tmp_path
    )
    assert header == ["row_count", "postal_codes", "states", "cities"]
    assert (tmp_path / "geolocation_summary.parquet").exists()
    run("query", "load", exit_code=2)


def test_legacy_output_is_migrated_and_audited(run, tmp_path):
    legacy_args = ("--output", tmp_path / "older")
    run("generate", "--dataset", "orders", "--rows", 5, *legacy_args)
    assert run("take-over", legacy_args[1])[1][2:4] == ["timestamp", "5"]
    run("take-over", legacy_args[1], exit_code=2)
    assert run("audit")[1][1:7] == ["whole", "1", "0", "0", "5", "5"]
    (table_dir,) = (tmp_path / "output").glob("orders_*")
    (table_dir / "part-lost.parquet").touch()
    assert run("audit", "--footers-only", exit_code=1)[1][1:7] == [
        "damaged",
        "2",
        "1",
        "0",
        "5",
        "NULL",
    ]
