"""Tests that streaming results match batch results despite arrival order, crashes and replays."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.imitation import assert_column_matches_history, read_columns
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    collect_columns,
)
from understudy.operators.calendar import Dated
from understudy.operators.profile import TableProfile
from understudy.queries import streams, streams_sql
from understudy.queries import tables as t
from understudy.sources.folders import Folder
from understudy.sources.versioned import VersionedTable
from understudy.streaming import monitors
from understudy.streaming.generation import generate_per_key
from understudy.streaming.ingest import convert_records
from understudy.streaming.runner import StreamTarget, read_stream

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def run_in_pieces(spark, odd_dir, tmp_path, monkeypatch):
    """Feed tables to a streaming job in three shuffled chunks, crashing once just after a write."""

    def run(start_job, *table_names):
        tables = {
            name: pq.read_table(t.table_path(odd_dir, name)) for name in table_names
        }

        def write_chunk(chunk):
            for name, table in tables.items():
                indices = np.random.default_rng(len(name)).permutation(len(table))
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(indices[chunk::3]), tmp_path / name / f"{chunk}.parquet"
                )

        def process_available():
            sources = [
                read_stream(Folder(spark, tmp_path), name, files_per_batch=1)
                for name in table_names
            ]
            return start_job(*sources, StreamTarget(str(tmp_path / "job"))).finish()

        original_write = VersionedTable._write

        def write_and_crash(*args):
            original_write(*args)
            raise SimulatedCrash

        write_chunk(0)
        process_available()
        write_chunk(1)
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(VersionedTable, "_write", write_and_crash)
            process_available()
        write_chunk(2)
        return process_available()

    return run


def test_batch_ledger_matches_sql(run_in_pieces, odd_dir):
    def start_job(orders, items, target):
        dated_tables = (Dated(orders, t.PURCHASE_TIME), Dated(items, t.SHIPPING_LIMIT))
        return monitors.maintain_batch_ledger(
            dict(zip(t.BATCH_TABLES.values(), dated_tables)), target
        )

    ledger_df = run_in_pieces(start_job, t.ORDER_BATCHES, t.ITEM_BATCHES)
    assert_matches_sql(ledger_df, streams_sql.STREAM_BATCH_LEDGER, odd_dir)


def test_running_profile_matches_sql(run_in_pieces, odd_dir):
    def start_job(items, target):
        return monitors.maintain_numeric_profile(items, t.ITEM_NUMERIC_COLUMNS, target)

    assert_matches_sql(
        run_in_pieces(start_job, t.ITEMS), streams_sql.STREAM_RUNNING_PROFILE, odd_dir
    )


def test_key_pool_matches_sql(run_in_pieces, odd_dir):
    def start_job(orders, target):
        return monitors.maintain_key_pool(orders, "order_id", target)

    assert_matches_sql(
        run_in_pieces(start_job, t.ORDER_BATCHES), streams_sql.STREAM_KEY_POOL, odd_dir
    )


def test_daily_counts_match_sql(run_in_pieces, odd_dir):
    def start_job(orders, target):
        return monitors.maintain_daily_counts(
            Dated(orders, t.PURCHASE_TIME), "order_id", target
        )

    counts_df = run_in_pieces(start_job, t.ORDERS).toDF(
        "purchase_day", "row_count", "order_count"
    )
    assert_matches_sql(counts_df, streams_sql.STREAM_DAILY_ORDERS, odd_dir)


def test_orphan_report_matches_sql(run_in_pieces, odd_dir):
    def start_job(items, orders, target):
        child_df = items.select("row_id", "batch_date", "order_id")
        return monitors.maintain_orphan_report(child_df, orders, "order_id", target)

    report_df = run_in_pieces(start_job, t.ITEM_BATCHES, t.ORDER_BATCHES)
    assert_matches_sql(report_df, streams_sql.STREAM_ORPHAN_ITEMS, odd_dir)


def test_generates_one_deterministic_payment_per_order(spark, run_in_pieces, odd_dir):
    single_run_df = streams.stream_generate_payments(spark, odd_dir)
    synthetic = collect_columns(single_run_df)
    history = read_columns(odd_dir, t.PAYMENTS)
    order_ids = set(read_columns(odd_dir, t.ORDER_BATCHES)["order_id"]) - {None}
    assert sorted(synthetic.pop("order_id")) == sorted(order_ids)
    for name, values in synthetic.items():
        assert_column_matches_history(name, values, history[name])
    profile = TableProfile.of(
        t.load(spark, odd_dir, t.PAYMENTS).select(single_run_df.columns)
    )

    def start_job(orders, target):
        return generate_per_key(orders, "order_id", profile, target)

    assert_same_rows(
        run_in_pieces(start_job, t.ORDER_BATCHES).collect(), single_run_df.collect()
    )


def test_table_ahead_of_checkpoint_raises(spark, odd_dir, tmp_path):
    target = StreamTarget(str(tmp_path))
    target.table(spark, "pool").replace(spark.range(1), 5)
    orders = read_stream(Folder(spark, odd_dir), "order_batches.parquet")
    with pytest.raises(StreamingQueryException, match="ahead of"):
        monitors.maintain_key_pool(orders, "order_id", target).finish()


def test_applies_state_partitions_and_preserves_session_conf(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    orders = read_stream(Folder(spark, odd_dir), "order_batches.parquet")
    target = StreamTarget(str(tmp_path), state_partitions=3)
    monitors.maintain_key_pool(orders, "order_id", target).finish()
    assert len(list(tmp_path.glob("_checkpoints/pool/state/0/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


def test_converts_records_once_and_quarantines_malformed_records(spark, tmp_path):
    # The malformed records are made up for this test.
    batches = [
        ["a,TRUE", "b,maybe"],
        ['"id",flag', '"",', 'c,"open', "a,TRUE", "identity,false"],
    ]
    schema = StructType.fromDDL("id string, flag boolean")
    (tmp_path / "raw").mkdir()
    for batch_no, lines in enumerate(batches):
        pq.write_table(
            pa.table({"record_text": lines}), tmp_path / "raw" / f"{batch_no}.parquet"
        )
        raw_df = read_stream(Folder(spark, tmp_path / "raw"), "*.parquet")
        parsed_df = convert_records(
            raw_df, schema, StreamTarget(str(tmp_path))
        ).finish()
    assert_same_rows(
        parsed_df.collect(), [("a", True), ("a", True), ("", None), ("identity", False)]
    )
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert_same_rows(rejected, [("b,maybe", "bad_flag"), ('c,"open', "broken_quoting")])
