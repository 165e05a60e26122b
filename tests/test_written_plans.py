"""Check query plans at write time too, since materializing a table truncates its lineage."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_distributed
from understudy.queries import comparisons, curation, estimates, keys, postal, profiling
from understudy.sources.scratch import pin


@pytest.fixture
def checked_writes(monkeypatch: pytest.MonkeyPatch) -> None:
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_distributed(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.mark.usefixtures("checked_writes")
def test_detects_unpartitioned_window_in_materialized_plan(spark):
    with pytest.raises(AssertionError):
        pin(spark.range(5).selectExpr("row_number() OVER (ORDER BY id) AS place"))


@pytest.mark.usefixtures("as_if_large", "checked_writes")
@pytest.mark.parametrize(
    "query",
    [
        comparisons.compare_distributions,
        curation.merge_batches_into_history,
        estimates.approx_orphan_screen,
        keys.sample_keys_distinct,
        keys.sample_recent_keys,
        postal.geocode_customer_codes,
        profiling.profile_quantiles,
    ],
)
def test_every_step_is_distributed(spark, small_dir, query):
    assert_distributed(query(spark, small_dir))
