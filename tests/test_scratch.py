"""Tests for scratch directory selection when the session has no checkpoint directory yet."""

from types import SimpleNamespace

import pytest

from understudy.errors import SettingsError
from understudy.sources.scratch import scratch_folder


def make_stub_session(master, conf):
    """Build a minimal SparkSession stub, since tests cannot start a session on a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    first, second = (scratch_folder(spark, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session(master, {}), "job")


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert scratch_folder(make_stub_session("local[2]", {}), "job").startswith(
        str(tmp_path)
    )
