"""Tests for scratch directory selection and cleanup of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from chunkyard import scratch
from chunkyard.session import get_conf_bytes
from tests.support import get_file_mtimes, write_files


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    stub = Mock()
    stub.conf.get.return_value = checkpoint_dir
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_folder(session_stub("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session_stub(master, None))


def test_creates_checkpoint_dir_for_local_session():
    stub = session_stub("local[2]", None)
    scratch.shared_folder(stub)
    assert Path(stub.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_failed_job_removes_only_its_own_scratch_dir(spark, tmp_path, monkeypatch):
    shared_dir = write_files(tmp_path, {"other.txt": "belongs to someone else"})
    monkeypatch.setattr(scratch, "shared_folder", lambda _spark: shared_dir)
    with pytest.raises(ConnectionError), scratch.scratch_folder(spark) as scratch_dir:
        assert scratch.materialize(spark.range(3), scratch_dir).count() == 3
        raise ConnectionError("planted")
    assert list(get_file_mtimes(tmp_path)) == ["other.txt"]


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("77", 77), ("77b", 77), ("64MB", 64 << 20)]
)
def test_size_settings_are_read_in_bytes(spark, configure, text, size):
    configure("spark.sql.autoBroadcastJoinThreshold", text)
    assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size
