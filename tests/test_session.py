"""Tests for the shared checkpoint directory and the job pool."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tracksieve.session import JobPool, materialize, new_workspace_path, get_shared_dir


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_workspace_path(spark, "test")
    second = new_workspace_path(spark, "test")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_writes_checkpoint_files_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(shared_dir.glob("*/rdd-*/part-*"))
    materialized_df = materialize(spark.range(10, numPartitions=3))
    assert len(set(shared_dir.glob("*/rdd-*/part-*")) - files_before) == 3
    assert materialized_df.count() == 10


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))


def test_pooled_jobs_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "catalog")
    try:
        with JobPool(spark, 2) as pool:
            assert pool.submit(sc.getLocalProperty, "team").result() == "catalog"
    finally:
        sc.setLocalProperty("team", None)
