"""Test that scratch data goes to the shared directory, and never to local disk on a cluster."""

import time
from pathlib import Path
from unittest import mock

import pytest

from wardtally import session


def test_materializes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert session.materialize(spark.range(3)).count() == 3
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert all(
        str(checkpoint_dir) in path
        for path in session.materialize_as_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_scratch_dir(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def run_slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert completed == ["slow"]
