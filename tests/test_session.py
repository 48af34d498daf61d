"""Tests for session configuration, the checkpoint directory and concurrent actions."""

import tempfile
from unittest.mock import Mock

import pytest

from wardstat import session
from wardstat.jobs import stays


def session_without_checkpoints(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(session_without_checkpoints("yarn"))


def test_local_session_falls_back_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    spark = session_without_checkpoints("local[2]")
    checkpoint_dir = session.get_checkpoint_dir(spark)
    assert checkpoint_dir.startswith(str(tmp_path))
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = session.scratch_table(spark.range(3))
    assert scratch_df.count() == 3
    assert all(
        session.get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in scratch_df.inputFiles()
    )


def test_job_leaves_session_config_unchanged(spark, odd_delivery):
    new_session = spark.newSession()
    for key in session.SQL_DEFAULTS:
        new_session.conf.unset(key)
    original_conf = new_session.conf.getAll
    stays.stay_waves(new_session, odd_delivery).count()
    with session.settings_in_force(
        new_session,
        {"spark.sql.shuffle.partitions": "1", "spark.wardstat.taskRows": "1"},
    ):
        assert new_session.conf.get("spark.wardstat.taskRows") == "1"
    assert new_session.conf.getAll == original_conf


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(2).count, spark.range(5).count
    ) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
