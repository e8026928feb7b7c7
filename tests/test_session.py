"""Test session helpers for intermediate storage and parallel execution."""

from types import SimpleNamespace

import pytest

from farelake import session
from farelake.sources.jdbc import URL_SETTING, session_database


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    spark = mock_cluster_session({session.CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = session.new_scratch_path(spark, "rows")
    second = session.new_scratch_path(spark, "rows")
    assert first.startswith("hdfs:///shared/farelake/rows-")
    assert first != second


def test_cluster_session_does_not_fall_back_to_local_storage():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(mock_cluster_session({}))
    with pytest.raises(RuntimeError, match=URL_SETTING), session_database(
        mock_cluster_session({})
    ):
        pass


def test_run_in_parallel_finishes_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(
            spark, lambda divisor: results.append(6 // divisor), [0, 1, 2]
        )
    assert sorted(results) == [3, 6]
