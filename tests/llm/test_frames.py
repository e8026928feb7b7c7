"""Tests for the lifecycle of materialized intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from farelake.llm.frames import materialize, materialize_with_cleanup


def is_on_disk(df):
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    earlier_df = materialize(spark.range(5))
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.append(materialize(earlier_df.filter("id > 1")))
        return intermediate_dfs[0].filter("id < 4")

    result_df = materialize_with_cleanup(spark, run_job)
    later_df = materialize(spark.range(1))
    assert sorted(result_df.collect()) == [(2,), (3,)]
    assert (
        is_on_disk(earlier_df)
        and is_on_disk(later_df)
        and not is_on_disk(intermediate_dfs[0])
    )


def test_failed_job_cleans_up_intermediate_tables(spark):
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.append(materialize(spark.range(5)))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        materialize_with_cleanup(spark, run_job)
    assert not is_on_disk(intermediate_dfs[0])
