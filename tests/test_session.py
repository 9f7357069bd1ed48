"""Tests for checkpoint directory configuration and the other session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from puddlecast.session import (
    run_concurrently,
    materialise,
    unique_run_dir,
    materialise_and_clean_up,
    get_checkpoint_dir,
)


def make_fake_session(master, conf):
    """Return a minimal SparkSession stub, so cluster behaviour can be tested without a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_run_dirs_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_dir = unique_run_dir(cluster_session, "job")
    second_dir = unique_run_dir(cluster_session, "job")
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/job-")


def test_only_local_session_falls_back_to_temp_dir():
    local_session = make_fake_session("local[2]", {})
    assert (
        get_checkpoint_dir(local_session)
        == get_checkpoint_dir(local_session)
        == local_session.sparkContext.getCheckpointDir()
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_materialise_and_clean_up_removes_only_intermediate_tables(spark):
    def list_materialised_tables():
        return {
            path.name.rpartition("-")[0]
            for path in Path(get_checkpoint_dir(spark)).glob("settling-*")
        }

    input_df = materialise(spark.range(3), "settling-input")
    result_df = materialise_and_clean_up(
        lambda: materialise_and_clean_up(
            lambda: materialise(input_df, "settling-step"), "settling-part"
        ),
        "settling-result",
    )
    assert list_materialised_tables() == {"settling-input", "settling-result"}
    assert result_df.count() == input_df.count() == 3
