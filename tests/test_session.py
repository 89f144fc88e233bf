"""Tests for checkpoint directories, staging tables and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from breachbook.errors import JobError
from breachbook.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    get_checkpoint_dir,
    stage,
    temporary_stages,
)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession whose context has no checkpoint directory set."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_staging_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())

    cluster = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    assert (
        get_checkpoint_dir(cluster)
        == cluster.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(JobError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_local_session_reuses_temporary_checkpoint_dir():
    session = make_stub_session("local[2]", {})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
    assert Path(get_checkpoint_dir(session)).is_dir()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_temporary_stages_deletes_only_its_own_tables(spark):
    with temporary_stages(spark) as stage_temp:
        temp_df = stage_temp(spark.range(3))
        staged_df = stage(temp_df)
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files) and staged_df.count() == 3
