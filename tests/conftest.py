"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from breachbook.schema import TABLE_SCHEMAS
from breachbook.session import CHECKPOINT_DIR_KEY, get_session
from breachbook.sources.filesystem import SharedPath
from breachbook.sources.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.samples import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "1000",
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4,2]",
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    previous_settings = []

    def set_option(name: str, value: object) -> None:
        previous_settings.append((name, spark.conf.get(name)))
        spark.conf.set(name, value)

    yield set_option
    for name, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[str, object], None]) -> None:
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return a store whose output directory doesn't exist yet."""
    return Store(spark, str(tmp_path / "output"))


def _interrupt_run(
    run: Callable[[], object], after_commits: int, publish_last: bool
) -> None:
    publish = SharedPath.rename_to_new
    attempts = count()

    def publish_or_raise(staging_path: SharedPath, commit_path: SharedPath) -> bool:
        if next(attempts) < after_commits:
            return publish(staging_path, commit_path)
        if publish_last:
            publish(staging_path, commit_path)
        raise RuntimeError("the run was stopped")

    with patch.object(SharedPath, "rename_to_new", publish_or_raise):
        with pytest.raises(Exception, match="the run was stopped"):
            run()


@pytest.fixture
def stop_before_commit() -> Callable[..., None]:
    """Interrupt a run after a commit's files are written but before they are published."""
    return partial(_interrupt_run, after_commits=0, publish_last=False)


@pytest.fixture
def stop_after_commit() -> Callable[..., None]:
    """Interrupt a run after its commit is recorded but before any files are moved into place."""
    return partial(_interrupt_run, after_commits=0, publish_last=True)
