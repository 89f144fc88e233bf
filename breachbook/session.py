"""Spark session setup, plus checkpointing and staging in the cluster's shared work directory."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from breachbook.errors import JobError
from breachbook.sources.filesystem import ManagedFolder, SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TINY_BYTES = 4 * 2**20
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

T = TypeVar("T")


def get_session(
    cores: int | None = None,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the launcher's session or, if `cores` is set, a local one with the given `memory`.

    These settings only tune performance; jobs produce the same results in any session.
    """
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Loops, micro-batches and report sets run the same generated code repeatedly.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    if cores is None:
        # Streaming aggregation state grows with label cardinality, so keep it on disk.
        conf["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB_STATE_STORE
    else:
        conf |= {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.showConsoleProgress": "false",
        }
    conf |= settings or {}
    return SparkSession.builder.appName("breachbook").config(map=conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and work files, shared by all executors.

    Clusters must set `spark.checkpoint.dir`. A local session may leave it unset and falls back to
    a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise JobError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = _get_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="breachbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared work directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/work-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint each partition of `df` to storage that survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, inside: str | None = None) -> DataFrame:
    """Write `df` to a staging table under `inside` or the shared work directory, and read it back.

    Unlike a checkpoint, a table has accurate size statistics. Iterative self-joins need them,
    because every join would square the size estimate that a checkpoint inherits.
    """
    path = f"{inside}/{uuid.uuid4().hex}" if inside else new_work_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `stage` function whose staging tables are deleted when the context exits."""
    location = new_work_dir(spark)
    staging_dir = ManagedFolder(spark, location)
    try:
        yield partial(stage, inside=location)
    finally:
        staging_dir.discard()


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` so that it and its downstream transformations use the config of `spark`."""
    # A union inherits the session of its left operand.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def coalesce_if_tiny(df: DataFrame, path: str) -> DataFrame:
    """Coalesce a table of at most a few megabytes on disk to one partition to avoid shuffles.

    AQE would coalesce the shuffle partitions anyway. If that is disabled, `df` is returned as is.
    """
    spark = df.sparkSession
    can_coalesce = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    should_coalesce = can_coalesce and SharedPath(spark, path).size() <= _TINY_BYTES
    return df.coalesce(1) if should_coalesce else df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
