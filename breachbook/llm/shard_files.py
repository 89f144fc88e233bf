"""Binary shard files written directly by Spark tasks and committed through a manifest.

A task writes to a temporary file and renames it on completion. Retries are idempotent: they write
the same bytes under the same name. The manifest, with one row per file, is renamed into place the
same way once all tasks have succeeded. Readers only open files listed in the manifest, so they
never see partial output from an interrupted run.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from breachbook.errors import ConcurrentWriteError, InvalidInputError, OutputExistsError
from breachbook.session import shuffle_partitions
from breachbook.sources.filesystem import SharedPath


class ShardFolder:
    """Executor-side access to a folder, given a mounted path or a URI that Arrow supports."""

    def __init__(self, location: str):
        parsed_uri = urlparse(location)
        if parsed_uri.scheme in ("", "file"):
            self._system = LocalFileSystem(use_mmap=True)
            self._root = Path(parsed_uri.path).absolute()
        else:
            self._system, self._root = FileSystem.from_uri(location)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing, and rename it to `name` only if the block succeeds."""
        self._system.create_dir(str(self._root))
        temp_path = f"{self._root}/.{name}.{uuid.uuid4().hex}.open"
        stream = self._system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        )
        try:
            with stream:
                yield stream
        except BaseException:
            self._system.delete_file(temp_path)
            raise
        self._system.move(temp_path, f"{self._root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access. Files on a mounted path are memory-mapped."""
        return self._system.open_input_file(f"{self._root}/{name}")


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return SharedPath(spark, _manifest_path(folder)).exists()


def require_uncommitted(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` is already committed, since readers may be using its files.

    A folder left by an interrupted run can be reused.
    """
    if _is_committed(spark, folder):
        raise OutputExistsError(f"{folder} already holds committed files")


def commit_manifest(manifest: DataFrame, folder: str) -> None:
    """Commit the files listed in `manifest` by writing it as JSON Lines to `<folder>/manifest`."""
    spark = manifest.sparkSession
    temp_path = f"{folder.rstrip('/')}/_manifest-{uuid.uuid4().hex}"
    manifest.write.json(temp_path)
    if not SharedPath(spark, temp_path).rename_to_new(
        SharedPath(spark, _manifest_path(folder))
    ):
        raise ConcurrentWriteError(f"another run has written to {folder}")


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Return the committed manifest, repartitioned by `name` so tasks can read files in parallel."""
    if not _is_committed(spark, folder):
        raise InvalidInputError(f"{folder} has no committed manifest")
    manifest = spark.read.schema(schema).json(_manifest_path(folder), mode="FAILFAST")
    return manifest.repartition(shuffle_partitions(spark), "name")
