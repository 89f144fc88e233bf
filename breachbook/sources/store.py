"""A job's output directory: plain Parquet tables and text reports, each at `<root>/<table>`.

A run writes to `_staging` and then renames its files into place, so a run that fails or is
interrupted while writing has no effect on readers. The renames are recorded in a commit marker
first. If a run is interrupted between renames, the next run to open the directory completes them.

Replaced data is kept in `_superseded` until a retention policy cleans up that directory.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from breachbook.errors import ConcurrentWriteError, OutputExistsError
from breachbook.session import new_work_dir
from breachbook.sources.filesystem import ManagedFolder, SharedPath

SaveMode = Literal["overwrite", "errorifexists"]

# The latest commit marker, and its temporary name until all of its renames complete.
_COMMIT_FILE = "_commit.json"
_PENDING_FILE = "_pending.json"

# Only the CSV writer can add a header to every file. For a single column without line breaks,
# these options prevent any trimming, quoting or escaping.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "sep": "\r",
    "quote": "\r",
    "comment": "\r",
    "lineSep": "\n",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Store:
    """Single-writer interface to an output directory. Readers only need plain Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        if self.path(_PENDING_FILE).exists():
            self._publish(json.loads(self.path(_PENDING_FILE).read_text())["renames"])

    def path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self.folder(name))

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def tables(self) -> list[str]:
        return sorted(self._marker()["schemas"])

    def has_table(self, table: str) -> bool:
        return table in self.tables()

    def note(self, name: str) -> object:
        """Return the latest committed value of the metadata key `name`, or None."""
        return self._marker()["notes"].get(name)

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table with its stored schema, or return an empty `like` if it doesn't exist."""
        schema = self._marker()["schemas"].get(table)
        if schema is not None:
            return _read_parquet(
                self.spark, self.folder(table), StructType.fromJson(schema)
            )
        if like is None:
            raise FileNotFoundError(f"{self.root} holds no table named {table}")
        return like.limit(0)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` in a separate commit and read it back."""
        with self.commit() as commit:
            commit.replace(table, df)
        return self.read(table)

    @contextmanager
    def commit(self, **notes: object) -> Iterator["Commit"]:
        """Stage writes and publish them, with `notes` as metadata, if the block succeeds."""
        previous_marker = self._marker()
        commit = Commit(self, notes)
        staging = ManagedFolder(self.spark, self.folder(commit.staging))
        try:
            yield commit
        except Exception:
            staging.discard()
            raise
        marker = {
            "id": commit.id,
            "notes": previous_marker["notes"] | commit.notes,
            "schemas": previous_marker["schemas"] | commit.schemas,
            "renames": commit.renames(),
        }
        staged_marker = self.path(f"{commit.staging}/{_PENDING_FILE}")
        staged_marker.write_new_text(json.dumps(marker))
        if self._marker()["id"] != previous_marker[
            "id"
        ] or not staged_marker.rename_to_new(self.path(_PENDING_FILE)):
            staging.discard()
            raise ConcurrentWriteError(f"another run has written to {self.root}")
        self._publish(marker["renames"])
        staging.discard()

    def _publish(self, renames: Sequence[Sequence[str]]) -> None:
        for source, target in [*renames, (_PENDING_FILE, _COMMIT_FILE)]:
            self.path(source).move_once(self.path(target))

    def _marker(self) -> dict:
        marker = self.path(_COMMIT_FILE)
        if marker.exists():
            return json.loads(marker.read_text())
        return {"id": None, "notes": {}, "schemas": {}}


class Commit:
    """Staged writes, at most one per table. `store` is unchanged until they are published."""

    def __init__(self, store: Store, notes: dict[str, object]):
        self.store = store
        self.notes = notes
        self.id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.staging = f"_staging/{self.id}"
        self.schemas: dict[str, dict | None] = {}
        self._replaced = [_COMMIT_FILE]
        self._added: list[str] = []

    def folder(self, table: str) -> str:
        """Return the staging directory that holds a table's new files until they are published."""
        return self.store.folder(f"{self.staging}/{table}")

    def read(self, table: str) -> DataFrame:
        """Read a table's staged rows. The result is only valid until the commit completes."""
        schema = StructType.fromJson(self.schemas[table])
        return _read_parquet(self.store.spark, self.folder(table), schema)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table with `df`."""
        self.replace_folder(table)
        self._write(table, df, partition_by)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        emptied: Iterable[int | str] = (),
    ) -> None:
        """Clear the `emptied` partitions and append `df` as new files. Other files are kept."""
        if not self.store.has_table(table):
            return self.replace(table, df, partition_by)
        self._write(table, df, partition_by)
        cleared_partitions = {f"{table}/{partition_by}={value}" for value in emptied}
        self._replaced.extend(cleared_partitions)
        for folder in self._staged(table) if partition_by else [table]:
            is_new = (
                folder in cleared_partitions or not self.store.path(folder).exists()
            )
            self._added.extend([folder] if is_new else self._staged(folder))

    def replace_text(
        self, table: str, lines: DataFrame, header: str | None = None
    ) -> None:
        """Overwrite a UTF-8 text table with a single-column DataFrame, unquoted and unescaped.

        If `header` is set, every file starts with it, and each row must be one non-empty line.
        """
        if header is None:
            lines.write.text(self.replace_folder(table))
        else:
            lines.toDF(header).write.options(**_VERBATIM_CSV_OPTIONS).csv(
                self.replace_folder(table)
            )

    def replace_folder(self, table: str) -> str:
        """Register an overwrite and return the staging path for the caller to create and fill."""
        self.schemas[table] = None
        self._replaced.append(table)
        self._added.append(table)
        return self.folder(table)

    def renames(self) -> list[tuple[str, str]]:
        """Return the (source, target) renames that publish the commit."""
        superseded = [name for name in self._replaced if self.store.path(name).exists()]
        archive_renames = [
            (name, f"_superseded/{self.id}/{name}") for name in superseded
        ]
        return archive_renames + [
            (f"{self.staging}/{name}", name) for name in self._added
        ]

    def _write(self, table: str, df: DataFrame, partition_by: str | None) -> None:
        df.write.parquet(self.folder(table), partitionBy=partition_by)
        self.schemas[table] = df.schema.jsonValue()

    def _staged(self, folder: str) -> list[str]:
        names = self.store.path(f"{self.staging}/{folder}").visible_names()
        return [f"{folder}/{name}" for name in names]


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schema.names)


def open_output(
    spark: SparkSession, output: str | None, mode: SaveMode = "overwrite"
) -> Store:
    """Open a job's output directory, or a new one on shared storage if `output` is None.

    In "errorifexists" mode, an existing directory fails the job before anything is modified.
    """
    if mode not in get_args(SaveMode):
        raise ValueError(f"mode must be one of {get_args(SaveMode)}, not {mode!r}")
    if output is None:
        return Store(spark, new_work_dir(spark))
    if mode == "errorifexists" and SharedPath(spark, output).exists():
        raise OutputExistsError(f"the output folder {output} exists")
    return Store(spark, output)
