"""Run NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import breachbook
from breachbook.llm.ragged import Ragged, offsets_of
from breachbook.session import new_work_dir
from breachbook.sources.filesystem import SharedPath

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches; it yields column lists in `schema` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The Python worker is reused and would otherwise retain its peak memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array, Ragged], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map slices of `doc_id` and `text` to column lists with `func`. Other columns aren't read."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for rows, texts in text_slices(batches, slice_bytes):
            yield func(rows["doc_id"], texts)

    return map_partitions(
        docs.select("doc_id", text_bytes().alias("text")), process_partition, schema
    )


def text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield batch slices and their binary `text`, splitting once the text reaches `slice_bytes`."""
    for batch in batches:
        offsets = offsets_of(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(offsets, offsets[start] + slice_bytes))
            rows = batch[start:stop]
            yield rows, Ragged.from_binary(rows["text"])
            start = stop


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so no group spans batches. Input must be sorted by the numeric `key` column."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys, start = rows[key].to_numpy(), 0
        target_rows = len(rows) * SLICE_BYTES // max(rows.nbytes, 1)
        while start + target_rows < len(rows) and keys[start + target_rows] < keys[-1]:
            stop = int(np.searchsorted(keys, keys[start + target_rows], side="right"))
            yield rows[start:stop]
            start = stop
        pending = [rows[start:]]
    yield from pending


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Distribute breachbook to the executors, unless it was already submitted as an archive."""
    package_dir = Path(breachbook.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_path = f"{new_work_dir(spark)}/breachbook-{uuid.uuid4().hex}.zip"
    SharedPath(spark, archive_path).write_new_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
