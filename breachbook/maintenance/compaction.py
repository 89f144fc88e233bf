"""Compact the small files that accumulate as batches are appended to a table."""

from breachbook.sources.filesystem import SharedPath
from breachbook.sources.store import Store

# Well below the file size of a rebalanced write, so compacted files aren't compacted again.
SMALL_FILE_BYTES = 4 * 2**20


def compact_table(
    store: Store,
    table: str,
    partition_by: str | None = None,
    small_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact, in one commit, the partitions whose average file size is below `small_bytes`.

    The data is unchanged, and other partitions aren't read. An unpartitioned table is treated as
    one partition. A stream that writes to the table must be stopped during compaction and can
    resume afterwards.
    """
    names = store.path(table).visible_names()
    folders = [f"{table}/{name}" for name in names] if partition_by else [table]
    fragmented = [
        folder
        for folder in folders
        if _needs_compaction(store.path(folder), small_bytes)
    ]
    if not fragmented:
        return
    schema = store.read(table).schema
    reader = store.spark.read.schema(schema).option("basePath", store.folder(table))
    df = reader.parquet(*map(store.folder, fragmented)).select(schema.names)
    with store.commit() as commit:
        if partition_by:
            values = [
                folder.removeprefix(f"{table}/{partition_by}=") for folder in fragmented
            ]
            commit.append(
                table, df.hint("rebalance", partition_by), partition_by, emptied=values
            )
        else:
            commit.replace(table, df.hint("rebalance"))


def _needs_compaction(folder: SharedPath, small_bytes: int) -> bool:
    file_count = len(folder.visible_names())
    return file_count > 1 and folder.size() < file_count * small_bytes
