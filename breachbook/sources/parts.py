"""Update a large table by overwriting only the partitions that contain changed rows.

These tables are partitioned by the integer column `part`, which is derived from each row's key.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachbook.operators.joins import null_safe_join
from breachbook.sources.store import Commit, Store

PARTITION_COLUMN = "part"

_SUMMARY_PARTITIONS = 16


def with_hash_partition(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each summary row to one of a fixed number of partitions by hashing `keys`."""
    return summary.withColumn(
        PARTITION_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(_SUMMARY_PARTITIONS))
    )


def collect_partition_ids(rows: DataFrame) -> list[int]:
    """Collect the distinct partition IDs in `rows`, bounded by the table's partition count."""
    return sorted(
        row[PARTITION_COLUMN]
        for row in rows.select(PARTITION_COLUMN).distinct().collect()
    )


def list_stored_partitions(store: Store, table: str) -> list[int]:
    """List a table's partition IDs from its directory names, without scanning any data."""
    dir_names = store.path(table).visible_names() if store.has_table(table) else []
    return sorted(int(name.removeprefix(f"{PARTITION_COLUMN}=")) for name in dir_names)


def read_partitions(
    store: Store, table: str, parts: Iterable[int], like: DataFrame
) -> DataFrame:
    """Read the given partitions with the schema of `like`, without listing files in the others."""
    existing_parts = sorted(
        set(parts).intersection(list_stored_partitions(store, table))
    )
    if not existing_parts:
        return like.limit(0)
    reader = store.spark.read.schema(like.schema).option(
        "basePath", store.folder(table)
    )
    paths = [
        store.folder(f"{table}/{PARTITION_COLUMN}={part}") for part in existing_parts
    ]
    return reader.parquet(*paths).select(like.columns)


def rewrite_parts(
    commit: Commit, table: str, rows: DataFrame, parts: Iterable[int]
) -> None:
    """Overwrite the given partitions with `rows`, rebalanced into evenly sized files."""
    commit.append(
        table, rows.hint("rebalance", PARTITION_COLUMN), PARTITION_COLUMN, emptied=parts
    )


def upsert(
    commit: Commit,
    table: str,
    changed: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert one row per key, or delete the key if its row doesn't satisfy `keep`.

    `changed` is read more than once, so it should be checkpointed.
    """
    partition_ids = collect_partition_ids(changed)
    existing = read_partitions(commit.store, table, partition_ids, like=changed)
    unchanged = null_safe_join(existing, changed.select(*keys), keys, "anti")
    upserts = changed if keep is None else changed.filter(keep)
    rewrite_parts(commit, table, unchanged.unionByName(upserts), partition_ids)
