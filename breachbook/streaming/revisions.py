"""Track each incident's latest update in Spark's state store and emit a changelog of states."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from breachbook.schema import RETRACT

# Ids that differ only in this many low bits form a block, sharing one state entry and UDF call.
_BLOCK_BITS = 8
_BLOCK_SCHEMA = (
    "incident_ids array<bigint>, micros array<bigint>, update_ids array<bigint>, "
    "contents array<string>"
)
_CHANGE_SCHEMA = (
    "incident_id bigint, micros bigint, update_id bigint, content string, sign int"
)


def compute_state_changes(updates: DataFrame, fields: Sequence[str]) -> DataFrame:
    """For each batch, emit new states with `sign` 1 and the states they replace with `sign` -1.

    States have the same columns as `get_latest_states`. Updates are deduplicated before the
    shuffle, so a frequently updated incident contributes one row per Arrow batch. A micro-batch
    reads state only for the blocks of 256 consecutive ids that it affects.
    """
    content = F.struct((F.col("change_type") == RETRACT).alias("retracted"), *fields)
    content_type = updates.select(content).schema[0].dataType
    serialized = updates.select(
        "incident_id",
        F.unix_micros("changed_at").alias("micros"),
        "update_id",
        F.to_json(content).alias("content"),
    )
    columns = serialized.columns

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sorted_batch = batch.sort_values(["micros", "update_id"])
            yield sorted_batch.drop_duplicates("incident_id", keep="last")

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {row[0]: row for row in zip(*state.get)} if state.exists else {}
        current = previous.copy()
        for batch in batches:
            for row in zip(*(batch[name].tolist() for name in columns)):
                current[row[0]] = max(row, current.get(row[0], row))
        old_states = set(previous.values())
        new_states = set(current.values())
        if new_states != old_states:
            state.update(tuple(map(list, zip(*current.values()))))
            rows = [(*row, 1) for row in new_states - old_states] + [
                (*row, -1) for row in old_states - new_states
            ]
            yield pd.DataFrame(rows, columns=[*columns, "sign"])

    deduplicated = serialized.mapInPandas(deduplicate_batches, serialized.schema)
    blocks = deduplicated.withColumn(
        "block", F.shiftright("incident_id", _BLOCK_BITS)
    ).groupBy("block")
    changes = blocks.applyInPandasWithState(
        update_state,
        _CHANGE_SCHEMA,
        _BLOCK_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.withColumn("content", F.from_json("content", content_type)).select(
        "incident_id",
        F.timestamp_micros("micros").alias("changed_at"),
        F.col("update_id").alias("last_update_id"),
        "content.*",
        "sign",
    )
