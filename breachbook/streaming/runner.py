"""Write a stream to an output directory, applying each micro-batch exactly once.

All tables that a batch modifies are published in one commit, which records the batch id. If Spark
replays a batch after a restart, its id matches the recorded one and the writes are skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from breachbook.errors import OutputExistsError
from breachbook.sources.filesystem import SharedPath
from breachbook.sources.store import Commit, Store

BatchHandler = Callable[[Commit, DataFrame], None]


def run_stream(
    stream: DataFrame,
    store: Store,
    batch_handler: BatchHandler,
    trigger_interval: str | None = None,
) -> None:
    """Process the available data and stop, or keep polling at `trigger_interval` ("1 minute").

    If `stream` is an aggregation, `batch_handler` receives the groups updated by the batch.
    """
    checkpoint_dir = f"{store.root}/_stream"
    if store.tables() and not SharedPath(store.spark, checkpoint_dir).exists():
        # Batch ids would restart from zero, and new batches would be mistaken for committed ones.
        raise OutputExistsError(
            f"{store.root} holds tables, but no record of a stream's progress"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.note("batch") == batch_id:
            # Already committed, but the batch must still be consumed to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch=batch_id) as commit:
            batch_handler(commit, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.tables():
        # No data has arrived yet, so publish empty tables for readers.
        with store.commit() as commit:
            batch_handler(commit, store.spark.createDataFrame([], stream.schema))
