"""A ``foreachBatch`` sink that writes to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.sources.scratch import scratch_scope
from tillwise.sources.store import Change, Store

# Table versions written and replaced by a running stream are retained for this many more batches, then deleted.
GRACE_BATCHES = 10


def run_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    write_batch: Callable[[Change, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Pass each micro-batch to ``write_batch``, resuming from the checkpoint for ``stream_name``.

    Returns once all available input is processed. If ``every`` sets a trigger interval, such as '1 minute', the query
    keeps running instead.

    Each batch ID is committed atomically with its writes. On restart, Spark replays any batch that it had not yet
    checkpointed, and the stored ID prevents that batch from being written twice.
    """
    last_batch_key = f"stream/{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark(last_batch_key, -1):
            # This batch is already committed, but it must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.change() as txn:
            write_batch(txn, batch_df)
            txn.mark(last_batch_key, batch_id)
        store.free_replaced(GRACE_BATCHES)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{stream_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if store.mark(last_batch_key) is None:
        # No input has arrived yet. Create empty tables so that readers do not fail on missing ones.
        with store.change() as txn:
            write_batch(txn, store.spark.createDataFrame([], stream_df.schema))
            txn.mark(last_batch_key, -1)


def materialize_aggregate(
    agg_df: DataFrame, store: Store, name: str, every: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` with a small streaming aggregate on each micro-batch, and return the table."""
    run_foreach_batch(
        agg_df,
        store,
        name,
        lambda txn, batch_df: txn.replace(name, batch_df),
        "complete",
        every,
    )
    return store.read(name)
