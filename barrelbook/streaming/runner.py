"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barrelbook.sources.landing import Feed
from barrelbook.storage.scratch import scratch_scope


def process_available_batches(
    feed: Feed, checkpoint_path: str, handler: Callable[[DataFrame], object]
) -> None:
    """Call ``handler`` on each micro-batch not yet committed to ``checkpoint_path``, then stop.

    A batch is committed only after ``handler`` returns, so an interrupted batch is replayed and
    ``handler`` must be idempotent. Each batch is cached so that its source is scanned only once,
    and its scratch tables are released when it finishes.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        try:
            with scratch_scope():
                handler(feed.prepare(batch_df.persist()))
        finally:
            batch_df.unpersist()

    query = (
        feed.stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
