"""Streaming ingestion of trades."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barrelbook.plans.trades import insert_trades
from barrelbook.sources.landing import Feed
from barrelbook.storage.warehouse import TRADES, Warehouse
from barrelbook.streaming.runner import process_available_batches


def stream_trades(
    warehouse: Warehouse,
    feed: Feed,
    monitors: Sequence[Callable[[Warehouse], object]] = (),
    loader: Callable[[Warehouse, DataFrame], object] = insert_trades,
) -> None:
    """Deduplicate and store incoming trades, updating the ``monitors`` after every micro-batch.

    By default, batches contain ``trade_exports`` rows. For a file feed, set ``loader`` to
    :func:`barrelbook.plans.trades.load_trade_files`, which quarantines corrupt files.
    """

    def process_batch(batch_df: DataFrame) -> None:
        loader(warehouse, batch_df)
        for update_monitor in monitors:
            update_monitor(warehouse)

    process_available_batches(feed, warehouse.progress_path(TRADES.name), process_batch)
