"""Incremental updates for tables derived from the trades.

Each row of a derived table stores the ``load_no`` of the last trade load that changed it. The
maximum is the table's high-water mark and is committed atomically with the data, so each load is
processed exactly once even if a job is interrupted. A marker file caches the high-water mark, so
the table is only scanned for it after an incomplete update.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.storage.files import FileSystem
from barrelbook.storage.scratch import materialize, scratch_scope
from barrelbook.storage.table import Table
from barrelbook.storage.warehouse import TRADES, Warehouse

_BEGUN, _DONE = "begun", "done"


@contextmanager
def trades_unseen_by(derived: Table, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield the trades not yet merged into ``derived``, and mark the update done on success.

    Files from earlier loads are neither listed nor opened.
    """
    marker_dir = warehouse.progress_path(derived.layout.name)
    fs = FileSystem(warehouse.spark, marker_dir)
    marker_load_no, _, status = max(fs.names_in(marker_dir), default="").partition("-")
    if not derived.exists():
        high_water_mark = None
    else:
        high_water_mark = (
            int(marker_load_no)
            if status == _DONE
            else derived.high_water_mark("load_no")
        )

    trades = warehouse.open(TRADES)
    marker_prefix = f"{marker_dir}/{max(trades.stored_loads(), default=0):012}"
    fs.touch(f"{marker_prefix}-{_BEGUN}")
    with scratch_scope():
        yield (
            trades.read()
            if high_water_mark is None
            else trades.read_loads_after(high_water_mark)
        )
    fs.touch(f"{marker_prefix}-{_DONE}")


def merge_partial_aggregates(
    derived: Table, delta_df: DataFrame, **agg_funcs: Callable[[str], Column]
) -> None:
    """Upsert partial aggregates into ``derived``, merging each column with its given function."""
    key = list(derived.layout.key)
    if derived.exists():
        delta_df = materialize(delta_df)
        matched_df = derived.read_around(delta_df).join(delta_df, key, "left_semi")
        agg_exprs = (
            func(name).alias(name)
            for name, func in (agg_funcs | {"load_no": F.max}).items()
        )
        delta_df = matched_df.unionByName(delta_df).groupBy(key).agg(*agg_exprs)
    derived.upsert(delta_df)
