"""Restate the volume report using the exchange's latest trade data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.quantities import barrels_per_day
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import all_not_null, select_rows_to_insert
from barrelbook.quality.anomalies import find_duplicate_trades
from barrelbook.quality.revisions import find_missing_trades
from barrelbook.schemas import TRADE_KEY, TRADE_TERMS
from barrelbook.storage.scratch import materialize
from barrelbook.volumes.monthly import (
    filter_reportable_trades,
    reported_rate,
    sum_by_delivery_month,
)


def restate_volumes(trades: DataFrame, exports: DataFrame) -> DataFrame:
    """Reconcile ``reported`` barrels per day to a ``restated`` figure for each month and market.

    The report uses the first-seen version of every stored or exported trade. The restatement
    removes ``cancelled`` trades, then duplicates among the rest (``entered_twice``), and applies
    the ``amended`` volumes of the remaining trades. The adjustments are signed, so adding them to
    ``reported`` gives ``restated``.
    """
    columns = [*TRADE_KEY, *TRADE_TERMS, "trade_ts"]
    incoming = exports.select(*columns, "ingest_seq")
    new_trades = select_rows_to_insert(incoming, trades, TRADE_KEY, ["ingest_seq"])
    all_trades = trades.select(columns).unionByName(new_trades.select(columns))
    all_trades = materialize(
        _flag_trades(all_trades, find_missing_trades(trades, exports), "is_cancelled")
    )
    flagged = _flag_trades(
        all_trades,
        find_duplicate_trades(all_trades.filter("NOT is_cancelled")),
        "is_repeat",
    )
    flagged = join_lookup(flagged, _get_latest_volumes(exports), TRADE_KEY, unique=True)

    rate = reported_rate()
    amended_rate = F.coalesce(barrels_per_day(volume="latest_volume"), rate)
    is_valid = ~F.col("is_cancelled") & ~F.col("is_repeat")
    return sum_by_delivery_month(
        filter_reportable_trades(flagged).filter(F.col("market").isNotNull()),
        ["market"],
        reported=rate,
        cancelled=F.when(F.col("is_cancelled"), -rate).otherwise(0.0),
        entered_twice=F.when(F.col("is_repeat"), -rate).otherwise(0.0),
        amended=F.when(is_valid, amended_rate - rate).otherwise(0.0),
        restated=F.when(is_valid, amended_rate).otherwise(0.0),
    )


def _flag_trades(trades: DataFrame, findings: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column that is true for trades present in ``findings``.

    The size of ``findings`` is measured before the join is planned. Otherwise Spark would shuffle
    all trades before switching to a broadcast join, and individual tasks would read back the entire
    output of several scan tasks.
    """
    flags = findings.select("ref_id", F.lit(True).alias(flag_col))
    return join_lookup(trades, flags, TRADE_KEY, unique=True).fillna({flag_col: False})


def _get_latest_volumes(exports: DataFrame) -> DataFrame:
    """Return each trade's first non-null volume from the latest export that has one."""
    sort_key = F.struct("exported_at", -F.col("ingest_seq"))
    with_volume = exports.filter(all_not_null("ref_id", "volume"))
    return with_volume.groupBy("ref_id").agg(
        F.max_by("volume", sort_key).alias("latest_volume")
    )
