"""Trading activity monitors. Late trades update existing results, however old they are."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.dates import floor_to_minutes, interval
from barrelbook.functions.quantities import barrels, has_valid_quantity
from barrelbook.functions.statistics import sum_where
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import all_not_null
from barrelbook.plans.incremental import merge_partial_aggregates, trades_unseen_by
from barrelbook.schemas import DOUBLE, EXCHANGE_TIME, LONG, PRICE, TEXT, schema
from barrelbook.storage.scratch import materialize, write_scratch_table
from barrelbook.storage.table import TableLayout, Table
from barrelbook.storage.warehouse import Warehouse

_METRIC_TYPES = {"trade_count": LONG, "low_price": PRICE, "high_price": PRICE}
_METRIC_MERGE_FUNCTIONS = {
    "trade_count": F.sum,
    "low_price": F.min,
    "high_price": F.max,
    "load_no": F.max,
}

HOURLY_ACTIVITY = TableLayout(
    "hourly_activity",
    schema(
        market=TEXT,
        hour_start=EXCHANGE_TIME,
        **_METRIC_TYPES,
        barrels=DOUBLE,
        load_no=LONG,
    ),
    key=("hour_start", "market"),
    month_of="hour_start",
)
# Bursts are keyed and partitioned by end time so that old ones can be pruned. An upsert cannot
# delete, so extending a burst leaves a tombstone (null ``trade_count``) at its previous end time.
BURSTS = TableLayout(
    "trading_bursts",
    schema(
        market=TEXT,
        first_ts=EXCHANGE_TIME,
        last_ts=EXCHANGE_TIME,
        **_METRIC_TYPES,
        load_no=LONG,
    ),
    key=("last_ts", "market"),
    month_of="last_ts",
)


def update_hourly_activity(warehouse: Warehouse) -> None:
    """Merge newly loaded trades into each market's hourly trade count, price range and barrels."""
    table = warehouse.open(HOURLY_ACTIVITY)
    with trades_unseen_by(table, warehouse) as trades:
        hourly_metrics = (
            trades.filter(all_not_null("market", "trade_ts"))
            .groupBy("market", floor_to_minutes("trade_ts", 60).alias("hour_start"))
            .agg(
                *_metric_aggregates(),
                sum_where(has_valid_quantity(), barrels()).alias("barrels"),
            )
        )
        merge_partial_aggregates(
            table, hourly_metrics, **_METRIC_MERGE_FUNCTIONS, barrels=F.sum
        )


def update_bursts(warehouse: Warehouse, pause_minutes: int = 10) -> None:
    """Sessionize newly loaded trades into per-market bursts, split by gaps over ``pause_minutes``.

    Trades in the same fixed time slot of that length always belong to one burst, so they are
    pre-aggregated by slot. This bounds the per-market sort by elapsed time, not by trade count.
    """
    table = warehouse.open(BURSTS)
    max_gap = interval(timedelta(minutes=pause_minutes))
    with trades_unseen_by(table, warehouse) as trades:
        slots = (
            trades.filter(all_not_null("market", "trade_ts"))
            .groupBy(
                "market", floor_to_minutes("trade_ts", pause_minutes).alias("slot")
            )
            .agg(
                F.min("trade_ts").alias("first_ts"),
                F.max("trade_ts").alias("last_ts"),
                *_metric_aggregates(),
            )
        )
        table.upsert(
            _merge_bursts(_find_adjacent_bursts(table, slots, max_gap), slots, max_gap)
        )


def hourly_activity(warehouse: Warehouse) -> DataFrame:
    """Return the stored activity metrics for each market and hour."""
    return warehouse.read(HOURLY_ACTIVITY).drop("load_no")


def trading_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the stored bursts, excluding tombstones."""
    return _drop_tombstones(warehouse.read(BURSTS)).drop("load_no")


def _find_adjacent_bursts(table: Table, slots: DataFrame, max_gap: Column) -> DataFrame:
    """Return stored bursts within ``max_gap`` of the time range of their market's new trades."""
    if not table.exists():
        return table.read()
    time_ranges = write_scratch_table(
        slots.groupBy("market").agg(
            (F.min("first_ts") - max_gap).alias("since"),
            (F.max("last_ts") + max_gap).alias("until"),
        ),
        F.unix_date(F.to_date(F.min("since"))).alias("first_day"),
    )
    recent_bursts = _drop_tombstones(
        table.read_after(
            F.date_from_unix_date(F.lit(time_ranges.totals["first_day"]) - 1)
        )
    )
    overlaps = (F.col("last_ts") >= F.col("since")) & (
        F.col("first_ts") <= F.col("until")
    )
    return (
        join_lookup(recent_bursts, time_ranges, ["market"], "inner")
        .filter(overlaps)
        .select(recent_bursts.columns)
    )


def _merge_bursts(
    stored_bursts: DataFrame, slots: DataFrame, max_gap: Column
) -> DataFrame:
    """Return bursts created or updated by the new slots, plus tombstones for superseded bursts."""
    market_window = Window.partitionBy("market").orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_burst_start = F.when(
        F.col("first_ts") <= previous_end + max_gap, None
    ).otherwise(F.col("first_ts"))
    changed_bursts = materialize(
        stored_bursts.unionByName(slots, allowMissingColumns=True)
        .withColumn("opening", new_burst_start)
        .withColumn("burst_start", F.max("opening").over(market_window))
        .groupBy("market", F.col("burst_start").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.count("slot").alias("new_slots"),
            F.collect_list(F.when(F.col("slot").isNull(), F.col("last_ts"))).alias(
                "old_ends"
            ),
            *(
                merge_fn(name).alias(name)
                for name, merge_fn in _METRIC_MERGE_FUNCTIONS.items()
            ),
        )
        .filter(F.col("new_slots") > 0)
    )
    superseded_end = F.explode(F.array_remove("old_ends", F.col("last_ts"))).alias(
        "last_ts"
    )
    return changed_bursts.unionByName(
        changed_bursts.select("market", superseded_end), allowMissingColumns=True
    )


def _drop_tombstones(bursts: DataFrame) -> DataFrame:
    return bursts.filter(F.col("trade_count").isNotNull())


def _metric_aggregates() -> list[Column]:
    return [
        F.count("*").alias("trade_count"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.max("load_no").alias("load_no"),
    ]
