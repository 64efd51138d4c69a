"""Alerts for contracts that start trading at a steep discount."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.markets import is_differential
from barrelbook.functions.prices import STEEP_DISCOUNT
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import all_not_null
from barrelbook.operators.ordering import with_previous, with_row_number
from barrelbook.plans.incremental import trades_unseen_by
from barrelbook.schemas import (
    BOOLEAN,
    CONTRACT,
    EXCHANGE_TIME,
    INT,
    LONG,
    PRICE,
    TEXT,
    schema,
)
from barrelbook.storage.scratch import materialize
from barrelbook.storage.table import TableLayout
from barrelbook.storage.warehouse import Warehouse

ALERTS = TableLayout(
    "discount_alerts",
    schema(
        ref_id=LONG,
        market=TEXT,
        instrument=TEXT,
        exported_at=EXCHANGE_TIME,
        trade_ts=EXCHANGE_TIME,
        price=PRICE,
        alert_no=INT,
    ),
    key=("ref_id",),
)
ALERT_STATE = TableLayout(
    "discount_alert_state",
    schema(market=TEXT, instrument=TEXT, armed=BOOLEAN, alerts=INT, load_no=LONG),
    key=CONTRACT,
    buckets=16,
)

# Trades are processed in arrival order, so a late trade never retracts an alert.
_ARRIVAL_ORDER = ("load_no", "exported_at", "trade_ts", "ref_id")


def update_alerts(
    warehouse: Warehouse,
    threshold: Decimal = STEEP_DISCOUNT,
    recovery: Decimal = Decimal(1),
) -> None:
    """Generate discount alerts from newly loaded trades.

    A contract starts armed. While armed, a price at or below ``threshold`` triggers an alert and
    disarms it. A price more than ``recovery`` above ``threshold`` re-arms it. Alerts are written
    before the state, so retrying after a failure between the two writes yields the same alerts.
    """
    state_table = warehouse.open(ALERT_STATE)
    price = F.col("price")
    with trades_unseen_by(state_table, warehouse) as trades:
        signals = (
            trades.filter(is_differential() & all_not_null("instrument", "trade_ts"))
            .filter((price <= threshold) | (price > threshold + recovery))
            .select(
                *CONTRACT, *_ARRIVAL_ORDER, price, (price > threshold).alias("arms")
            )
        )
        previous_state = state_table.read_around(signals).drop("load_no")
        alerts = _detect_new_alerts(signals, previous_state)
        warehouse.open(ALERTS).insert_new(alerts)
        state_table.upsert(_compute_next_state(signals, alerts, previous_state))


def _detect_new_alerts(signals: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return a numbered alert for each threshold breach that occurs while its contract is armed.

    Prices within the hysteresis band have no effect, so the last signal alone determines the state.
    """
    lagged_signals = with_previous(signals, CONTRACT, _ARRIVAL_ORDER, ["arms"])
    breaches = lagged_signals.filter(
        ~F.col("arms") & ~F.col("previous_arms").eqNullSafe(False)
    )
    was_armed = F.coalesce("previous_arms", "armed", F.lit(True))
    new_alerts = materialize(
        join_lookup(breaches, previous_state, CONTRACT).filter(was_armed)
    )
    numbered_alerts = with_row_number(new_alerts, CONTRACT, _ARRIVAL_ORDER, "alert_no")
    alert_no = F.coalesce("alerts", F.lit(0)) + F.col("alert_no")
    return materialize(numbered_alerts.withColumn("alert_no", alert_no))


def _compute_next_state(
    signals: DataFrame, alerts: DataFrame, previous_state: DataFrame
) -> DataFrame:
    latest_state = signals.groupBy(*CONTRACT).agg(
        F.max_by("arms", F.struct(*_ARRIVAL_ORDER)).alias("armed"),
        F.max("load_no").alias("load_no"),
    )
    alert_counts = alerts.groupBy(*CONTRACT).agg(F.count("*").alias("raised"))
    return (
        latest_state.join(previous_state.drop("armed"), list(CONTRACT), "left")
        .join(alert_counts, list(CONTRACT), "left")
        .withColumn(
            "alerts", F.coalesce("alerts", F.lit(0)) + F.coalesce("raised", F.lit(0))
        )
    )
