"""Streaming ingestion of settlements and incremental updates to the derived price tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.feeds.settlements import ARRIVAL_ORDER, parse_settlement_files
from barrelbook.functions.markets import is_base
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import first_row_per_key
from barrelbook.plans.settlements import report_skipped_files
from barrelbook.prices.implied import BASE_KEY, with_implied_price
from barrelbook.prices.spot import build_spot_prices
from barrelbook.schemas import (
    CONTRACT,
    DATE,
    EXCHANGE_TIME,
    PRICE,
    PRICE_CHANGE,
    ROUNDED_PRICE,
    SETTLEMENT_KEY,
    TEXT,
    schema,
)
from barrelbook.sources.landing import Feed
from barrelbook.storage.table import TableLayout
from barrelbook.storage.warehouse import ROLL_CALENDAR, SETTLEMENTS, SPOT, Warehouse
from barrelbook.streaming.runner import process_available_batches

CURVE_PRICES = TableLayout(
    "curve_prices",
    schema(
        settlement_date=DATE,
        market=TEXT,
        instrument=TEXT,
        differential=ROUNDED_PRICE,
        wti_cma=PRICE,
        implied_price=ROUNDED_PRICE,
        available_at=EXCHANGE_TIME,
    ),
    key=SETTLEMENT_KEY,
    month_of="settlement_date",
)
PRICE_BOARD = TableLayout(
    "price_board",
    schema(
        market=TEXT,
        instrument=TEXT,
        latest_date=DATE,
        latest_value=PRICE,
        previous_date=DATE,
        previous_value=PRICE,
        price_change=PRICE_CHANGE,
    ),
    key=CONTRACT,
    buckets=16,
)


def stream_settlements(
    warehouse: Warehouse,
    feed: Feed,
    steps: Sequence[Callable[[Warehouse, DataFrame], object]],
) -> None:
    """Parse each micro-batch of settlement files once and run ``steps`` on its rows in order.

    Unreadable files are reported and skipped. Every step is idempotent, so a batch that fails
    between two steps is completed on replay.
    """

    def process_batch(lines: DataFrame) -> None:
        batch = parse_settlement_files(lines)
        report_skipped_files(batch)
        for step in steps:
            step(warehouse, batch.rows)

    process_available_batches(
        feed, warehouse.progress_path(SETTLEMENTS.name), process_batch
    )


def store_settlements(warehouse: Warehouse, rows: DataFrame) -> None:
    """Insert rows with new keys into the settlements table, which spot and curve prices depend on."""
    warehouse.open(SETTLEMENTS).insert_new(rows, ARRIVAL_ORDER)


def extend_spot(warehouse: Warehouse, rows: DataFrame) -> None:
    """Insert prompt prices for the batch's dates into the spot table by key, including late dates."""
    settlements = warehouse.open(SETTLEMENTS).read_around(rows)
    warehouse.open(SPOT).insert_new(
        build_spot_prices(settlements, warehouse.open(ROLL_CALENDAR).read())
    )


def publish_curve_prices(warehouse: Warehouse, rows: DataFrame) -> None:
    """Publish an outright price for each contract whose differential and base are both stored.

    Either can arrive arbitrarily long after the other, so both sides of the join are read from the
    settlements table, filtered to the dates and instruments in this batch.
    """
    settlements = warehouse.open(SETTLEMENTS).read_around(rows)
    affected_settlements = join_lookup(
        settlements, rows.select(*BASE_KEY).distinct(), BASE_KEY, "left_semi"
    )
    base_prices = affected_settlements.filter(is_base()).select(
        *BASE_KEY,
        F.col("settlement_value").alias("wti_cma"),
        F.col("fetched_at").alias("base_at"),
    )
    curve_prices = with_implied_price(affected_settlements, base_prices)
    curve_prices = curve_prices.withColumn(
        "available_at", F.greatest("fetched_at", "base_at")
    )
    warehouse.open(CURVE_PRICES).insert_new(curve_prices)


def update_price_board(warehouse: Warehouse, rows: DataFrame) -> None:
    """Upsert each contract's two latest settlements, keeping the first price received per date.

    The board is the only state required: a date older than both of a contract's stored dates can
    never qualify, and a newer date that is missing from the board has not been processed yet.
    """
    board = warehouse.open(PRICE_BOARD)
    quote_structs = (
        F.struct(
            F.col(f"{prefix}_date").alias("settlement_date"),
            F.col(f"{prefix}_value").alias("settlement_value"),
        )
        for prefix in ("latest", "previous")
    )
    stored_quotes = board.read_around(rows).select(
        *CONTRACT, F.inline(F.array(*quote_structs))
    )
    # Stored quotes have a null arrival time, so they sort before any incoming row.
    quotes = rows.select(*stored_quotes.columns, *ARRIVAL_ORDER).unionByName(
        stored_quotes, allowMissingColumns=True
    )
    daily_quotes = first_row_per_key(
        quotes.dropna(subset=stored_quotes.columns), SETTLEMENT_KEY, ARRIVAL_ORDER
    )

    newest_first = Window.partitionBy(*CONTRACT).orderBy(F.desc("settlement_date"))
    ranked_quotes = daily_quotes.select(
        *CONTRACT,
        F.col("settlement_date").alias("latest_date"),
        F.col("settlement_value").alias("latest_value"),
        F.lead("settlement_date").over(newest_first).alias("previous_date"),
        F.lead("settlement_value").over(newest_first).alias("previous_value"),
        F.coalesce("fetched_at", F.lead("fetched_at").over(newest_first)).alias(
            "changed_at"
        ),
        F.row_number().over(newest_first).alias("recency"),
    )
    updates = ranked_quotes.filter(
        (F.col("recency") == 1) & F.col("changed_at").isNotNull()
    )
    price_change = F.col("latest_value") - F.col("previous_value")
    board.upsert(updates.withColumn("price_change", price_change))


ALL_STEPS = (store_settlements, extend_spot, publish_curve_prices, update_price_board)
