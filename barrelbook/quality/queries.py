"""Data quality queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from barrelbook.calendars.queries import roll_calendar
from barrelbook.feeds.index import cast_index_prices
from barrelbook.feeds.queries import trade_export_rows
from barrelbook.feeds.settlements import parse_settlement_files
from barrelbook.prices.queries import bid_window_index, prompt_settlements
from barrelbook.quality import anomalies, reconciliation, restatement, revisions, rules
from barrelbook.sources.snapshot import read_table


def instrument_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery-period label in use, with its type and spot eligibility."""
    settlements = read_table(spark, data_dir, "settlements")
    return rules.build_instrument_catalog(
        settlements, read_table(spark, data_dir, "trades")
    )


def trade_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trades that would break or distort the volume reports, with the failed rule."""
    trades = read_table(spark, data_dir, "trades")
    return rules.audit_trades(trades, read_table(spark, data_dir, "settlements"))


def trade_party_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with missing or identical counterparties, and orphaned party records."""
    table_names = ("trade_parties", "trades", "trade_exports")
    return rules.audit_parties(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def settlement_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored settlements that would be excluded from or distort spot and implied prices."""
    settlements = read_table(spark, data_dir, "settlements")
    return rules.audit_settlements(settlements, roll_calendar(spark, data_dir))


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate trades with different IDs, which deduplication by key misses."""
    return anomalies.find_duplicate_trades(read_table(spark, data_dir, "trades"))


def trade_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose price is an outlier for their contract and trade date."""
    return anomalies.find_price_outliers(read_table(spark, data_dir, "trades"))


def stale_settlement_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose settlement price is unchanged for five or more consecutive quotes."""
    return anomalies.find_stale_runs(read_table(spark, data_dir, "settlements"))


def settlement_ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price corrections that the first-write-wins load discards."""
    settlements = read_table(spark, data_dir, "settlements")
    incoming = parse_settlement_files(
        read_table(spark, data_dir, "settlement_exports")
    ).rows
    return revisions.find_ignored_corrections(incoming, settlements)


def trades_vanished_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades unexpectedly missing from the latest export, which suggests cancellation."""
    trades = read_table(spark, data_dir, "trades")
    return revisions.find_missing_trades(trades, trade_export_rows(spark, data_dir))


def settlement_vs_traded_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published settlement with the contract's average trade price that day."""
    settlements = read_table(spark, data_dir, "settlements")
    return reconciliation.reconcile_settlements_with_trades(
        settlements, read_table(spark, data_dir, "trades")
    )


def index_vs_spot_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bid window's final published index with its average prompt settlement."""
    index_prices = cast_index_prices(read_table(spark, data_dir, "index_exports"))
    return reconciliation.reconcile_index_with_spot(
        index_prices, prompt_settlements(spark, data_dir)
    )


def index_vs_traded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exchange's daily running index with the index computed from stored trades."""
    index_prices = cast_index_prices(read_table(spark, data_dir, "index_exports"))
    return reconciliation.reconcile_index_with_trades(
        index_prices, bid_window_index(spark, data_dir)
    )


def volume_report_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume report adjusted for cancelled, duplicate and amended trades."""
    trades = read_table(spark, data_dir, "trades")
    return restatement.restate_volumes(trades, trade_export_rows(spark, data_dir))
