"""Queries for inspecting a snapshot's feeds before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.feeds import settlements, trades
from barrelbook.operators import keys
from barrelbook.schemas import SETTLEMENT_KEY, TRADE_KEY, TRADES
from barrelbook.sources.snapshot import read_table


def settlement_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid settlement files into one typed table, regardless of column layout."""
    lines = read_table(spark, data_dir, "settlement_exports")
    return settlements.parse_settlement_files(lines).rows.drop("path")


def normalize_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields extracted from valid data lines, for debugging nulls after casting."""
    normalized = settlements.normalize_settlements(
        read_table(spark, data_dir, "settlement_exports")
    )
    flag_columns = ("is_data", "lacks_header", "is_malformed")
    return normalized.filter("is_data AND NOT lacks_header AND NOT is_malformed").drop(
        "path", *flag_columns
    )


def settlement_faulty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cause a settlement file to be rejected, with the reason for each."""
    return settlements.find_malformed_lines(
        read_table(spark, data_dir, "settlement_exports")
    )


def trade_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all downloaded trade rows with typed columns. Unparseable values become null."""
    return trades.cast_trades(read_table(spark, data_dir, "trade_exports"))


def first_trade_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate downloaded trades, keeping the first occurrence of each."""
    keyed_exports = read_table(spark, data_dir, "trade_exports").filter(
        keys.all_not_null(*TRADE_KEY)
    )
    deduplicated = keys.first_row_per_key(
        keyed_exports, TRADE_KEY, trades.ARRIVAL_ORDER
    )
    return trades.cast_trades(deduplicated).select(*TRADES.names, "exported_at")


def unseen_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that a load would insert, as a dry run."""
    new_trades = keys.select_rows_to_insert(
        read_table(spark, data_dir, "trade_exports"),
        read_table(spark, data_dir, "trades"),
        TRADE_KEY,
        trades.ARRIVAL_ORDER,
    )
    return trades.cast_trades(new_trades).select(*TRADES.names, "exported_at")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would insert, skip as duplicates or reject, by feed and arrival."""
    incoming = settlements.parse_settlement_files(
        read_table(spark, data_dir, "settlement_exports")
    ).rows
    settlement_counts = keys.load_counts(
        incoming.select(*SETTLEMENT_KEY, *settlements.ARRIVAL_ORDER),
        read_table(spark, data_dir, "settlements"),
        SETTLEMENT_KEY,
        settlements.ARRIVAL_ORDER,
        arrival="fetched_at",
    )
    trade_counts = keys.load_counts(
        read_table(spark, data_dir, "trade_exports").select(
            "ref_id", "ingest_seq", "exported_at"
        ),
        read_table(spark, data_dir, "trades"),
        TRADE_KEY,
        trades.ARRIVAL_ORDER,
        arrival="exported_at",
    )
    return settlement_counts.select(
        F.lit("settlements").alias("feed"), "*"
    ).unionByName(trade_counts.withColumn("feed", F.lit("trades")))
