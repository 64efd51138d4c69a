"""Detect later revisions by the exchange, which the first-write-wins loads ignore."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.calendars.coverage import LOOKBACK_MONTHS
from barrelbook.feeds import settlements as settlement_feed
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import all_not_null, first_row_per_key, last_row_per_key
from barrelbook.operators.series import with_run_number
from barrelbook.schemas import EXCHANGE_TIME, SETTLEMENT_KEY


def find_ignored_corrections(incoming: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return parsed settlement rows whose price differs from the one a load keeps for their key."""
    incoming_value = F.col("settlement_value")
    return (
        join_lookup(
            incoming,
            find_conflicting_keys(incoming, settlements),
            SETTLEMENT_KEY,
            "inner",
        )
        .filter(~incoming_value.eqNullSafe(F.col("kept_value")))
        .select(
            "file_date",
            "fetched_at",
            "line_no",
            *SETTLEMENT_KEY,
            "was_stored",
            "kept_value",
            incoming_value.alias("offered_value"),
            (incoming_value - F.col("kept_value")).alias("difference"),
        )
    )


def find_conflicting_keys(incoming: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return the keys with at least one incoming price that differs from their ``kept_value``."""
    incoming = incoming.filter(all_not_null(*SETTLEMENT_KEY))
    # Wrap the price in a struct so that min and max do not skip nulls.
    price_struct = F.struct("settlement_value")
    per_key = incoming.groupBy(*SETTLEMENT_KEY).agg(
        F.min_by("settlement_value", F.struct(*settlement_feed.ARRIVAL_ORDER)).alias(
            "first_value"
        ),
        (F.min(price_struct) != F.max(price_struct)).alias("offers_differ"),
    )
    # Broadcast the incoming dates (one narrow row each) to filter the history before the shuffle.
    incoming_dates = F.broadcast(incoming.select("settlement_date").distinct())
    stored = settlements.join(incoming_dates, "settlement_date", "left_semi").select(
        *SETTLEMENT_KEY, F.struct("settlement_value").alias("stored")
    )
    was_stored = F.col("stored").isNotNull()
    kept_value = F.when(was_stored, F.col("stored.settlement_value")).otherwise(
        F.col("first_value")
    )
    return (
        per_key.join(stored, list(SETTLEMENT_KEY), "left")
        .filter(F.col("offers_differ") | ~kept_value.eqNullSafe(F.col("first_value")))
        .select(
            *SETTLEMENT_KEY,
            was_stored.alias("was_stored"),
            kept_value.alias("kept_value"),
        )
    )


def find_pending_corrections(incoming: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return the rows to upsert so that each key has its latest published price.

    The ``outcome`` is ``inserted`` for a new key, which takes all its values from the incoming row,
    or ``updated`` for an existing key with a changed price, which keeps its stored delivery period.
    """
    priced = incoming.filter(all_not_null(*SETTLEMENT_KEY, "settlement_value"))
    latest = last_row_per_key(priced, SETTLEMENT_KEY, settlement_feed.ARRIVAL_ORDER)
    period_cols = ("instrument_start_date", "instrument_end_date")
    stored = settlements.select(
        *SETTLEMENT_KEY, F.struct("settlement_value", *period_cols).alias("old")
    )
    is_new = F.col("old").isNull()
    return (
        latest.join(stored, list(SETTLEMENT_KEY), "left")
        .filter(~F.col("settlement_value").eqNullSafe(F.col("old.settlement_value")))
        .select(
            *SETTLEMENT_KEY,
            "settlement_value",
            *(
                F.when(is_new, F.col(c)).otherwise(F.col("old")[c]).alias(c)
                for c in period_cols
            ),
            "fetched_at",
            F.when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )


def build_version_history(exports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each trade's price and volume from the parsed exports.

    Each export is deduplicated first, so a trade's window partition has one row per export.
    """
    keyed_rows = exports.filter(F.col("ref_id").isNotNull())
    keyed_rows = keyed_rows.select(
        "ref_id", "exported_at", "ingest_seq", "price", "volume"
    )
    deduplicated = first_row_per_key(
        keyed_rows, ["ref_id", "exported_at"], ["ingest_seq"]
    )
    versions = (
        with_run_number(
            deduplicated, ["ref_id"], "exported_at", ["price", "volume"], "version"
        )
        .groupBy("ref_id", "version", "price", "volume")
        .agg(F.min("exported_at").alias("valid_from"), F.count("*").alias("sightings"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("ref_id").orderBy("version")
    )
    return versions.withColumn("valid_to", valid_to).select(
        "ref_id", "version", "price", "volume", "valid_from", "valid_to", "sightings"
    )


def find_missing_trades(trades: DataFrame, exports: DataFrame) -> DataFrame:
    """Return known trades that are in the latest export's lookback window but missing from it.

    These trades were likely cancelled. A trade is known if it is stored or appears in any export.
    Stored values take precedence over those of the trade's first exported row.
    """
    latest_export_ts = exports.agg(F.max("exported_at")).scalar()
    min_exported_id = exports.agg(F.min("ref_id")).scalar()
    lookback_start = F.add_months(F.to_date(latest_export_ts), -LOOKBACK_MONTHS).cast(
        EXCHANGE_TIME
    )
    in_lookback = F.col("trade_ts").between(lookback_start, latest_export_ts)
    details = F.struct("market", "trade_ts")
    exported = (
        exports.filter(F.col("ref_id").isNotNull())
        .groupBy("ref_id")
        .agg(
            F.min_by(details, "ingest_seq").alias("listed"),
            F.max("exported_at").alias("last_seen_at"),
        )
    )
    # Filter out older trades before the shuffle: they can neither be missing nor match an export.
    stored = trades.filter(in_lookback | (F.col("ref_id") >= min_exported_id))
    return (
        stored.select("ref_id", details.alias("stored"))
        .join(exported, "ref_id", "full")
        .withColumns(
            {
                "known": F.coalesce("stored", "listed"),
                "was_stored": F.isnotnull("stored"),
            }
        )
        .select("ref_id", "known.*", "was_stored", "last_seen_at")
        .filter(in_lookback & ~F.col("last_seen_at").eqNullSafe(latest_export_ts))
    )
