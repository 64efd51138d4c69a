"""Row-level validation rules for the stored trades and settlements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.instruments import instrument_type, is_monthly, labelled_month
from barrelbook.functions.markets import is_differential
from barrelbook.functions.quantities import has_known_unit
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import all_not_null
from barrelbook.prices.implied import BASE_KEY, select_base_prices
from barrelbook.schemas import CONTRACT, SETTLEMENT_KEY, TRADE_KEY, TRADE_TERMS


def audit_trades(trades: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return one row per trade and violated ``rule``, for errors that distort volume reports."""
    settled_contracts = settlements.select(
        *CONTRACT, F.lit(True).alias("settled")
    ).distinct()
    rules = {
        "missing_field": ~all_not_null(*TRADE_TERMS, "trade_ts"),
        "unknown_unit": ~has_known_unit(),
        "empty_period": F.col("end_date") <= F.col("start_date"),
        "non_positive_volume": F.col("volume") <= 0,
        "never_settled": all_not_null(*CONTRACT) & F.col("settled").isNull(),
    }
    trade_terms = trades.select(*TRADE_KEY, *TRADE_TERMS, "trade_ts")
    return _find_rule_violations(
        join_lookup(trade_terms, settled_contracts, CONTRACT), TRADE_KEY, rules
    )


def audit_settlements(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per settlement and violated ``rule``, for errors that affect spot prices."""
    start = F.col("instrument_start_date")
    end = F.col("instrument_end_date")
    last_notice_date = calendar.agg(F.max("notice_date")).scalar()
    rules = {
        "missing_value": F.col("settlement_value").isNull(),
        "bad_period": F.coalesce(end < start, F.lit(True)),
        "label_mismatch": labelled_month() != start,
        "beyond_calendar": F.coalesce(
            F.col("settlement_date") >= last_notice_date, F.lit(True)
        ),
        "no_base_price": is_differential() & F.col("wti_cma").isNull(),
    }
    with_base_price = join_lookup(
        settlements, select_base_prices(settlements), BASE_KEY
    )
    return _find_rule_violations(with_base_price, SETTLEMENT_KEY, rules)


def build_instrument_catalog(settlements: DataFrame, trades: DataFrame) -> DataFrame:
    """Return every instrument label in use, with its classification and row count per table."""
    labels = settlements.select(
        "instrument", F.lit(False).alias("is_trade")
    ).unionByName(trades.select("instrument", F.lit(True).alias("is_trade")))
    return (
        labels.filter(F.col("instrument").isNotNull())
        .groupBy("instrument")
        .agg(
            instrument_type().alias("instrument_type"),
            is_monthly().alias("spot_eligible"),
            F.count_if(~F.col("is_trade")).alias("settlement_rows"),
            F.count_if("is_trade").alias("trade_rows"),
        )
    )


def audit_parties(
    parties: DataFrame, trades: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return one row per ``ref_id`` and violated ``rule``, for errors that prevent volume tracing.

    A trade is known if it is stored or appears in any export.
    """
    known_ids = (
        trades.select(*TRADE_KEY).union(exports.select(*TRADE_KEY)).dropna().distinct()
    )
    joined = known_ids.withColumn("is_known", F.lit(True)).join(
        parties.withColumn("is_listed", F.lit(True)), list(TRADE_KEY), "full"
    )
    rules = {
        "no_parties": F.col("is_listed").isNull(),
        "unknown_trade": F.col("is_known").isNull(),
        "missing_party": F.col("is_listed") & ~all_not_null("seller_id", "buyer_id"),
        "self_trade": F.col("seller_id") == F.col("buyer_id"),
    }
    return _find_rule_violations(joined, TRADE_KEY, rules)


def _find_rule_violations(
    df: DataFrame, key_cols: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    rule_results = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    exploded = df.select(*key_cols, rule_results.alias("rule")).withColumn(
        "rule", F.explode("rule")
    )
    return exploded.filter(F.col("rule").isNotNull())
