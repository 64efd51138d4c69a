"""Join implied prices to the WTI and Brent spot benchmarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.dates import span
from barrelbook.functions.statistics import mean
from barrelbook.operators.keys import all_not_null
from barrelbook.schemas import PRICE_CHANGE, SETTLEMENT_KEY

# Market and delivery period values that identify the benchmarks in the external quote table.
BENCHMARK_MARKETS = {"wti": "Cushing, Ok", "brent": "Europe Brent"}
SPOT_PERIOD = "Spot Price FOB"


def get_benchmark_series(quotes: DataFrame, benchmark: str) -> DataFrame:
    """Return ``wti`` or ``brent`` spot quotes as ``settlement_date`` and ``<benchmark>_spot``."""
    return quotes.filter(_matches_benchmark(benchmark)).select(
        F.col("price_date").alias("settlement_date"),
        F.col("quote_value").alias(f"{benchmark}_spot"),
    )


def prices_with_benchmarks(implied: DataFrame, quotes: DataFrame) -> DataFrame:
    """Inner join implied prices to the WTI and Brent quotes for the same date.

    Dates missing either quote are dropped, and duplicate quotes produce duplicate rows. Use
    :func:`join_latest_benchmarks` when each price must appear exactly once.
    """
    wti = get_benchmark_series(quotes, "wti")
    brent = get_benchmark_series(quotes, "brent")
    return implied.join(wti, "settlement_date").join(brent, "settlement_date")


def join_latest_benchmarks(
    implied: DataFrame, quotes: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Return one row per implied price, with its discount to each benchmark's latest quote.

    Quotes older than ``max_age_days`` are ignored. If a date has several, the highest is used.
    """
    valid_dates = span("price_date", F.date_add("price_date", max_age_days))
    quote = F.struct("price_date", "quote_value")
    latest_quotes = (
        quotes.filter(all_not_null("price_date", "quote_value"))
        .withColumn("settlement_date", F.explode(valid_dates))
        .groupBy("settlement_date")
        .agg(
            *(
                F.max(F.when(_matches_benchmark(name), quote)).alias(name)
                for name in BENCHMARK_MARKETS
            )
        )
    )

    def discount_to(benchmark: str) -> Column:
        discount = F.col(f"{benchmark}.quote_value") - F.col("implied_price")
        return discount.cast(PRICE_CHANGE).alias(f"discount_to_{benchmark}")

    # Safe to broadcast: at most one fixed-width row per calendar day.
    return implied.join(F.broadcast(latest_quotes), "settlement_date", "left").select(
        *SETTLEMENT_KEY,
        "implied_price",
        F.col("wti.price_date").alias("wti_date"),
        F.col("wti.quote_value").alias("wti_spot"),
        F.col("brent.price_date").alias("brent_date"),
        F.col("brent.quote_value").alias("brent_spot"),
        discount_to("wti"),
        discount_to("brent"),
    )


def summarise_monthly_prices(implied: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate prices by market and delivery month, over dates with both benchmarks quoted.

    Values are averaged per day first, so duplicate quotes do not give a day extra weight.
    """
    daily_quotes = (
        quotes.groupBy(F.col("price_date").alias("settlement_date"))
        .agg(
            *(
                mean(F.when(_matches_benchmark(name), F.col("quote_value"))).alias(name)
                for name in BENCHMARK_MARKETS
            )
        )
        .dropna()
    )
    avg_columns = ("differential", "implied_price", *BENCHMARK_MARKETS)
    daily_stats = (
        implied.filter(F.col("implied_price").isNotNull())
        # Safe to broadcast: at most one fixed-width row per calendar day.
        .join(F.broadcast(daily_quotes), "settlement_date")
        .withColumnRenamed("instrument_start_date", "delivery_month")
        .groupBy("market", "delivery_month", "settlement_date")
        .agg(
            F.min("differential").alias("lowest"),
            F.max("differential").alias("highest"),
            *(mean(name).alias(name) for name in avg_columns),
        )
    )
    return daily_stats.groupBy("market", "delivery_month").agg(
        F.count("*").alias("day_count"),
        F.min("lowest").alias("min_differential"),
        F.max("highest").alias("max_differential"),
        *(F.avg(name).alias(f"avg_{name}") for name in avg_columns),
    )


def _matches_benchmark(benchmark: str) -> Column:
    """Match a benchmark's spot quotes, ignoring case and trailing spaces like the source database."""

    def matches_name(column: str, name: str) -> Column:
        return F.lower(F.rtrim(column)) == name.lower()

    return matches_name("market", BENCHMARK_MARKETS[benchmark]) & matches_name(
        "delivery_period", SPOT_PERIOD
    )
