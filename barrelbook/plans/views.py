"""Session-scoped SQL views. Each reads a snapshot of its tables as of the view's creation."""

from pyspark.sql import DataFrame

from barrelbook.prices.benchmarks import prices_with_benchmarks
from barrelbook.prices.implied import implied_prices
from barrelbook.storage.warehouse import CORE_TABLES, Warehouse

IMPLIED_VIEW = "implied_prices"
BENCHMARK_VIEW = "prices_with_benchmarks"


def register_implied_view(spot: DataFrame, settlements: DataFrame) -> DataFrame:
    """Create or replace the view of outright prompt prices, and return it."""
    return _register_temp_view(implied_prices(spot, settlements), IMPLIED_VIEW)


def register_views(
    spot: DataFrame, settlements: DataFrame, benchmark_quotes: DataFrame
) -> dict[str, DataFrame]:
    """Create or replace the implied price view and the benchmark view derived from it."""
    implied = register_implied_view(spot, settlements)
    with_benchmarks = _register_temp_view(
        prices_with_benchmarks(implied, benchmark_quotes), BENCHMARK_VIEW
    )
    return {IMPLIED_VIEW: implied, BENCHMARK_VIEW: with_benchmarks}


def register_tables(warehouse: Warehouse) -> None:
    """Register each core table as a temporary view with the same name."""
    for layout in CORE_TABLES:
        _register_temp_view(warehouse.read(layout), layout.name)


def _register_temp_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
