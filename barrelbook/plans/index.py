"""Job that loads the exchange's published bid-window index."""

from pyspark.sql import DataFrame

from barrelbook.feeds.index import cast_index_prices
from barrelbook.schemas import DATE, DOUBLE, LONG, PRICE, TEXT, schema
from barrelbook.storage.table import TableLayout
from barrelbook.storage.warehouse import Warehouse

INDEX_PRICES = TableLayout(
    "index_prices",
    schema(
        market=TEXT,
        trade_count=LONG,
        bbl_per_day=DOUBLE,
        m3=DOUBLE,
        avg_price=PRICE,
        bid_window=TEXT,
        window_start=DATE,
        window_end=DATE,
        as_of_date=DATE,
    ),
)


def load_index_prices(warehouse: Warehouse, index_exports: DataFrame) -> DataFrame:
    """Overwrite and return the typed index table. It has no key, so all restatements are kept."""
    return warehouse.open(INDEX_PRICES).replace(cast_index_prices(index_exports)).read()
