"""Type casting for the exchange's published bid-window index."""

from pyspark.sql import DataFrame

from barrelbook.functions import parsing


def cast_index_prices(exports: DataFrame) -> DataFrame:
    """Cast the numeric and date columns. Unparseable values become null."""
    return exports.withColumns(
        {
            "trade_count": parsing.whole_number("trade_count"),
            "bbl_per_day": parsing.real_number("bbl_per_day"),
            "m3": parsing.real_number("m3"),
            "avg_price": parsing.price("avg_price"),
            "window_start": parsing.iso_date("window_start"),
            "window_end": parsing.iso_date("window_end"),
            "as_of_date": parsing.iso_date("as_of_date"),
        }
    )
