"""Compute outright prices from differentials using decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, as_column
from barrelbook.schemas import ROUNDED_PRICE

# Default threshold in dollars per barrel. A differential at or below it is a steep discount.
STEEP_DISCOUNT = Decimal(-15)


def round_price(price: ColumnOrName) -> Column:
    """Round a price to its published precision: three decimal places, half away from zero."""
    return F.round(price, 3).cast(ROUNDED_PRICE)


def outright_price(base: ColumnOrName, differential: ColumnOrName) -> Column:
    """Add the rounded differential to the base price and round the result for publication."""
    return round_price(as_column(base) + round_price(differential))
