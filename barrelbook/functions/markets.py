"""Parse and classify market codes. Comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, as_column

# The exchange's two outright markets. Every other price is a differential to the base market.
BASE_MARKET = "CS"
OUTRIGHT_MARKETS = ("CS", "CL")

# Settlement types: physical delivery or cash settlement.
PHYSICAL = "Physical"
FINANCIAL = "Financial"


def is_base(market: ColumnOrName = "market") -> Column:
    """Return true for the base market, the WTI calendar-month average."""
    return as_column(market) == BASE_MARKET


def is_differential(market: ColumnOrName = "market") -> Column:
    """Return true for grades and spreads, which are not quoted as outright prices."""
    return ~as_column(market).isin(*OUTRIGHT_MARKETS)


def is_combination(market: ColumnOrName = "market") -> Column:
    """Return true for any code containing a slash, even if it is not a well-formed spread."""
    return as_column(market).contains("/")


def is_grade(market: ColumnOrName = "market") -> Column:
    """Return true for a single grade quoted as a differential to the base."""
    return is_differential(market) & ~is_combination(market)


def is_spread(market: ColumnOrName = "market") -> Column:
    """Return true for a code of the form ``A/B``, which is priced as A minus B."""
    return is_combination(market) & as_column(market).rlike(r"\A[^/]+/[^/]+\z")


def first_leg(market: ColumnOrName = "market") -> Column:
    """Return the text before the first slash, or the whole code if it has no slash."""
    return F.substring_index(market, "/", 1)


def second_leg(market: ColumnOrName = "market") -> Column:
    """Return the text after the last slash."""
    return F.substring_index(market, "/", -1)
