"""Parse and classify instrument labels such as ``Apr-24``, ``Q3-24`` and ``Apr/May-24``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, as_column

# Month abbreviations used in the exchange's labels.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# Maps label patterns to instrument types. The first match takes precedence.
_INSTRUMENT_TYPES = {
    _MONTHS: "Monthly",
    "H": "Half year",
    "Cal": "Calendar year",
    "Q": "Quarter",
}
# Substrings that mark a label as covering more than one month.
_MULTI_MONTH_MARKERS = ("/", "H", "Q", "Cal")


def is_monthly(instrument: ColumnOrName = "instrument") -> Column:
    """Return true for labels that are eligible for the prompt-month series.

    The check excludes multi-month markers and is case-sensitive, so ``MARCH-24`` fails and
    ``CAL 25`` passes. This rule intentionally differs from :func:`instrument_type`.
    """
    return ~F.greatest(
        *(as_column(instrument).contains(marker) for marker in _MULTI_MONTH_MARKERS)
    )


def instrument_type(instrument: ColumnOrName = "instrument") -> Column:
    """Return the delivery period type, suffixed ``_dual`` for a pair, or null if unrecognised."""
    label = as_column(instrument)
    period_type = F.coalesce(
        *(
            F.when(label.rlike(pattern), name)
            for pattern, name in _INSTRUMENT_TYPES.items()
        )
    )
    return F.concat(period_type, F.when(label.contains("/"), "_dual").otherwise(""))


def labelled_month(instrument: ColumnOrName = "instrument") -> Column:
    """Parse a single-month label like ``Apr-24`` to the first of the month; otherwise null."""
    label = as_column(instrument)
    return F.try_to_date(F.when(label.rlike(rf"\A({_MONTHS})-\d\d\z"), label), "MMM-yy")
