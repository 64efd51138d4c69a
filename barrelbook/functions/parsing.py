"""Parse string columns into typed values.

Every parser trims surrounding spaces and returns null for unparseable input. Spark's casts are
much more permissive (``1e3``, ``2024-3``, ``NaN``), so the format is validated first. Wrap a
parser in :func:`parse_strict` to fail the job on unparseable input instead.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, as_column
from barrelbook.schemas import DATE, DOUBLE, EXCHANGE_TIME, LONG, PRICE

_YEAR_PATTERN = r"(?!0000)\d{4}"
_US_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}"
_US_TIMESTAMP_PATTERN = rf"{_US_DATE_PATTERN} \d\d?:\d\d:\d\d"
_DECIMAL_PATTERN = r"[+-]?\d+(\.\d+)?"


def _matches_pattern(trimmed: Column, pattern: str) -> Column:
    return trimmed.rlike(rf"\A{pattern}\z")


def _trim_if_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.when(_matches_pattern(F.trim(text), pattern), F.trim(text))


def _to_iso_format(us_text: Column) -> Column:
    """Reorder a US date for a plain cast, which is twice as fast as parsing with a date pattern."""
    month_and_day = F.replace(
        F.substring_index(us_text, "/", 2), F.lit("/"), F.lit("-")
    )
    return F.concat(F.substring_index(us_text, "/", -1), F.lit("-"), month_and_day)


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date like ``2024-03-01``."""
    return _trim_if_matches(text, rf"{_YEAR_PATTERN}-\d\d-\d\d").try_cast(DATE)


def us_date(text: ColumnOrName) -> Column:
    """Parse a date like ``3/1/2024``, with or without zero padding."""
    trimmed = F.trim(text)
    return F.when(
        _matches_pattern(trimmed, _US_DATE_PATTERN),
        _to_iso_format(trimmed).try_cast(DATE),
    )


def us_timestamp(text: ColumnOrName) -> Column:
    """Parse an exchange timestamp like ``3/1/2024 9:05:00``, ignoring the session time zone."""
    trimmed = F.trim(text)
    date_part = F.substring_index(trimmed, " ", 1)
    time_part = F.substring_index(trimmed, " ", -1)
    iso_text = F.concat(_to_iso_format(date_part), F.lit(" "), time_part)
    return F.when(
        _matches_pattern(trimmed, _US_TIMESTAMP_PATTERN),
        iso_text.try_cast(EXCHANGE_TIME),
    )


def long_date(text: ColumnOrName) -> Column:
    """Parse a date like ``May 6, 2024``, ignoring case."""
    return F.try_to_date(
        _trim_if_matches(text, rf"[A-Za-z]+ \d\d?, {_YEAR_PATTERN}"), "MMMM d, yyyy"
    )


def parse_month_year(text: ColumnOrName) -> Column:
    """Parse a month like ``March 2023`` to the first of the month, ignoring case."""
    return F.try_to_date(
        _trim_if_matches(text, rf"[A-Za-z]+ {_YEAR_PATTERN}"), "MMMM yyyy"
    )


def delivery_label(text: ColumnOrName) -> Column:
    """Parse a label like ``March 2023 Delivery`` to the first of the month, ignoring case."""
    return F.try_to_date(
        _trim_if_matches(text, rf"(?i)[a-z]+ {_YEAR_PATTERN} Delivery"),
        "MMMM yyyy 'Delivery'",
    )


def price(text: ColumnOrName) -> Column:
    """Parse a plain decimal, rounding half away from zero to six decimal places."""
    return _trim_if_matches(text, _DECIMAL_PATTERN).try_cast(PRICE)


def real_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a finite double."""
    number = _trim_if_matches(text, _DECIMAL_PATTERN).try_cast(DOUBLE)
    return F.when(F.abs(number) < float("inf"), number)


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer-valued decimal: ``2500.0`` becomes 2500 and ``12.5`` becomes null."""
    return F.substring_index(
        _trim_if_matches(text, r"[+-]?\d+(\.0+)?"), ".", 1
    ).try_cast(LONG)


def parse_strict(
    parser: Callable[[Column], Column], text: ColumnOrName, field_name: str
) -> Column:
    """Apply ``parser``, raising an error on unparseable input. Null or blank input returns null."""
    text = as_column(text)
    error_message = F.concat(F.lit(f"unreadable {field_name}: "), text)
    return F.when(
        F.trim(text) != "", F.coalesce(parser(text), F.raise_error(error_message))
    )
