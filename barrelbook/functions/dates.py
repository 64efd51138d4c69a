"""Date and time arithmetic that is independent of the session time zone."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, as_column
from barrelbook.schemas import EXCHANGE_TIME

_FRIDAY, _SATURDAY = 4, 5
_DAYS_PER_BUCKET = 32
_LAST_BUCKET = 4095


def is_weekday(day: ColumnOrName) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) <= _FRIDAY


def next_weekday(day: ColumnOrName) -> Column:
    """Return the first weekday strictly after ``day``."""
    weekday = F.weekday(day)
    return F.date_add(
        day, F.when(weekday == _FRIDAY, 3).when(weekday == _SATURDAY, 2).otherwise(1)
    )


def span(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return the inclusive sequence of dates or integers, or null if ``first`` exceeds ``last``."""
    return F.when(as_column(first) <= as_column(last), F.sequence(first, last))


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since January 1970, for integer month arithmetic."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), as_column(month_index))


def day_bucket(day: ColumnOrName) -> Column:
    """Map a date to one of 4,096 ordered 32-day buckets, to turn a range join into an equi-join.

    Dates before 1970 and nulls (an unbounded start) map to the first bucket. Dates after 2328 map
    to the last. This caps any range at 4,096 buckets, even if its dates are mistyped.
    """
    bucket = F.floor(F.unix_date(day) / _DAYS_PER_BUCKET).cast("int")
    return F.least(F.greatest(bucket, F.lit(0)), F.lit(_LAST_BUCKET))


def floor_to_minutes(timestamp: ColumnOrName, minutes: int) -> Column:
    """Round an exchange timestamp down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = F.to_date(timestamp).cast(EXCHANGE_TIME)
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval for arithmetic on exchange timestamps."""
    return F.make_dt_interval(secs=F.lit(Decimal(str(duration.total_seconds()))))
