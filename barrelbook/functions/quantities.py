"""Column expressions for trade quantities and delivery periods.

These read the trade columns ``volume``, ``trade_uom``, ``start_date`` and ``end_date``. By
reporting convention, the delivery period excludes the start date and includes the end date, so a
full January has 30 delivery days.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions.dates import month_number

# Conversion factors to barrels, for volumes that cover the whole delivery period.
BARRELS_PER_UNIT = {
    "BBLS": Decimal("1"),
    "M3": Decimal("6.2898"),
    "CONTRACT": Decimal("1000"),
}
# The unit for volumes that are already a daily rate.
DAILY_UNIT = "BBLS_PER_DAY"


def delivery_days() -> Column:
    """Return the days from start date to end date; zero or negative for an invalid period."""
    return F.datediff("end_date", "start_date")


def first_delivery_day() -> Column:
    """Return the day after the start date, or null if the period has no delivery days."""
    return F.when(delivery_days() > 0, F.date_add("start_date", 1))


def delivery_months() -> tuple[Column, Column]:
    """Return ``first_month`` and ``last_month`` as month numbers; null without delivery days."""
    last_day = F.when(delivery_days() > 0, F.col("end_date"))
    return (
        month_number(first_delivery_day()).alias("first_month"),
        month_number(last_day).alias("last_month"),
    )


def has_known_unit() -> Column:
    """Return true if ``trade_uom`` exactly matches a supported unit."""
    return F.col("trade_uom").isin(DAILY_UNIT, *BARRELS_PER_UNIT)


def has_valid_quantity() -> Column:
    """Return true for a trade with a known unit, positive volume and at least one delivery day."""
    return (
        has_known_unit()
        & (F.col("volume") > 0)
        & (F.col("end_date") > F.col("start_date"))
    )


def barrels_per_day(
    inclusive: bool = False, strict: bool = False, volume: str = "volume"
) -> Column:
    """Return the trade's daily rate, or null for an unknown unit or a division by zero days.

    ``inclusive`` counts the start date as a delivery day. ``strict`` fails the job on an unknown
    unit or a division by zero days instead of returning null.
    """
    days = delivery_days() + int(inclusive)
    quantity = F.col(volume).cast("double")
    rate = F.when(F.col("trade_uom") == DAILY_UNIT, quantity)
    if strict:
        unknown_unit_error = F.format_string("unknown trade unit: %s", "trade_uom")
        zero_days_error = F.format_string(
            "zero delivery days to %s", F.col("end_date").cast("string")
        )
        rate = rate.when(
            ~has_known_unit().eqNullSafe(True), F.raise_error(unknown_unit_error)
        )
        rate = rate.when(days == 0, F.raise_error(zero_days_error))
    return rate.otherwise(F.try_divide(quantity * _barrels_per_unit("double"), days))


def barrels() -> Column:
    """Return the total barrels delivered over the trade's delivery period."""
    return F.col("volume") * _barrels_per_unit("double")


def exact_barrels() -> Column:
    """Return :func:`barrels` as a decimal, so ties between sums don't depend on summation order."""
    return F.col("volume") * _barrels_per_unit("decimal(14,4)")


def _barrels_per_unit(numeric_type: str) -> Column:
    factor = F.when(
        F.col("trade_uom") == DAILY_UNIT, delivery_days().cast(numeric_type)
    )
    for unit, unit_factor in BARRELS_PER_UNIT.items():
        factor = factor.when(
            F.col("trade_uom") == unit, F.lit(unit_factor).cast(numeric_type)
        )
    return factor
