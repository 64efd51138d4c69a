"""Read manually maintained calendar sheets and external quotes from Parquet or CSV with a header.

Columns are matched by name, in any order. Matching is case-insensitive and treats whitespace as an
underscore. Extra columns are ignored. A missing or duplicate column fails the job.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barrelbook import schemas

# Abbreviated headers that the exchange uses for some columns.
_HEADER_ALIASES = {
    "year": "sheet_year",
    "first_trade": "first_trade_date",
    "last_trade": "last_trade_date",
}


def scan_bid_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read historical bid windows: ``bid_week``, ``start_date`` and ``end_date``."""
    return _scan_sheet(spark, path, schemas.BID_WEEKS)


def scan_notice_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the published calendar with the :data:`barrelbook.schemas.NOTICE_SHEET` schema."""
    return _scan_sheet(spark, path, schemas.NOTICE_SHEET)


def scan_holiday_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange holidays: ``sheet_year``, ``holiday_name`` and ``observed_text``."""
    return _scan_sheet(spark, path, schemas.HOLIDAY_SHEET)


def scan_benchmark_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read external quotes: ``price_date``, ``market``, ``delivery_period`` and ``quote_value``."""
    return _scan_sheet(spark, path, schemas.BENCHMARK_PRICES)


def _scan_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if path.rstrip("/").lower().endswith(".csv"):
        # All files of a sheet must have the same header.
        sheet = spark.read.csv(
            path,
            header=True,
            enforceSchema=False,
            escape='"',
            multiLine=True,
            mode="FAILFAST",
        )
    else:
        sheet = spark.read.parquet(path)
    headers = [_normalise_header(header) for header in sheet.columns]
    if invalid_cols := [name for name in schema.names if headers.count(name) != 1]:
        raise ValueError(f"{path} needs one column each for: {', '.join(invalid_cols)}")
    return sheet.select(
        *(
            sheet[headers.index(field.name)].cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def _normalise_header(header: str) -> str:
    name = re.sub(r"\s+", "_", header.strip().lower())
    return _HEADER_ALIASES.get(name, name)
