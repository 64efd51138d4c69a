"""Explicit schemas and keys for the inputs and core tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
EXCHANGE_TIME = TimestampNTZType()
PRICE = DecimalType(18, 6)
PRICE_CHANGE = DecimalType(19, 6)
PRICE_SUM = DecimalType(28, 6)
ROUNDED_PRICE = DecimalType(18, 3)


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields followed by the named nullable columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


CONTRACT = ("market", "instrument")
SETTLEMENT_KEY = ("settlement_date", *CONTRACT)
TRADE_KEY = ("ref_id",)
TRADE_TERMS = (*CONTRACT, "start_date", "end_date", "volume", "trade_uom", "price")

SETTLEMENTS = schema(
    settlement_date=DATE,
    market=TEXT,
    instrument=TEXT,
    settlement_value=PRICE,
    instrument_start_date=DATE,
    instrument_end_date=DATE,
)

SPOT = schema(
    *SETTLEMENTS, first_trade_date=DATE, last_trade_date=DATE, notice_date=DATE
)

TRADES = schema(
    ref_id=LONG,
    market=TEXT,
    delivery_point=TEXT,
    carrier=TEXT,
    price_index=TEXT,
    instrument=TEXT,
    start_date=DATE,
    end_date=DATE,
    volume=LONG,
    trade_uom=TEXT,
    price=PRICE,
    trade_ts=EXCHANGE_TIME,
    trade_type=TEXT,
    settlement=TEXT,
    invoice_uom=TEXT,
    direct_drive=TEXT,
)

TRADE_PARTIES = schema(ref_id=LONG, seller_id=LONG, buyer_id=LONG)

ROLL_CALENDAR = schema(
    year=INT,
    delivery_month=DATE,
    first_trade_date=DATE,
    last_trade_date=DATE,
    notice_date=DATE,
)

HOLIDAYS = schema(year=INT, holiday_name=TEXT, observed_date=DATE, holiday_type=TEXT)

SETTLEMENT_EXPORTS = schema(
    file_date=DATE, fetched_at=EXCHANGE_TIME, line_no=LONG, line_text=TEXT
)

TRADE_EXPORTS = schema(
    ingest_seq=LONG,
    exported_at=EXCHANGE_TIME,
    ref_id=LONG,
    **dict.fromkeys(TRADES.names[1:], TEXT),
)

INDEX_EXPORTS = schema(
    market=TEXT,
    trade_count=TEXT,
    bbl_per_day=TEXT,
    m3=TEXT,
    avg_price=TEXT,
    bid_window=TEXT,
    window_start=TEXT,
    window_end=TEXT,
    as_of_date=TEXT,
)

PRODUCTION = schema(
    field_id=LONG,
    delivery_month=DATE,
    market=TEXT,
    bbl_per_day=DOUBLE,
    reported_on=DATE,
)

BENCHMARK_PRICES = schema(
    price_date=DATE, market=TEXT, delivery_period=TEXT, quote_value=PRICE
)

BID_WEEKS = schema(bid_week=TEXT, start_date=TEXT, end_date=TEXT)

NOTICE_SHEET = schema(
    sheet_year=INT,
    delivery_month=TEXT,
    first_trade_date=TEXT,
    last_trade_date=TEXT,
    notice_date=TEXT,
)

HOLIDAY_SHEET = schema(sheet_year=INT, holiday_name=TEXT, observed_text=TEXT)
