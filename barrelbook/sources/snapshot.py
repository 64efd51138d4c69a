"""Read snapshots: read-only directories with one ``NAME.parquet`` table per input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook import schemas
from barrelbook.storage.warehouse import Warehouse

# Default as-of date. The snapshot is assumed to have been taken that morning.
DEFAULT_AS_OF = date(2024, 6, 1)

TABLES = {
    "settlements": schemas.SETTLEMENTS,
    "trades": schemas.TRADES,
    "trade_parties": schemas.TRADE_PARTIES,
    "settlement_exports": schemas.SETTLEMENT_EXPORTS,
    "trade_exports": schemas.TRADE_EXPORTS,
    "index_exports": schemas.INDEX_EXPORTS,
    "production": schemas.PRODUCTION,
    "benchmark_prices": schemas.BENCHMARK_PRICES,
    "bid_weeks": schemas.BID_WEEKS,
    "notice_sheet": schemas.NOTICE_SHEET,
    "holiday_sheet": schemas.HOLIDAY_SHEET,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a snapshot table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table, which may be a single file or a directory of files."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table in place as a streaming DataFrame."""
    # The file source treats a plain path as a directory; a glob pattern can also match a file.
    return spark.readStream.schema(TABLES[name]).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def snapshot_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the snapshot's stored settlements and trades."""
    return Warehouse.scratch(
        spark,
        settlements=read_table(spark, data_dir, "settlements"),
        trades=read_table(spark, data_dir, "trades").withColumn("load_no", F.lit(0)),
    )
