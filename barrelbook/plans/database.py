"""Jobs that load the feeds into a relational database instead of the Parquet warehouse."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook import schemas
from barrelbook.feeds import settlements, trades
from barrelbook.operators.keys import LoadCounts, all_not_null
from barrelbook.sources.database import Database
from barrelbook.storage.scratch import is_local
from barrelbook.storage.table import TableLayout

URL_SETTING = "spark.barrelbook.jdbc.url"

# Databases ignore trailing spaces, and often case, when comparing strings. Keying on a hash of
# market and instrument prevents collisions between codes that differ only in those ways.
DATABASE_SETTLEMENTS = TableLayout(
    "settlements",
    schemas.schema(*schemas.SETTLEMENTS, contract_digest=schemas.TEXT),
    key=("settlement_date", "contract_digest"),
)
DATABASE_TRADES = TableLayout("trades", schemas.TRADES, schemas.TRADE_KEY)


def import_history(
    database: Database, settlements_df: DataFrame, trades_df: DataFrame
) -> None:
    """Import typed historical settlements and trades, which must have one row per key."""
    database.insert_new(_with_contract_digest(settlements_df), DATABASE_SETTLEMENTS)
    database.insert_new(trades_df, DATABASE_TRADES)


def load_feeds(
    database: Database, settlement_lines: DataFrame, trade_exports: DataFrame
) -> dict[str, LoadCounts]:
    """Append new settlements and trades, and return the load counts by table name."""
    settlements_df = _with_contract_digest(
        settlements.parse_settlement_files(settlement_lines).rows
    )
    feeds = (
        (DATABASE_SETTLEMENTS, settlements_df, settlements.ARRIVAL_ORDER),
        (DATABASE_TRADES, trades.cast_trades(trade_exports), trades.ARRIVAL_ORDER),
    )
    return {
        layout.name: database.insert_new(df, layout, order)
        for layout, df, order in feeds
    }


def summarise_loads(
    database: Database, counts_by_table: Mapping[str, LoadCounts]
) -> DataFrame:
    """Return one row per loaded table with its load counts and current database row count."""
    summaries = [
        {
            "table_name": name,
            "offered": counts.offered,
            "added": counts.added,
            "already_present": counts.already_present,
            "rejected": counts.rejected,
            "row_count": database.read_query(
                f"SELECT COUNT(*) AS total FROM {name}"
            ).first()[0],
        }
        for name, counts in counts_by_table.items()
    ]
    return database.spark.createDataFrame(pa.Table.from_pylist(summaries))


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by :data:`URL_SETTING`.

    If it is unset, a local session falls back to a temporary embedded Derby database, which needs
    no server. On a cluster this raises, because executors cannot reach an embedded database.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    with tempfile.TemporaryDirectory(prefix="barrelbook-derby-") as tmp_dir:
        spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_dir}/derby.log")
        url = f"jdbc:derby:{tmp_dir}/market"
        try:
            yield Database(spark, url, {"create": "true"})
        finally:
            # Derby reports a successful shutdown as an error.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _with_contract_digest(df: DataFrame) -> DataFrame:
    digest = F.sha2(F.to_json(F.array(*schemas.CONTRACT)), 256)
    return df.withColumn(
        "contract_digest", F.when(all_not_null(*schemas.CONTRACT), digest)
    )
