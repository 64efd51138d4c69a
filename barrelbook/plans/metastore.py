"""Publish the warehouse as persistent tables and views in the Spark catalog for SQL clients.

With a shared metastore, these outlive the session and always reflect the current files. Persistent
views must be defined in SQL, so the logic of the two price views is duplicated here.
"""

from barrelbook.functions.markets import BASE_MARKET, OUTRIGHT_MARKETS
from barrelbook.plans.views import BENCHMARK_VIEW, IMPLIED_VIEW
from barrelbook.prices.benchmarks import BENCHMARK_MARKETS, SPOT_PERIOD
from barrelbook.storage.warehouse import CORE_TABLES, Warehouse

_IMPLIED_SQL = f"""
SELECT settlement_date, spot.market, instrument,
       CAST(round(spot.settlement_value, 3) AS DECIMAL(18, 3)) AS differential,
       CAST(round(base.settlement_value + differential, 3) AS DECIMAL(18, 3)) AS implied_price,
       base.settlement_value AS wti_cma, spot.instrument_start_date, spot.instrument_end_date,
       first_trade_date, last_trade_date, notice_date
FROM {{database}}.spot JOIN {{database}}.settlements AS base USING (settlement_date, instrument)
WHERE base.market = '{BASE_MARKET}' AND spot.market NOT IN {OUTRIGHT_MARKETS}
"""

_BENCHMARK_SQL = f"""
WITH spot_quotes AS (
    SELECT price_date AS settlement_date, lower(rtrim(market)) AS market, quote_value
    FROM {{quotes}}
    WHERE lower(rtrim(delivery_period)) = lower('{SPOT_PERIOD}')
)
SELECT implied.*, wti.quote_value AS wti_spot, brent.quote_value AS brent_spot
FROM {{database}}.{IMPLIED_VIEW} AS implied
JOIN spot_quotes AS wti USING (settlement_date)
JOIN spot_quotes AS brent USING (settlement_date)
WHERE wti.market = lower('{BENCHMARK_MARKETS["wti"]}')
  AND brent.market = lower('{BENCHMARK_MARKETS["brent"]}')
"""


def publish_database(
    warehouse: Warehouse, database: str, quotes_table: str | None = None
) -> None:
    """Register any missing core tables in ``database``, and create or replace the price views.

    Run this after each load so that the catalog picks up new monthly partitions. The benchmark view
    is only created if ``quotes_table``, the catalog table of third-party quotes, is given.
    """
    spark = warehouse.spark
    warehouse.create_tables()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for layout in CORE_TABLES:
        warehouse.open(layout).declare(f"{database}.{layout.name}")
    views = {IMPLIED_VIEW: _IMPLIED_SQL}
    if quotes_table:
        views[BENCHMARK_VIEW] = _BENCHMARK_SQL
    for name, sql_template in views.items():
        query = sql_template.format(database=database, quotes=quotes_table)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
