"""Volume reports, exported as CSV or maintained as an incrementally updated table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.plans.incremental import merge_partial_aggregates, trades_unseen_by
from barrelbook.schemas import DATE, DOUBLE, LONG, TEXT, schema
from barrelbook.sources.exports import replace_csv
from barrelbook.storage.scratch import materialize
from barrelbook.storage.table import TableLayout
from barrelbook.storage.warehouse import Warehouse
from barrelbook.volumes import monthly

BY_MARKET_REPORT = "volume_report_by_market"
TOTAL_REPORT = "volume_report_total"

MONTHLY_VOLUMES = TableLayout(
    "monthly_volumes",
    schema(
        delivery_month=DATE, market=TEXT, trade_count=LONG, volume=DOUBLE, load_no=LONG
    ),
    key=("delivery_month", "market"),
    buckets=16,
)


def export_volume_csv(warehouse: Warehouse, name: str, volumes: DataFrame) -> DataFrame:
    """Format ``volumes`` as a report, overwrite the CSV export ``name`` and return the report."""
    report_df = materialize(monthly.format_volume_report(volumes))
    replace_csv(monthly.order_volume_report(report_df), warehouse.export_path(name))
    return report_df


def export_volume_reports(
    warehouse: Warehouse, volumes: DataFrame
) -> dict[str, DataFrame]:
    """Export the by-market and total reports from the output of :func:`monthly.monthly_volumes`."""
    volumes = materialize(volumes)
    volumes_by_report = {
        BY_MARKET_REPORT: volumes.filter(~F.col("is_total")),
        TOTAL_REPORT: volumes.filter("is_total"),
    }
    return {
        name: export_volume_csv(warehouse, name, df)
        for name, df in volumes_by_report.items()
    }


def update_monthly_volumes(warehouse: Warehouse) -> DataFrame:
    """Merge trades loaded since the last update into the monthly volumes table, and return it."""
    table = warehouse.open(MONTHLY_VOLUMES)
    with trades_unseen_by(table, warehouse) as new_trades:
        latest_load_no = new_trades.agg(F.max("load_no")).scalar()
        delta_df = monthly.monthly_volume_by_market(new_trades).withColumn(
            "load_no", latest_load_no
        )
        merge_partial_aggregates(table, delta_df, trade_count=F.sum, volume=F.sum)
    return table.read()
