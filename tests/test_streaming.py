"""Tests that streaming results match batch results regardless of micro-batching or crashes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barrelbook import schemas
from barrelbook.calendars.queries import roll_calendar
from barrelbook.plans.reports import MONTHLY_VOLUMES, update_monthly_volumes
from barrelbook.plans.settlements import import_settlements
from barrelbook.plans.spot import rebuild_spot
from barrelbook.sources.snapshot import read_table
from barrelbook.storage.files import FileSystem
from barrelbook.storage.table import Table
from barrelbook.storage.warehouse import ROLL_CALENDAR, SPOT, TRADES
from barrelbook.streaming import activity, alerts, trades
from barrelbook.volumes.monthly import monthly_volume_by_market
from tests.support import assert_rows, create_df, stopping


def crash_before_write(layout):
    return stopping(Table, "_stage", when=lambda table, *_: table.layout == layout)


def crash_after_write(layout):
    return stopping(
        FileSystem, "discard", when=lambda _, path: f"/{layout.name}/" in path
    )


def test_incremental_load_skips_old_trades_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    def ingest_trades(*trade_rows):
        defaults = {
            "instrument": "May-24",
            "start_date": "2024-05-01",
            "end_date": "2024-05-31",
        }
        defaults |= {"volume": 10, "trade_uom": "BBLS_PER_DAY", "price": -20}
        records = [
            defaults | dict(zip(["ref_id", "market", "trade_ts"], trade))
            for trade in trade_rows
        ]
        load_no = F.lit(warehouse.next_load_no())
        batch_df = create_df(spark, schemas.TRADES, records).withColumn(
            "load_no", load_no
        )
        warehouse.open(TRADES).append(batch_df)
        activity.update_hourly_activity(warehouse)
        activity.update_bursts(warehouse)
        alerts.update_alerts(warehouse)
        update_monthly_volumes(warehouse)

    ingest_trades(*((n, f"G{n}", f"2024-0{1 + n % 3}-10 09:00") for n in range(12)))
    root = Path(warehouse.root)
    # Deliberately corrupt these files so that any attempt to read them fails.
    for pattern in ("trades/**/*.parquet", "trading_bursts/*=2024-01-01/*.parquet"):
        for file in root.glob(pattern):
            file.write_text("spoilt")
    ingest_trades((99, "G2", "2024-03-10 09:05"))

    rewritten_tables = sorted(
        partition_dir.parts[-3] for partition_dir in root.glob("_previous/*/*/*")
    )
    derived_layouts = (
        alerts.ALERT_STATE,
        activity.HOURLY_ACTIVITY,
        MONTHLY_VOLUMES,
        activity.BURSTS,
    )
    assert rewritten_tables == [layout.name for layout in derived_layouts]
    volumes_df = warehouse.read(MONTHLY_VOLUMES)
    assert_rows(
        volumes_df.filter("trade_count > 1"), [("2024-05-01", "G2", 2, 20.0, 2)]
    )
