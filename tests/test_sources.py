"""Test I/O for landed files, sheets, exports and databases. The malformed files are synthetic."""

import os
from datetime import UTC, date

import pytest

from barrelbook import schemas
from barrelbook.feeds.settlements import parse_settlement_files
from barrelbook.operators.keys import LoadCounts
from barrelbook.plans import calendars, database, queries
from barrelbook.sources import sheets
from barrelbook.sources.exports import write_csv
from barrelbook.sources.snapshot import read_table
from barrelbook.sql_specs import load_sql_spec
from barrelbook.storage.warehouse import ROLL_CALENDAR
from tests.support import (
    assert_matches_spec,
    assert_rows,
    create_df,
    collect_rows,
    run_sql,
    settlement_file,
)


@pytest.fixture
def splitting(spark):
    """Return a session that splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    return session


def test_sheet_columns_are_resolved_by_name(spark, warehouse, tmp_path):
    def refresh_from_csv(filename, header):
        row = "2024-04-15,x,2024-04-12,2024-04-01,2024-05-01,2024"
        (tmp_path / filename).write_text(f"{header}\n{row}")
        sheet_df = sheets.scan_notice_sheet(spark, f"{tmp_path}/{filename}")
        calendars.refresh_roll_calendar(
            warehouse, create_df(spark, schemas.BID_WEEKS, []), sheet_df
        )

    refresh_from_csv(
        "sound.csv",
        "notice_date,Remarks,Last Trade,FIRST TRADE DATE,Delivery Month,Year",
    )
    with pytest.raises(ValueError, match="one column each for: notice_date"):
        refresh_from_csv(
            "unknown.csv", "Deadline,Remarks,Last Trade,First Trade,Delivery Month,Year"
        )
    expected_row = (2024, "2024-05-01", "2024-04-01", "2024-04-12", "2024-04-15")
    assert_rows(warehouse.read(ROLL_CALENDAR), [expected_row])


def test_sheets_read_identically_from_csv_and_parquet(spark, odd_dir, tmp_path):
    for name, scan in (
        ("bid_weeks", sheets.scan_bid_windows),
        ("holiday_sheet", sheets.scan_holiday_sheet),
        ("benchmark_prices", sheets.scan_benchmark_prices),
    ):
        sheet_df = scan(spark, f"{odd_dir}/{name}.parquet")
        write_csv(sheet_df, f"{tmp_path}/{name}.csv")
        assert_rows(scan(spark, f"{tmp_path}/{name}.csv"), collect_rows(sheet_df))


def test_database_load_round_trips_and_is_idempotent(spark, odd_dir):
    feeds = [
        read_table(spark, odd_dir, name)
        for name in ("settlement_exports", "trade_exports")
    ]
    with database.configured_database(spark) as db:
        db.create_table(database.DATABASE_TRADES)
        db.append(read_table(spark, odd_dir, "trades"), database.DATABASE_TRADES)
        initial_counts = database.load_feeds(db, *feeds)
        assert database.load_feeds(db, *feeds) == {
            name: LoadCounts(counts.offered, 0, counts.rejected)
            for name, counts in initial_counts.items()
        }
        trades_df = db.scan_table("trades", split_on="ref_id")
        assert trades_df.rdd.getNumPartitions() == db.connections
        assert_matches_spec(trades_df, odd_dir, "loaded_trades")
        settlements_df = db.scan_table("settlements", "settlement_date").drop(
            "contract_digest"
        )
        assert_matches_spec(settlements_df, odd_dir, "first_loaded_settlements")


def test_database_exchange_row_counts_reconcile(spark, odd_dir):
    counts_sql = f"""
        SELECT feed, sum(offered)::BIGINT, sum(added)::BIGINT, sum(already_present)::BIGINT,
               sum(rejected)::BIGINT,
               sum(added)::BIGINT + CASE feed WHEN 'trades' THEN (SELECT count(*) FROM trades)
                                              ELSE (SELECT count(*) FROM settlements) END
        FROM ({load_sql_spec("load_counts")}) GROUP BY feed
    """
    expected = collect_rows(run_sql(odd_dir, counts_sql))
    assert_rows(queries.database_table_exchange(spark, odd_dir), expected)
