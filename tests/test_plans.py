"""Test the batch jobs for accurate reporting, idempotency and crash recovery."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barrelbook import schemas
from barrelbook.calendars.queries import roll_calendar
from barrelbook.operators.keys import LoadCounts
from barrelbook.plans import calendars, metastore, settlements, spot
from barrelbook.sources.snapshot import read_table
from barrelbook.storage.files import FileSystem
from barrelbook.storage.table import Table
from barrelbook.storage.warehouse import (
    HOLIDAYS,
    ROLL_CALENDAR,
    SETTLEMENTS,
    SPOT,
    TRADES,
)
from barrelbook.volumes.monthly import monthly_volume_by_market
from barrelbook.volumes.queries import monthly_volumes
from tests.support import (
    assert_matches_spec,
    assert_rows,
    create_df,
    settlement_file,
    stopping,
)

AS_OF = date(2024, 4, 10)
MAY_CALENDAR_ROW = (2024, "2024-05-01", "2024-04-01", "2024-04-12", "2024-04-15")


def crash_before_write(layout):
    return stopping(Table, "_stage", when=lambda table, *_: table.layout == layout)


def prices(df):
    return df.select("settlement_date", "market", "settlement_value")


@pytest.fixture
def calendar(spark):
    return create_df(spark, schemas.ROLL_CALENDAR, [MAY_CALENDAR_ROW])


@pytest.fixture
def stocked(spark, warehouse, calendar):
    """Return a warehouse with settlements and spot seeded for Tuesday 2 April only."""
    seed_row = ("2024-04-02", "HVY", "May-24", -10, "2024-05-01", "2024-05-31")
    settlements.import_settlements(
        warehouse, create_df(spark, schemas.SETTLEMENTS, [seed_row])
    )
    spot.rebuild_spot(warehouse, calendar)
    return warehouse


@pytest.fixture
def lines(spark):
    records = [
        *settlement_file("2024-03-28", "2024-04-09 05:00", ("HVY", -11)),
        *settlement_file("2024-04-02", "2024-04-09 05:00", ("HVY", -99), ("LGT", -99)),
        *settlement_file("2024-04-03", "2024-04-04 05:00", ("HVY", "n/a"), ("", -1)),
        *settlement_file("2024-04-03", "2024-04-05 05:00", ("HVY", -12), ("LGT", -2)),
        *settlement_file(
            "2024-04-04", "2024-04-05 05:00", ("HVY", -13), ("LGT", '"-3')
        ),
        *settlement_file("2024-04-06", "2024-04-07 05:00", ("HVY", -14)),
    ]
    return create_df(spark, schemas.SETTLEMENT_EXPORTS, records)


EXPECTED_AFTER_DAILY_RUN = [
    ("2024-04-02", "HVY", -10),
    ("2024-04-03", "HVY", None),
    ("2024-04-03", "LGT", -2),
]
LATE_ARRIVING_ROW = ("2024-03-28", "HVY", -11)


def test_daily_run_loads_missing_weekdays_and_appends_to_spot(stocked, lines, calendar):
    load_result, append_result = spot.run_daily_prices(stocked, lines, calendar, AS_OF)
    assert load_result.counts == LoadCounts(offered=5, added=3, rejected=1)
    assert load_result.skipped_days["malformed"] == [date(2024, 4, 4)]
    assert load_result.skipped_days["missing"][-3:] == [
        date(2024, 4, day) for day in (5, 8, 9)
    ]
    assert append_result == spot.SpotAppendResult(mark=date(2024, 4, 2), added=2)
    assert_rows(
        prices(stocked.read(SETTLEMENTS)),
        [LATE_ARRIVING_ROW, *EXPECTED_AFTER_DAILY_RUN],
    )
    assert_rows(prices(stocked.read(SPOT)), EXPECTED_AFTER_DAILY_RUN)

    files_before_rerun = set(Path(stocked.root).rglob("*"))
    spot.run_daily_prices(stocked, lines, calendar, AS_OF)
    assert set(Path(stocked.root).rglob("*")) == files_before_rerun

    assert_rows(prices(spot.backfill_spot(stocked, calendar)), [LATE_ARRIVING_ROW])
    assert spot.backfill_spot(stocked, calendar).isEmpty()
    assert_rows(
        prices(stocked.read(SPOT)), [LATE_ARRIVING_ROW, *EXPECTED_AFTER_DAILY_RUN]
    )


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stopping(
            FileSystem, "move", when=lambda _, source, target: "2024-04" in target
        ),
        lambda: crash_before_write(SPOT),
    ],
    ids=["within the load", "between the writes"],
)
def test_daily_run_recovers_after_crash(stocked, lines, calendar, stop):
    with stop():
        spot.run_daily_prices(stocked, lines, calendar, AS_OF)
    spot.run_daily_prices(stocked, lines, calendar, AS_OF)
    assert_rows(
        prices(stocked.read(SETTLEMENTS)),
        [LATE_ARRIVING_ROW, *EXPECTED_AFTER_DAILY_RUN],
    )
    assert_rows(prices(stocked.read(SPOT)), EXPECTED_AFTER_DAILY_RUN)


def test_date_range_load_includes_weekends_and_append_creates_missing_spot_table(
    warehouse, lines, calendar
):
    settlements.load_date_range(warehouse, lines, date(2024, 4, 4), date(2024, 4, 6))
    assert spot.append_after_high_water_mark(
        warehouse, calendar
    ) == spot.SpotAppendResult(None, 1)
    assert_rows(prices(warehouse.read(SPOT)), [("2024-04-06", "HVY", -14)])


def test_merge_corrections_is_idempotent(stocked, lines):
    changes_df = settlements.merge_corrections(stocked, lines)
    assert_rows(
        prices(changes_df.filter("outcome = 'updated'")), [("2024-04-02", "HVY", -99)]
    )
    assert settlements.merge_corrections(stocked, lines).isEmpty()
    assert stocked.read(SETTLEMENTS).count() == 6


def test_restatement_recovers_after_crash_and_skips_unaffected_partitions(
    spark, warehouse, calendar
):
    quotes = [
        ("2024-02-05", "HVY", "May-24", -9, "2024-05-01"),
        ("2024-03-05", "HVY", "May-24", -10, "2024-05-01"),
        ("2024-03-05", "HVY", "Apr-24", -11, "2024-04-01"),
        ("2024-04-02", "HVY", "May-24", -12, "2024-05-01"),
    ]
    settlements.import_settlements(
        warehouse, create_df(spark, schemas.SETTLEMENTS, quotes)
    )
    spot.rebuild_spot(warehouse, calendar)
    april_files = set(Path(warehouse.root).glob("spot/*=2024-04-01/*"))
    april_row = (2024, "2024-04-01", "2024-03-01", "2024-03-13", "2024-03-14")
    corrected_calendar_df = create_df(
        spark, schemas.ROLL_CALENDAR, [april_row, MAY_CALENDAR_ROW]
    )
    with stopping(
        FileSystem, "move", when=lambda _, source, target: "2024-03" in target
    ):
        spot.restate_spot(warehouse, corrected_calendar_df)
    assert spot.restate_spot(warehouse, corrected_calendar_df).isEmpty()
    expected = [("2024-03-05", "HVY", -11), ("2024-04-02", "HVY", -12)]
    assert_rows(prices(warehouse.read(SPOT)), expected)
    assert april_files and april_files == set(
        Path(warehouse.root).glob("spot/*=2024-04-01/*")
    )


def test_trading_days_left_counts_down_to_bid_window_close(spark, warehouse):
    notice_rows = [(2024, "2024-05-01", "2024-04-04", "2024-04-09", "2024-04-11")]
    holiday_rows = [
        (2024, "Thaw Eve (early close)", "Friday, April 5, 2024"),
        (2024, "Thaw Day (early close)", "Monday, April 8, 2024"),
        (2024, "Thaw Day", "Monday, April 8, 2024"),
    ]
    trading_days_df = calendars.refresh_trading_days(
        warehouse,
        create_df(spark, schemas.BID_WEEKS, []),
        create_df(spark, schemas.NOTICE_SHEET, notice_rows),
        create_df(spark, schemas.HOLIDAY_SHEET, holiday_rows),
    )
    assert_rows(
        trading_days_df.select(
            F.day("calendar_date"), "day_type", "in_bid_window", "trading_days_left"
        ),
        [
            (4, "open", True, 3),
            (5, "early_close", True, 2),
            (6, "weekend", True, 1),
            (7, "weekend", True, 1),
            (8, "holiday", True, 1),
            (9, "open", True, 1),
            (10, "open", False, 0),
        ],
    )


def test_malformed_sheet_leaves_existing_table_unchanged(spark, warehouse):
    notice_df = create_df(spark, schemas.NOTICE_SHEET, [MAY_CALENDAR_ROW])
    holidays_df = create_df(
        spark, schemas.HOLIDAY_SHEET, [(2024, "Frost Day", "Monday, January 1, 2024")]
    )
    calendars.refresh_roll_calendar(
        warehouse, create_df(spark, schemas.BID_WEEKS, []), notice_df
    )
    calendars.refresh_holidays(warehouse, holidays_df)

    # The typos are synthetic. The first is in a row that the combined calendar would exclude.
    malformed_df = create_df(
        spark, schemas.BID_WEEKS, [("June 2024 Delivery", "5/41/2024", "5/15/2024")]
    )
    with pytest.raises(Exception, match="unreadable bid window start: 5/41/2024"):
        calendars.refresh_roll_calendar(warehouse, malformed_df, notice_df)
    with pytest.raises(Exception, match="unreadable holiday date"):
        calendars.refresh_holidays(
            warehouse, holidays_df.withColumn("observed_text", F.lit("On 1/1"))
        )
    assert_rows(warehouse.read(ROLL_CALENDAR), [MAY_CALENDAR_ROW])
    assert_rows(
        warehouse.read(HOLIDAYS), [(2024, "Frost Day", "2024-01-01", "Holiday")]
    )


def test_persistent_views_reflect_table_updates_across_sessions(
    spark, warehouse, odd_dir
):
    spark.catalog.createTable("outside_quotes", f"{odd_dir}/benchmark_prices.parquet")
    metastore.publish_database(warehouse, "exchange", "default.outside_quotes")
    assert spark.table("exchange.prices_with_benchmarks").isEmpty()

    settlements.import_settlements(warehouse, read_table(spark, odd_dir, "settlements"))
    spot.rebuild_spot(warehouse, roll_calendar(spark, odd_dir))
    metastore.publish_database(warehouse, "exchange")
    for view in ("implied_prices", "prices_with_benchmarks"):
        assert_matches_spec(spark.newSession().table(f"exchange.{view}"), odd_dir, view)
