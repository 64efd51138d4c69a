"""Tests for the roll calendar and date coverage, with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from barrelbook import schemas
from barrelbook.calendars import coverage, prompt, roll
from tests.support import assert_rows, create_df, collect_rows

MARCH_CALENDAR_ROW = (2020, "2020-03-01", "2020-02-03", "2020-02-13", "2020-02-14")
APRIL_CALENDAR_ROW = (2020, "2020-04-01", "2020-03-02", "2020-03-16", "2020-03-17")


def test_prompt_month_rolls_on_notice_date(spark):
    calendar_df = create_df(
        spark,
        schemas.ROLL_CALENDAR,
        [
            MARCH_CALENDAR_ROW,
            MARCH_CALENDAR_ROW,
            APRIL_CALENDAR_ROW,
            (2020, "2020-05-01"),
        ],
    )
    expected = [
        ("1901-01-01", "2020-03-01"),
        ("2020-02-13", "2020-03-01"),
        ("2020-02-14", "2020-04-01"),
        ("2020-03-16", "2020-04-01"),
        ("2020-03-17", None),
        ("9999-12-31", None),
        (None, None),
    ]
    dates_df = create_df(spark, "settlement_date date", expected)
    result_df = prompt.attach_prompt(dates_df, calendar_df)
    assert_rows(result_df.select("settlement_date", "delivery_month"), expected)
    with pytest.raises(SparkRuntimeException, match="does not reach 9999-12-31"):
        out_of_range_df = dates_df.filter("year(settlement_date) > 2020")
        prompt.attach_prompt(out_of_range_df, calendar_df, strict=True).count()


def test_roll_calendar_uses_all_bid_weeks_when_notice_sheet_is_empty(spark):
    january_bid_week = ("January 2020 Delivery", "12/2/2019", "12/13/2019")
    bid_weeks_df = create_df(spark, schemas.BID_WEEKS, [january_bid_week])
    calendar_df = roll.roll_calendar(
        bid_weeks_df, create_df(spark, schemas.NOTICE_SHEET, [])
    )
    assert_rows(
        calendar_df, [(2019, "2020-01-01", "2019-12-02", "2019-12-13", "2019-12-16")]
    )


def test_lookback_ends_on_previous_day_and_skips_weekends(spark):
    days = sorted(
        day
        for (day,) in collect_rows(coverage.lookback_weekdays(spark, date(2020, 6, 1)))
    )
    assert (len(days), days[0], days[-1]) == (65, date(2020, 3, 2), date(2020, 5, 29))
    assert coverage.lookback_window(date(2023, 6, 1))[0] == date(2023, 2, 28)
    assert coverage.lookback_window(date(2024, 2, 16))[0] == date(2023, 11, 15)


def test_date_spine_includes_weekends_and_is_empty_for_reversed_range(spark):
    assert coverage.date_spine(spark, date(2020, 2, 28), date(2020, 3, 1)).count() == 3
    assert coverage.date_spine(spark, date(2020, 3, 1), date(2020, 2, 28)).isEmpty()


def test_manifest_for_empty_table_is_initial_load(spark):
    empty_df = create_df(spark, schemas.SETTLEMENTS, [])
    manifest_df = coverage.build_fetch_manifest(
        empty_df, date(2020, 6, 1), "in/YYYY/DD.MM.YYYY.csv"
    )
    assert min(collect_rows(manifest_df)) == (
        date(2020, 3, 2),
        "in/2020/02.03.2020.csv",
        True,
    )
