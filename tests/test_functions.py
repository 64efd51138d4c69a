"""Tests for column expressions, with hand-computed results and synthetic malformed inputs."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from barrelbook.functions import csv_lines, dates, instruments, markets, parsing, prices
from barrelbook.functions.statistics import linear_fit
from tests.support import create_df, collect_rows


def assert_function_results(spark, function, cases, input_type="string"):
    input_df = create_df(spark, f"x {input_type}", [(value,) for value in cases])
    results = [
        value for (value,) in collect_rows(input_df.select(function(F.col("x"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_iso_date_requires_complete_valid_date(spark):
    invalid = ["2023-02-29", "2024-2-9", "2024-02", "2024-02-09T", "2024-02-09\n"]
    invalid += ["0000-01-01", "", None]
    assert_function_results(
        spark,
        parsing.iso_date,
        {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_us_date_accepts_optional_padding(spark):
    valid = dict.fromkeys(["1/2/2015", " 01/02/2015"], date(2015, 1, 2))
    invalid = ["6/31/2024", "1/2/15", "001/2/2015", "TBD"]
    assert_function_results(spark, parsing.us_date, valid | dict.fromkeys(invalid))


def test_us_timestamp_ignores_daylight_saving(strained):
    valid = {"3/10/2024 2:30:00": datetime(2024, 3, 10, 2, 30)}
    invalid = ["3/10/2024 24:00:00", "3/10/2024 2:30:60", "3/10/2024 2:30", "3/10/2024"]
    assert_function_results(
        strained, parsing.us_timestamp, valid | dict.fromkeys(invalid)
    )


def test_price_requires_plain_decimal_and_rounds_half_away_from_zero(spark):
    valid = {
        "-1.0000005": Decimal("-1.000001"),
        "+007": Decimal(7),
        "0." + "9" * 60: Decimal(1),
    }
    invalid = ["999999999999.9999995", "1e3", ".5", "5.", "1,500", "(4.25)", "٣"]
    assert_function_results(spark, parsing.price, valid | dict.fromkeys(invalid))


def test_whole_number_accepts_zero_fractional_part(spark):
    valid = {"2500.0": 2500, "-0": 0, str(2**63 - 1): 2**63 - 1}
    invalid = ["12.5", "1." + "0" * 50 + "1", str(2**63)]
    assert_function_results(spark, parsing.whole_number, valid | dict.fromkeys(invalid))


def test_real_number_rejects_non_finite_values(spark):
    assert_function_results(
        spark,
        parsing.real_number,
        {"1.5": 1.5} | dict.fromkeys(["9" * 400, "NaN", "Infinity"]),
    )


def test_parse_strict_allows_blanks_and_raises_on_malformed_input(spark):
    def parse_label(text):
        return parsing.parse_strict(parsing.delivery_label, text, "label")

    assert_function_results(
        spark,
        parse_label,
        {"april 2014 DELIVERY ": date(2014, 4, 1), "  ": None, None: None},
    )
    with pytest.raises(
        SparkRuntimeException, match="unreadable label: Apirl 2014 Delivery"
    ):
        spark.range(1).select(parse_label(F.lit("Apirl 2014 Delivery"))).collect()


def test_split_fields_returns_null_for_malformed_quoting(spark):
    valid = {"": [""], "a,,": ["a", "", ""], '"a,""b""",': ['"a,""b"""', ""]}
    invalid = ['a,"b', 'a"b,c', '"a"b', '"a" ,b', '"""']
    assert_function_results(
        spark, csv_lines.split_fields, valid | dict.fromkeys(invalid)
    )


def test_split_fields_handles_long_lines_without_stack_overflow(spark):
    cases = {'"' + 'x""' * 100_000 + '",y': 2, '"x",' * 50_000: 50_001}
    assert_function_results(
        spark, lambda line: F.array_size(csv_lines.split_fields(line)), cases
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text('a, "é😀\\ ', max_size=6)] * 3), min_size=30, max_size=60
    )
)
def test_fields_round_trip_through_csv_writer(spark, records):
    def to_csv_row(record):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return (buffer.getvalue(),)

    fields = csv_lines.split_fields(F.col("line"))
    field_cols = (
        csv_lines.field_text(fields, F.lit(position)) for position in (1, 2, 3, 4)
    )
    parsed_rows = collect_rows(
        create_df(spark, "line string", map(to_csv_row, records)).select(*field_cols)
    )
    assert parsed_rows == [
        (*(text or None for text in record), None) for record in records
    ]


def test_field_position_returns_first_match_for_duplicate_headers(spark):
    def find_basis_position(line):
        return csv_lines.field_position(csv_lines.split_fields(line), "Basis")

    assert_function_results(
        spark,
        find_basis_position,
        {'a,"Basis",Basis': 2, 'Basis,"Basis"': 1, "basis, Basis": None},
    )


def test_next_weekday(spark):
    cases = {
        "2020-02-13": date(2020, 2, 14),
        "2019-12-13": date(2019, 12, 16),
        "2019-12-14": date(2019, 12, 16),
        "2007-12-16": date(2007, 12, 17),
        None: None,
    }
    assert_function_results(spark, dates.next_weekday, cases, "date")


def test_day_buckets_are_bounded(spark):
    cases = {
        "0001-01-01": 0,
        "1970-02-01": 0,
        "1970-02-02": 1,
        "9999-12-31": 4095,
        None: 0,
    }
    assert_function_results(spark, dates.day_bucket, cases, "date")


def test_is_monthly_matches_labels_by_exclusion(spark):
    excluded = dict.fromkeys(
        ["MARCH-20", "Q1-20", "H1-20", "Cal-20", "Apr/May-20"], False
    )
    assert_function_results(
        spark,
        instruments.is_monthly,
        {"Mar-20": True, "CAL 20": True, None: None} | excluded,
    )


def test_instrument_types(spark):
    cases = {
        "Apr/May-20": "Monthly_dual",
        "Q1/Q2-20": "Quarter_dual",
        "MARCH-20": "Half year",
        "Cal-20": "Calendar year",
        "Q1 Jan": "Monthly",
        "x/y": None,
    }
    assert_function_results(spark, instruments.instrument_type, cases)


def test_two_digit_years_parse_as_2000s(spark):
    cases = {
        "Dec-99": date(2099, 12, 1),
        "dec-24": None,
        "Dec-24\n": None,
        "Bal Dec-24": None,
    }
    assert_function_results(spark, instruments.labelled_month, cases)


def test_is_spread_requires_exactly_two_legs(spark):
    non_spreads = dict.fromkeys(["A", "/A", "A/", "A/B/C"], False)
    assert_function_results(spark, markets.is_spread, {"A/ ": True} | non_spreads)


def test_outright_price_rounds_differential_before_adding(spark):
    def compute_outright_price(differential):
        return prices.outright_price(F.lit(Decimal("50.0004")), differential)

    assert_function_results(
        spark,
        compute_outright_price,
        {"-12.3456": Decimal("37.654"), None: None},
        "decimal(18,6)",
    )


def test_linear_fit_handles_zero_variance(spark):
    points_df = create_df(
        spark, "x decimal(18,6), y decimal(18,6)", [("0.1", n) for n in range(49)]
    )
    constant_response = linear_fit("y", "x")
    constant_predictor = linear_fit("x", "y")
    fits_df = points_df.repartition(7).agg(
        constant_response.slope,
        constant_response.correlation,
        constant_predictor.slope,
        constant_predictor.intercept,
    )
    assert tuple(fits_df.first()) == (pytest.approx(0, abs=1e-12), None, None, None)
