"""Tests for daily rates against hand-calculated values and for approximation error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.errors import SparkRuntimeException

from barrelbook import schemas
from barrelbook.sql_specs import load_sql_spec
from barrelbook.volumes import monthly, queries
from tests.support import assert_rows, create_df, collect_rows, run_sql


def trades(spark, *sizes):
    columns = ("volume", "trade_uom", "start_date", "end_date")
    records = [
        {"ref_id": ref_id, **dict(zip(columns, values))}
        for ref_id, values in enumerate(sizes)
    ]
    return create_df(spark, schemas.TRADES, records)


def test_daily_rates_and_delivery_months(spark):
    rates_df = monthly.compute_daily_rates(
        trades(
            spark,
            (5000, "BBLS", "2020-01-01", "2020-01-31"),
            (1000, "M3", "2019-11-01", "2019-11-30"),
            (45, "CONTRACT", "2020-01-01", "2020-12-31"),
            (3000, "BBLS_PER_DAY", None, "2020-05-31"),
            (100, "BBLS", "2020-01-31", "2020-02-01"),
            (100, "BBLS", "2020-01-15", "2020-01-15"),
            (100, "BBLS", "2020-01-15", "2020-01-05"),
            (100, "TONNES", "2020-01-01", "2020-01-31"),
        )
    )
    assert_rows(
        rates_df,
        [
            (0, 30, 5000 / 30, "2020-01-01", "2020-01-01", 1),
            (1, 29, 6289.8 / 29, "2019-11-01", "2019-11-01", 1),
            (2, 365, 45000 / 365, "2020-01-01", "2020-12-01", 12),
            (3, None, 3000.0, None, None, 0),
            (4, 1, 100.0, "2020-02-01", "2020-02-01", 1),
            (5, 0, None, None, None, 0),
            (6, -10, -10.0, None, None, 0),
            (7, 30, None, "2020-01-01", "2020-01-01", 1),
        ],
    )


@pytest.mark.parametrize(
    "unit, end, complaint",
    [
        ("TONNES", "2020-01-31", "unknown trade unit: TONNES"),
        (None, "2020-01-31", "unknown trade unit"),
        ("M3", "2020-01-01", "zero delivery days"),
    ],
)
def test_strict_mode_raises_on_invalid_trades(spark, unit, end, complaint):
    with pytest.raises(SparkRuntimeException, match=complaint):
        monthly.compute_daily_rates(
            trades(spark, (1, unit, "2020-01-01", end)), strict=True
        ).collect()


def test_strict_mode_allows_zero_delivery_days_for_per_day_volumes(spark):
    same_day_df = trades(spark, (7, "BBLS_PER_DAY", "2020-01-01", "2020-01-01"))
    assert (
        monthly.compute_daily_rates(same_day_df, strict=True).first().bbl_per_day == 7
    )


def test_monthly_volumes_supports_inclusive_and_first_month_only_options(spark):
    quarterly_trade_df = trades(
        spark, (9100, "BBLS", "2020-01-01", "2020-03-31")
    ).fillna("Q1-20")
    volumes_df = monthly.monthly_volumes(
        quarterly_trade_df, inclusive=True, first_month_only=True
    )
    assert_rows(
        volumes_df.filter("is_total"), [("2020-01-01", "All Markets", True, 100.0)]
    )


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sizes_sql = f"""
        SELECT market, list(round(barrels::DOUBLE, 4) ORDER BY barrels)
        FROM ({load_sql_spec("measurable_trades")}) WHERE market IS NOT NULL GROUP BY market
    """
    sizes_by_market = dict(collect_rows(run_sql(data_dir, sizes_sql)))
    estimates = collect_rows(queries.trade_size_quantiles(spark, data_dir))
    assert len(estimates) == len(sizes_by_market)
    for market, trade_count, *quantiles in estimates:
        sizes = sizes_by_market[market]
        assert trade_count == len(sizes)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(sizes, round(size, 4))
            upper_rank = bisect_right(sizes, round(size, 4))
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(sizes) <= probability + 0.005
                and upper_rank / len(sizes) >= probability - 0.005
            )


def test_contract_counts_are_within_five_percent(spark, data_dir):
    exact_rows = sorted(
        collect_rows(run_sql(data_dir, load_sql_spec("exact_contract_counts")))
    )
    estimated_rows = sorted(
        collect_rows(queries.active_contract_counts(spark, data_dir))
    )
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
