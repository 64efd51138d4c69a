"""Tests on small datasets with hand-calculated expected results."""

from barrelbook import schemas
from barrelbook.exposure import parties, production, traded
from barrelbook.prices.series import back_adjust_prices, build_daily_series
from barrelbook.prices.spot import build_spot_prices
from barrelbook.prices.traded import compute_bid_window_index
from barrelbook.quality.restatement import restate_volumes
from barrelbook.quality.revisions import find_missing_trades
from tests.support import assert_rows, create_df

ROLL_CALENDAR_ROWS = [
    (2024, "2024-04-01", "2024-03-01", "2024-03-13", "2024-03-14"),
    (2024, "2024-05-01", "2024-04-01", "2024-04-12", "2024-04-15"),
]
TRADE_DOWNLOADS_SCHEMA = schemas.schema(*schemas.TRADES, *schemas.TRADE_EXPORTS[:2])


def make_may_trade(ref_id, volume, month_day="04-02", price=-10, **overrides):
    """Build a physical trade record for May 2024 delivery, in barrels per day by default."""
    return {
        "ref_id": ref_id,
        "market": "HVY",
        "instrument": "May-24",
        "start_date": "2024-05-01",
        "end_date": "2024-05-31",
        "volume": volume,
        "trade_uom": "BBLS_PER_DAY",
        "price": price,
        "trade_ts": f"2024-{month_day} 09:00",
        "trade_type": "Physical",
    } | overrides


def series_of(spark, settlements_df):
    return build_daily_series(
        build_spot_prices(
            settlements_df, create_df(spark, schemas.ROLL_CALENDAR, ROLL_CALENDAR_ROWS)
        )
    )


def test_back_adjustment_shifts_earlier_prices_by_pre_roll_spread(spark):
    quotes = [
        ("2024-03-12", "HVY", "Apr-24", -10, "2024-04-01"),
        ("2024-03-13", "HVY", "Apr-24", -11, "2024-04-01"),
        ("2024-03-13", "HVY", "May-24", -14, "2024-05-01"),
        ("2024-03-14", "HVY", "May-24", -15, "2024-05-01"),
    ]
    settlements_df = create_df(spark, schemas.SETTLEMENTS, quotes)
    assert_rows(
        back_adjust_prices(series_of(spark, settlements_df), settlements_df).drop(
            "market"
        ),
        [
            ("2024-03-12", -10, 0, -13),
            ("2024-03-13", -11, 0, -14),
            ("2024-03-14", -15, -3, -15),
        ],
    )


def test_volume_weighted_index_excludes_trades_outside_bid_window(spark):
    trades = [
        make_may_trade(1, 500, "03-29", -99),
        make_may_trade(2, 100, "04-01", -10),
        make_may_trade(3, 300, "04-12", -14),
        make_may_trade(4, 500, "04-13", -99),
    ]
    index_df = compute_bid_window_index(
        create_df(spark, schemas.TRADES, trades),
        create_df(spark, schemas.ROLL_CALENDAR, ROLL_CALENDAR_ROWS),
    )
    assert_rows(
        index_df.drop("market", "delivery_month"),
        [("2024-04-01", 1, 100.0, -10.0), ("2024-04-12", 2, 400.0, -13.0)],
    )


def test_discount_episode_ends_when_price_exceeds_threshold_for_one_day(spark):
    prices = {"01": -15, "02": -18, "03": -14.99, "04": -16}
    quotes = [
        (f"2024-04-{day}", "HVY", "May-24", p, "2024-05-01")
        for day, p in prices.items()
    ]
    trades_df = create_df(
        spark,
        schemas.TRADES,
        [make_may_trade(1, 10, "04-02"), make_may_trade(2, 99, "04-03")],
    )
    series_df = series_of(spark, create_df(spark, schemas.SETTLEMENTS, quotes))
    assert_rows(
        traded.discount_episodes(series_df, trades_df),
        [
            ("HVY", "2024-04-01", "2024-04-02", 2, -18, "2024-04-02", 300.0),
            ("HVY", "2024-04-04", "2024-04-04", 1, -16, "2024-04-04", 0.0),
        ],
    )


def test_off_exchange_volume_uses_latest_report_per_oil_field(spark):
    reports = [
        (1, "2024-05-01", "HVY", 900.0, "2024-03-01"),
        (1, "2024-05-01", "HVY", 700.0, "2024-04-01"),
        (2, "2024-05-01", "LGT", 300.0, "2024-03-01"),
        (2, "2024-06-01", "LGT", 50.0, "2024-03-01"),
    ]
    trades = [make_may_trade(1, 150), make_may_trade(2, 3000, trade_uom="BBLS")]
    volumes_df = production.off_exchange_volume(
        create_df(spark, schemas.PRODUCTION, reports),
        create_df(spark, schemas.TRADES, trades),
    )
    assert_rows(
        volumes_df,
        [("2024-05-01", 1000.0, 250.0, 750.0), ("2024-06-01", 50.0, 0.0, 50.0)],
    )


def test_restatement_adjusts_for_cancelled_duplicate_and_amended_trades(spark):
    # Trade 1 predates the export window, 2 is missing from the latest export, 4 duplicates 3,
    # and the volume of 5 is amended by +50.
    stored_df = create_df(
        spark, schemas.TRADES, [make_may_trade(1, 1, "01-10"), make_may_trade(2, 20)]
    )
    export_rows = [
        ("04-20", 2, 20),
        ("04-20", 5, 4000),
        ("05-01", 3, 300),
        ("05-01", 4, 300),
    ]
    records = [
        make_may_trade(ref_id, volume, ingest_seq=seq, exported_at=f"2024-{month_day}")
        for seq, (month_day, ref_id, volume) in enumerate(
            [*export_rows, ("05-01", 5, 4050)]
        )
    ]
    downloads_df = create_df(spark, TRADE_DOWNLOADS_SCHEMA, records)
    assert_rows(
        find_missing_trades(stored_df, downloads_df),
        [(2, "HVY", "2024-04-02 09:00", True, "2024-04-20")],
    )
    columns = ["reported", "cancelled", "entered_twice", "amended", "restated"]
    restatement_df = restate_volumes(stored_df, downloads_df).select(columns)
    assert_rows(restatement_df, [(4621.0, -20.0, -300.0, 50.0, 4351.0)])


def test_resale_chains_splits_and_cycles_are_not_double_counted(spark):
    # 100 barrels flow from company 1 through 2 to 3 and 4; another 40 form a cycle among 5, 6 and 7.
    sales = [(1, 2, 75, -20), (1, 2, 25, -10), (2, 3, 60, -30), (2, 4, 40, -30)]
    sales += [
        (5, 6, 40, -30),
        (6, 7, 40, -30),
        (7, 5, 40, -30),
        (8, 8, 5, -30),
        (None, 9, 7, -30),
    ]
    trades = [
        make_may_trade(n, volume, price=price)
        for n, (*_, volume, price) in enumerate(sales)
    ]
    counterparties = [(n, seller, buyer) for n, (seller, buyer, *_) in enumerate(sales)]
    flows_df = parties.physical_flows(
        create_df(spark, schemas.TRADES, trades),
        create_df(spark, schemas.TRADE_PARTIES, counterparties),
    )
    production_df = create_df(
        spark, schemas.PRODUCTION, [(1, "2024-05-01", "HVY", 400.0)]
    )
    assert_rows(
        parties.trace_resales(flows_df, production_df),
        [("2024-05-01", "HVY", 332.0, 100.0, 225.0, 7.0, 75.0, 400.0, 0.25)],
    )


def test_offsetting_sales_are_booked_out_and_included_in_concentration(spark):
    base_schema = "delivery_month date, market string, seller_id long, buyer_id long, volume double"
    sales = [(2, 1, 50.0), (1, 2, 25.0), (1, 3, 25.0)]
    flows_df = create_df(
        spark,
        f"{base_schema}, steep double",
        [("2024-05-01", "HVY", *s) for s in sales],
    )
    assert_rows(
        parties.bookouts(flows_df), [("2024-05-01", "HVY", 1, 2, 25.0, 50.0, 25.0)]
    )
    assert_rows(
        parties.concentration(parties.net_positions(flows_df)).drop(
            "delivery_month", "market"
        ),
        [("sell", 2, 100.0, 0.5, 0.5), ("buy", 3, 100.0, 0.5, 0.375)],
    )
