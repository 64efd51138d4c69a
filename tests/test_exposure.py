"""Tests for the distinct-barrel estimate, validated against simulated resales."""

from random import Random

import pytest

from barrelbook import schemas
from barrelbook.exposure import production, queries
from tests.support import create_df


def test_resold_barrels_are_counted_approximately_once(spark):
    rng = Random(4)
    num_cargoes, num_sales = 5000, 7500
    num_distinct_sold = len({rng.randrange(num_cargoes) for _ in range(num_sales)})
    base_trade = {
        "market": "HVY",
        "instrument": "Apr-24",
        "start_date": "2024-04-01",
        "end_date": "2024-04-30",
        "trade_uom": "BBLS_PER_DAY",
        "trade_type": "Physical",
    }
    trades = [
        base_trade | {"volume": 1500, "trade_ts": "2024-03-04 09:00"},
        base_trade | {"volume": 4500, "trade_ts": "2024-03-05 09:00"},
        base_trade | {"volume": 1500, "trade_ts": None},
        base_trade
        | {"volume": 9999, "trade_ts": "2024-03-04 09:00", "trade_type": "Financial"},
    ]
    settlements = [
        ("2024-03-04", "HVY", "Apr-24", -15),
        ("2024-03-05", "HVY", "Apr-24", -14),
    ]
    production_rows = [
        (1, "2024-04-01", "HVY", float(num_cargoes)),
        (2, "2024-04-01", "LGT", 800.0),
    ]
    heavy, light = (
        production.estimate_distinct_barrels(
            create_df(spark, schemas.PRODUCTION, production_rows),
            create_df(spark, schemas.TRADES, trades),
            create_df(spark, schemas.SETTLEMENTS, settlements),
        )
        .orderBy("market")
        .collect()
    )
    assert (heavy.traded, heavy.turnover, heavy.exchange_priced_at_most) == (
        num_sales,
        1.5,
        num_cargoes,
    )
    assert heavy.exchange_priced == pytest.approx(num_distinct_sold, rel=0.02)
    assert heavy.exposed == pytest.approx(heavy.exchange_priced / 4)
    assert (light.exchange_priced, light.sold_directly, light.exposed) == (0, 800, 0)


def test_exchange_priced_and_direct_volumes_sum_to_production(spark, data_dir):
    rows = queries.distinct_barrels_exposed(spark, data_dir).collect()
    assert rows
    for row in rows:
        assert row.exchange_priced + row.sold_directly == pytest.approx(row.produced)
        assert (
            0
            <= (row.exposed or 0)
            <= row.exchange_priced
            <= row.exchange_priced_at_most
        )
