"""Test prices derived from spread chains against a reference breadth-first search."""

from collections import defaultdict
from itertools import count

from barrelbook import schemas
from barrelbook.prices import queries, spreads
from tests.support import assert_rows, create_df, collect_rows, run_sql


def search(quotes):
    prices = {market: value for market, value in quotes.items() if "/" not in market}
    spread_codes = sorted(
        code for code in quotes if code.count("/") == 1 and all(code.split("/"))
    )
    for hops in count(1):
        frontier = {}
        for code in spread_codes:
            first_leg, second_leg = code.split("/")
            for leg, source, sign in (
                (first_leg, second_leg, 1),
                (second_leg, first_leg, -1),
            ):
                if source in prices and leg not in prices:
                    frontier.setdefault(
                        leg, (hops, code, prices[source] + sign * quotes[code])
                    )
        if not frontier:
            return
        yield from frontier.items()
        prices |= {leg: value for leg, (_, _, value) in frontier.items()}


def test_chain_prices_match_bfs_per_day_and_instrument(spark, data_dir):
    groups = defaultdict(dict)
    priced_settlements = run_sql(
        data_dir, "FROM settlements WHERE settlement_value IS NOT NULL"
    )
    for day, market, instrument, value, *_ in collect_rows(priced_settlements):
        groups[day, instrument][market] = value
    expected = [
        (day, market, instrument, *derived)
        for (day, instrument), quotes in groups.items()
        for market, derived in search(quotes)
    ]
    assert max(row[3] for row in expected) > 2
    assert_rows(queries.spread_chain_prices(spark, data_dir), expected)


def test_derives_prices_along_long_chain(spark):
    chain_length = 12
    quotes = [("G0", 5), *((f"G{n + 1}/G{n}", "0.000001") for n in range(chain_length))]
    records = [("2024-03-01", market, "Apr-24", value) for market, value in quotes]
    last_hop_df = spreads.derive_chain_prices(
        create_df(spark, schemas.SETTLEMENTS, records)
    ).filter("hops = 12")
    assert_rows(
        last_hop_df, [("2024-03-01", "G12", "Apr-24", 12, "G12/G11", "5.000012")]
    )
