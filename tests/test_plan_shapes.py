"""Test the physical plan properties that performance-critical queries rely on at scale."""

import re

import pytest

from barrelbook.feeds.queries import settlement_export_rows, trade_export_rows
from barrelbook.feeds.settlements import parse_settlement_files
from barrelbook.operators.keys import select_rows_to_insert
from barrelbook.plans import queries as plans
from barrelbook.prices import queries as prices
from barrelbook.prices.implied import select_base_prices
from barrelbook.quality.queries import volume_report_restated
from barrelbook.quality.revisions import find_conflicting_keys
from barrelbook.sources.snapshot import read_table
from barrelbook.volumes import queries as volumes
from tests.support import get_physical_plan


def get_shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.mark.parametrize(
    "query",
    [
        prices.prompt_settlements,
        prices.settlements_with_prompt,
        trade_export_rows,
        volumes.trade_daily_rates,
    ],
)
def test_row_wise_queries_do_not_shuffle_fact_table(strained, sample_dir, query):
    assert get_shuffle_keys(query(strained, sample_dir)) == []


@pytest.mark.parametrize(
    "query",
    [
        plans.implied_prices,
        plans.prices_with_benchmarks,
        prices.trade_mark_to_market,
        prices.trade_outright_prices,
        settlement_export_rows,
    ],
)
def test_small_lookup_joins_do_not_shuffle_fact_table(spark, sample_dir, query):
    assert get_shuffle_keys(query(spark, sample_dir)) == []


def test_series_windows_share_one_shuffle(strained, sample_dir):
    volatility_df = prices.spot_weighted_volatility(strained, sample_dir)
    assert get_shuffle_keys(volatility_df) == ["market", "market, settlement_date"]


def test_load_deduplicates_map_side_and_shuffles_each_input_once(spark, sample_dir):
    exports_df, existing_df = (
        read_table(spark, sample_dir, name) for name in ("trade_exports", "trades")
    )
    inserts_df = select_rows_to_insert(
        exports_df, existing_df, ["ref_id"], ["ingest_seq"]
    )
    assert get_shuffle_keys(inserts_df) == ["ref_id", "ref_id"]
    assert "partial_min_by" in get_physical_plan(inserts_df).partition("Exchange")[2]


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    base_prices_df = select_base_prices(read_table(session, sample_dir, "settlements"))
    assert "EqualTo(market,CS)" in get_physical_plan(base_prices_df)
    schema_match = re.search(
        r"ReadSchema: (.*)",
        get_physical_plan(volumes.monthly_volumes(session, sample_dir)),
    )
    assert schema_match[1].count(":") == 6


def test_settlement_history_is_filtered_by_semi_join_before_shuffle(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    incoming_df = parse_settlement_files(
        read_table(session, sample_dir, "settlement_exports")
    ).rows
    for result_df in (
        prices.back_adjusted_spot(session, sample_dir),
        find_conflicting_keys(
            incoming_df, read_table(session, sample_dir, "settlements")
        ),
    ):
        plan_above_scan = get_physical_plan(result_df).partition(
            "/settlements.parquet"
        )[0]
        assert re.search(
            "BroadcastHashJoin.*LeftSemi",
            plan_above_scan.rpartition("Exchange hash")[2],
        )


def test_chain_prices_use_single_file_scan(spark, odd_dir):
    assert (
        get_physical_plan(prices.spread_chain_prices(spark, odd_dir)).count("FileScan")
        == 1
    )


def test_small_corrections_join_does_not_shuffle_trades(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = get_shuffle_keys(volume_report_restated(session, odd_dir))
    assert keys == ["delivery_month, market", "market, start_date, end_date"]
