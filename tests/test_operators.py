"""Test the generic operators against brute-force references, with and without key skew."""

import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from barrelbook.operators.graphs import connected_components
from barrelbook.operators.joins import join_as_of, join_lookup, filter_by_ids
from barrelbook.operators.keys import first_row_per_key, nulls_last
from barrelbook.operators.ordering import (
    with_previous,
    with_row_number,
    with_running_total,
)
from barrelbook.operators.quantiles import exact_median, weighted_quantiles
from barrelbook.operators.series import with_exponential_mean, with_run_number
from barrelbook.operators.skew import find_hot_buckets
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    create_stress_test_session,
)


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a constant time column and key 0 on a third of its rows.

    AQE is disabled so that shuffle partitions are not coalesced.
    """
    session = create_stress_test_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return session.range(30_000).withColumns({"key": key, "time": F.lit(0)})


def largest_share(df):
    partition_sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_buckets_flags_only_the_hot_key(skewed):
    assert len(find_hot_buckets(skewed, ["key"])) == 1
    assert find_hot_buckets(skewed, ["id"]) == {}


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: join_lookup(
            df, df.select(F.col("id").alias("key"), F.lit(1)), ["key"]
        ),
        lambda df: with_previous(df, ["key"], ["time", "id"], ["id"]),
        lambda df: with_row_number(df, ["key"], ["time", "id"], "n"),
    ],
    ids=["join_lookup", "with_previous", "with_row_number"],
)
def test_hot_key_is_split_across_partitions(skewed, operator):
    assert largest_share(operator(skewed)) < 0.12


def test_first_row_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark, "k int, o int, v string", [(1, None, "c"), (1, 2, "b"), (1, 1, None)]
    )
    assert_rows(first_row_per_key(df, ["k"], [nulls_last("o")]), [(1, 1, None)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, how):
    df = create_df(
        strained, "k int, n int", [([0, 1, None, n][n % 4], n // 2) for n in range(200)]
    )
    lookup_df = create_df(strained, "k int, v int", [(k, -k) for k in range(0, 200, 3)])
    assert_rows(
        join_lookup(df, lookup_df, ["k"], how),
        collect_rows(df.join(lookup_df, "k", how)),
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, strained):
    def get_join_plan(session):
        return get_physical_plan(
            join_lookup(session.range(100), session.range(10), ["id"], "inner")
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(strained)


def test_as_of_join(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(9)]
    quotes = [
        ("a", days[2], 1),
        ("a", days[5], None),
        ("b", days[0], 3),
        (None, days[0], 4),
    ]
    left_rows = [
        (key, day) for key in ("a", "a", "b", "c", None) for day in [*days, None]
    ]

    def get_latest_quote(key, day):
        matches = [
            (quote_date, value)
            for k, quote_date, value in quotes
            if key and day and k == key and quote_date <= day
        ]
        return max(matches, default=(None, None))

    left_df = create_df(spark, "k string, day date", left_rows)
    quotes_df = create_df(spark, "k string, quoted date, v int", quotes)
    expected = [(*row, *get_latest_quote(*row)) for row in left_rows]
    assert_rows(join_as_of(left_df, quotes_df, ["k"], "day", "quoted"), expected)


def test_lag_and_row_number_are_correct_across_partitions(session):
    rng = Random(1)
    keys = [rng.choice([0, 0, 1, rng.randrange(99)]) for _ in range(400)]
    records = [(key, rng.randrange(4), n) for n, key in enumerate(keys)]
    expected_lags, expected_row_numbers = [], []
    for _, group in groupby(sorted(records), key=lambda record: record[0]):
        previous_id = None
        for row_number, record in enumerate(group, 1):
            expected_lags.append((*record, previous_id))
            expected_row_numbers.append((*record, row_number))
            previous_id = record[2]
    df = create_df(session, "k int, t int, id int", records)
    assert_rows(with_previous(df, ["k"], ["t", "id"], ["id"]), expected_lags)
    assert_rows(with_row_number(df, ["k"], ["t", "id"], "n"), expected_row_numbers)
    assert_rows(
        with_row_number(df, [], ["id"], "n"), [(*row, row[2] + 1) for row in records]
    )


def test_run_number_uses_null_safe_equality(spark):
    values = [None, None, 5, 5, None, 5]
    df = create_df(
        spark, "k int, o int, v int", [(0, i, value) for i, value in enumerate(values)]
    )
    runs_df = with_run_number(df, ["k"], "o", ["v"], "run").orderBy("o").select("run")
    assert [run for (run,) in collect_rows(runs_df)] == [1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("decay", [0.94, 0.5])
def test_exponential_mean_is_accurate_over_long_series(spark, decay):
    rng = Random(2)
    values = [rng.random() if i < 13_000 else 0.0 for i in range(13_900)]
    df = create_df(
        spark, "k int, o int, v double", [(0, i, v) for i, v in enumerate(values)]
    )
    means_df = (
        with_exponential_mean(df, ["k"], "o", F.col("v"), decay, "m")
        .orderBy("o")
        .select("m")
    )
    expected = list(
        accumulate(values, lambda mean, value: decay * mean + (1 - decay) * value)
    )
    assert [mean for (mean,) in collect_rows(means_df)] == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_medians_and_weighted_quantiles_are_exact(spark):
    rng = Random(3)
    groups = {
        key: [
            (Decimal(rng.randrange(-bound, bound)).scaleb(-6), rng.randrange(1, 4))
            for _ in range(rng.randrange(1, 12))
        ]
        for key, bound in enumerate([2, 15_000, 10**9] * 30)
    }
    records = [(key, *point) for key, points in groups.items() for point in points]
    df = create_df(spark, "k int, p decimal(18,6), w long", records)
    assert_rows(
        exact_median(df, ["k"], "p", "median"),
        [
            (key, statistics.median(price for price, _ in points))
            for key, points in groups.items()
        ],
    )
    expanded = {
        key: sorted(p for p, w in points for _ in range(w))
        for key, points in groups.items()
    }
    assert_rows(
        weighted_quantiles(df, ["k"], "p", F.col("w"), {"quarter": 0.25, "all": 1.0}),
        [
            (key, len(prices), prices[(len(prices) - 1) // 4], prices[-1])
            for key, prices in expanded.items()
        ],
    )


@pytest.mark.parametrize("settings", ["spark", "strained"])
def test_connected_components_of_chain_star_and_cycle_graphs(request, settings):
    spark = request.getfixturevalue(settings)
    chain = range(300)
    star = range(1000, 1200)
    cycle = range(2000, 2003)
    edges = [*zip(chain, chain[1:]), *((star[50], leaf) for leaf in star), (9999, 9999)]
    edges += [*zip(cycle, [*cycle[1:], cycle[0]])] * 2
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        set(cycle),
    ]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


def test_running_total_is_correct_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [(max(n - 300, 0) // 7, n, n % 5) for n in range(400)]
    expected = [
        (key, n, value, sum(v for k, m, v in records if k == key and m <= n))
        for key, n, value in records
    ]
    df = create_df(session, "key int, n int, value long", records)
    assert_rows(with_running_total(df, ["key"], ["n"], "value", "total"), expected)


def test_lookup_with_many_rows_is_not_broadcast_even_if_compressible(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" in get_physical_plan(
        join_lookup(session.range(9), session.range(1000), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(session.range(9), session.range(600_000), ["id"])
    )


def test_filter_by_ids_prefilters_before_shuffle(strained):
    # The last ID maps to the same bit as a requested ID, making it a prefilter false positive.
    df = create_df(strained, "n long", [(n,) for n in (*range(-200, 200), 2**27 + 7)])
    ids = [(n,) for n in range(-196, 200, 7)]
    filtered_df = filter_by_ids(df, create_df(strained, "n long", ids), "n")
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(filtered_df).partition("Exchange hashpartitioning")[2]
    )
    assert_rows(filtered_df, ids)
