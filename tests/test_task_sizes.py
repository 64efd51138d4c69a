"""Tests that sorts and joins keep partition sizes bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from barrelbook.operators.keys import (
    first_row_per_key,
    last_row_per_key,
    select_rows_to_insert,
)
from barrelbook.quality.anomalies import find_stale_runs
from barrelbook.storage.scratch import materialize
from tests.support import assert_rows, collect_rows

MAX_ROWS_PER_TASK = 500


@pytest.fixture
def cramped(spark):
    """Return a session with a low per-task sort limit and hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.barrelbook.maxSortRows", str(MAX_ROWS_PER_TASK))
    session.conf.set("spark.barrelbook.minHotRows", str(MAX_ROWS_PER_TASK))
    return session


def get_max_partition_size(df):
    return max(
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    )


def test_find_stale_runs_bounds_partition_size(cramped):
    day_offset = (F.col("id") % 6).cast("int")
    settlements_df = cramped.range(6000).select(
        F.date_add(F.to_date(F.lit("2024-01-01")), day_offset).alias("settlement_date"),
        F.floor(F.col("id") / 6).cast("string").alias("market"),
        F.lit("May-24").alias("instrument"),
        F.sign(day_offset).alias("settlement_value"),
    )
    runs_df = find_stale_runs(materialize(settlements_df))
    expected_run = ("May-24", "2024-01-02", "2024-01-06", 5, 1.0, True)
    assert_rows(runs_df, [(str(market), *expected_run) for market in range(1000)])
    assert 6 * get_max_partition_size(runs_df) < 1.5 * MAX_ROWS_PER_TASK


@pytest.mark.parametrize("copies", [0, 3000], ids=["even", "hot null key"])
def test_deduplication_bounds_partition_size(cramped, copies):
    key = F.when(F.col("id") < 6000, F.col("id") % 3000)
    df = cramped.range(6000 + copies).withColumn("key", key)
    first_df, last_df = (
        deduplicate(df, ["key"], ["id"])
        for deduplicate in (first_row_per_key, last_row_per_key)
    )
    assert_rows(first_df, [(n, n) for n in range(3000)] + [(6000, None)][:copies])
    assert_rows(last_df, [(n + 3000, n) for n in range(3000)] + [(8999, None)][:copies])
    assert 2 * get_max_partition_size(first_df) < 1.5 * MAX_ROWS_PER_TASK


def test_insert_partition_count_accounts_for_existing_keys(cramped):
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    incoming_df = cramped.range(-5, MAX_ROWS_PER_TASK).withColumn(
        "arrival", F.col("id")
    )
    new_rows_df = select_rows_to_insert(
        incoming_df, cramped.range(50_000), ["id"], ["arrival"]
    )
    assert_rows(new_rows_df, [(n, n) for n in range(-5, 0)])
    assert new_rows_df.rdd.getNumPartitions() == int(
        cramped.conf.get("spark.sql.shuffle.partitions")
    )
