"""Spread markets: ``A/B`` is priced as A minus B and forms a graph edge between the two grades."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.markets import (
    first_leg,
    is_combination,
    is_spread,
    second_leg,
)
from barrelbook.operators.graphs import connected_components
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import first_row_per_key, filter_new_keys
from barrelbook.schemas import PRICE_CHANGE, PRICE_SUM, SETTLEMENT_KEY
from barrelbook.storage.scratch import (
    materialize,
    new_scratch_path,
    write_scratch_table,
)


def compare_spreads_to_legs(settlements: DataFrame) -> DataFrame:
    """Join each quoted spread to its legs' settlements and compute the mismatch."""
    leg_prices = settlements.filter(~is_combination()).select(
        *SETTLEMENT_KEY, "settlement_value"
    )
    spreads = settlements.filter(is_spread()).withColumns(
        {"first_leg": first_leg(), "second_leg": second_leg()}
    )
    for leg_col, value_col in (
        ("first_leg", "first_value"),
        ("second_leg", "second_value"),
    ):
        join_key = ["settlement_date", leg_col, "instrument"]
        spreads = spreads.join(leg_prices.toDF(*join_key, value_col), join_key, "left")
    mismatch = F.col("settlement_value") - (
        F.col("first_value") - F.col("second_value")
    )
    return spreads.select(
        *SETTLEMENT_KEY,
        "first_leg",
        "second_leg",
        F.col("settlement_value").alias("spread_value"),
        "first_value",
        "second_value",
        mismatch.cast(PRICE_CHANGE).alias("mismatch"),
    )


def group_linked_markets(markets: DataFrame) -> DataFrame:
    """Group the grades in the ``market`` column into connected components of the spread graph.

    ``group_id`` is the smallest grade code in the group. A grade with no spreads is its own group.
    """
    codes = materialize(markets.select("market").distinct())
    edges = codes.filter(is_spread()).select(
        first_leg().alias("one"), second_leg().alias("other")
    )
    grades = (
        codes.filter(~is_combination())
        .union(edges.select(F.explode(F.array("one", "other"))))
        .distinct()
    )
    labelled = grades.join(
        connected_components(edges).toDF("market", "label"), "market", "left"
    )
    labelled = materialize(labelled.withColumn("label", F.coalesce("label", "market")))
    groups = labelled.groupBy("label").agg(
        F.min("market").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(labelled, groups, ["label"], "inner").drop("label")


def derive_chain_prices(settlements: DataFrame) -> DataFrame:
    """Derive prices for grades with no settlement by traversing spreads from settled grades.

    Runs a breadth-first search over all dates and instruments at once. The shortest path is used,
    with ties broken by the smallest spread code. Each iteration follows the edges out of the
    current frontier, then removes the edges into the newly priced grades.
    """
    priced = settlements.filter(F.col("settlement_value").isNotNull())
    settled = priced.filter(~is_combination())
    edges = write_scratch_table(
        filter_new_keys(_build_spread_edges(priced), settled, SETTLEMENT_KEY)
    )
    frontier = settled.withColumnRenamed("settlement_value", "derived_value")
    spark = settlements.sparkSession
    output_path = new_scratch_path(spark, "chains")
    for hops in count(1):
        candidates = _expand_frontier(edges.rows, frontier, hops)
        newly_priced = first_row_per_key(candidates, SETTLEMENT_KEY, ["via_spread"])
        newly_priced.write.parquet(f"{output_path}/{hops}")
        reader = spark.read.schema(newly_priced.schema)
        frontier = reader.parquet(f"{output_path}/{hops}")
        prev_edges = edges
        edges = write_scratch_table(
            filter_new_keys(edges.rows, frontier, SETTLEMENT_KEY)
        )
        prev_edges.release()
        if edges.count in (0, prev_edges.count):
            edges.release()
            return reader.parquet(output_path, recursiveFileLookup=True)


def _expand_frontier(edges: DataFrame, frontier: DataFrame, hops: int) -> DataFrame:
    """Return candidate prices for the grades one hop from ``frontier``."""
    source_key = ["settlement_date", "source", "instrument"]
    sources = frontier.select(*SETTLEMENT_KEY, "derived_value").toDF(
        *source_key, "source_value"
    )
    return edges.join(sources, source_key).select(
        *SETTLEMENT_KEY,
        F.lit(hops).alias("hops"),
        "via_spread",
        (F.col("source_value") + F.col("premium"))
        .cast(PRICE_SUM)
        .alias("derived_value"),
    )


def _build_spread_edges(priced: DataFrame) -> DataFrame:
    """Build two directed edges per spread, pricing ``market`` at ``source`` plus ``premium``."""

    def make_edge(market: Column, source: Column, premium: Column) -> Column:
        return F.struct(
            market.alias("market"), source.alias("source"), premium.alias("premium")
        )

    value = F.col("settlement_value")
    edges = F.array(
        make_edge(first_leg(), second_leg(), value),
        make_edge(second_leg(), first_leg(), -value),
    )
    return priced.filter(is_spread()).select(
        "settlement_date",
        "instrument",
        F.col("market").alias("via_spread"),
        F.inline(edges),
    )
