"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.operators.keys import all_not_null
from barrelbook.operators.skew import find_hot_buckets, key_bucket
from barrelbook.storage.scratch import ScratchTable, write_scratch_table

BROADCAST_SETTING = "spark.barrelbook.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 8 * 1024 * 1024
# Parquet can compress a row to a byte or two, so file size alone is not a reliable limit.
_MAX_BROADCAST_ROWS = 500_000
_BITMAP_WORDS = 2**21


def fits_broadcast(table: ScratchTable) -> bool:
    """Return True if the table is within both the row and byte limits for a broadcast."""
    max_bytes = table.rows.sparkSession.conf.get(
        BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return table.count <= _MAX_BROADCAST_ROWS and table.size_in_bytes() <= int(
        max_bytes
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | ScratchTable,
    keys: Sequence[str],
    how: str = "left",
    unique: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has at most a few rows per join key.

    The lookup is materialized first to measure its size. A small lookup is broadcast, which avoids
    shuffling ``df``. A large one uses a shuffle join that salts the hot keys of ``df`` and
    replicates only their lookup rows. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. Set ``unique`` if ``df`` has no duplicate keys to skip the scan for hot keys.
    """
    lookup_table = (
        lookup if isinstance(lookup, ScratchTable) else write_scratch_table(lookup)
    )
    lookup = lookup_table.rows
    if fits_broadcast(lookup_table):
        return df.join(F.broadcast(lookup), list(keys), how)
    hot_buckets = {} if unique else find_hot_buckets(df, keys)
    if not hot_buckets:
        return df.join(lookup, list(keys), how)
    salts_by_bucket = F.create_map(
        *map(F.lit, chain.from_iterable(hot_buckets.items()))
    )
    num_salts = F.coalesce(
        F.try_element_at(salts_by_bucket, key_bucket(keys)), F.lit(1)
    )
    # Derive the salt from the row's values so that partitioning is deterministic on task retries.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*hashable_cols), num_salts))
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Return the rows whose ``id_col``, a unique integer ID, appears in ``ids_df``.

    If there are too many IDs to broadcast, a bitmap of bounded size is broadcast instead. It
    filters out nearly all non-matching rows at the scan, so only the candidates are shuffled.
    """
    ids_table = write_scratch_table(ids_df.select(id_col))
    if fits_broadcast(ids_table):
        return df.join(F.broadcast(ids_table.rows), id_col, "left_semi")
    word = F.pmod(F.shiftright(id_col, 6), F.lit(_BITMAP_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_col, F.lit(64)).cast("int")
    )
    bitmap_df = ids_table.rows.groupBy(word.alias("_word")).agg(
        F.bit_or(bit).alias("_bits")
    )
    is_set = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    candidates_df = df.join(F.broadcast(bitmap_df), is_set, "left_semi")
    return candidates_df.join(ids_table.rows, id_col, "left_semi")


def join_as_of(
    df: DataFrame,
    quotes_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    quote_date_col: str,
) -> DataFrame:
    """As-of join each row to the latest quote for its key dated on or before ``date_col``.

    ``quotes_df`` must have at most one row per key and ``quote_date_col``. Unmatched rows get
    nulls.

    The window runs over the distinct dates of each key, so its size is bounded by the calendar.
    The full rows only go through :func:`join_lookup`.
    """
    quote = F.struct(*(name for name in quotes_df.columns if name not in keys))
    dates_df = df.select(*keys, date_col).distinct()
    packed_df = quotes_df.select(
        *keys, F.col(quote_date_col).alias(date_col), quote.alias("_quote")
    )
    timeline_df = dates_df.unionByName(packed_df, allowMissingColumns=True).filter(
        all_not_null(*keys, date_col)
    )
    is_probe_row = F.col("_quote").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_probe_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_quotes_df = (
        timeline_df.withColumn(
            "_latest", F.last("_quote", ignorenulls=True).over(fill_window)
        )
        .filter(is_probe_row & F.col("_latest").isNotNull())
        .select(*keys, date_col, "_latest.*")
    )
    return join_lookup(df, latest_quotes_df, [*keys, date_col])
