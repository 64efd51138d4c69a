"""Corpus table readers and column expressions shared by several operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str) -> Path:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / filename


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def in_fold(fold: int, folds: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold`` of ``folds`` stable folds. Null IDs match none."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def row_key() -> Column:
    """Return a 64-bit surrogate key that tolerates null or duplicate document IDs."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and the full ``row``, nested in a struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))
