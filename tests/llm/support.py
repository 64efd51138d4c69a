"""Helpers for building small test corpora, and reference implementations for checking results."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import Record, create_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É é É 字 \U0001f600\x00x",
    "x" * 30_000,
]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def documents(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    col_names = "row row_key row_no node group size offset count tokens term position id odd.name"
    extra_cols = {name: F.lit(name) for name in col_names.split()}
    return docs.withColumns(
        extra_cols | {"tags": F.create_map(F.lit("kind"), F.lit("plain"))}
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[Record]) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
