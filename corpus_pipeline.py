"""Pipeline that converts raw documents into token shards in training order.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All
stages but the last return rows from their input with every column unchanged, regardless of its name.
Texts are never truncated, ``doc_id`` is nullable, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barrelbook.llm.corpus import read_corpus, get_tokenizer_path
from barrelbook.llm.decontamination import drop_contaminated
from barrelbook.llm.mixing import mix_documents
from barrelbook.llm.near_duplicates import drop_near_duplicates
from barrelbook.llm.queries import SHARD_VOCABULARY, SOURCE_MIX
from barrelbook.llm.repetition import drop_repetitive
from barrelbook.llm.shards import read_sequences, write_shards
from barrelbook.llm.token_ids import ByteTokenizer
from barrelbook.session import build_session
from barrelbook.storage.scratch import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or too short. Null text counts as too short."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each group keeps the document with the smallest ID, and duplicate rows are kept once. Texts
    without words are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item.

    Rows are evaluated independently on their text, so texts without words are retained and
    duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source's documents to match the target source weights.

    Null is treated as its own source, duplicate rows count as separate documents, and texts
    without words are dropped.
    """
    return mix_documents(docs, SOURCE_MIX)


def token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shards, by default to a scratch path, and return all their sequences.

    Duplicate rows are preserved, and null text is encoded as a single end-of-text token.
    """
    output = output or new_scratch_path(spark, "shards")
    write_shards(docs, output, ByteTokenizer(get_tokenizer_path(SHARD_VOCABULARY)))
    return read_sequences(spark, output)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("token_shards", token_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, write_output) = STAGES
    for name, stage in filter_stages:
        path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return write_output(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into token shards.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the shards, their index and manifest"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
