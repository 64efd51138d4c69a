"""Queries that run each corpus operator on a full corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.boilerplate import extract_page_text, strip_boilerplate
from barrelbook.llm.corpus import in_fold, read_corpus, get_tokenizer_path
from barrelbook.llm.decontamination import contamination_report
from barrelbook.llm.mixing import MixConfig, cyclic_weights, mix_report
from barrelbook.llm.near_duplicates import near_duplicate_groups
from barrelbook.llm.odd_sketch import SimilarityConfig
from barrelbook.llm.pitman_yor import score_documents
from barrelbook.llm.repetition import repetition_report
from barrelbook.llm.secret_scan import DETECTORS, find_secrets
from barrelbook.llm.shards import read_sequences, write_shards
from barrelbook.llm.token_counts import UnigramVocabulary, count_tokens
from barrelbook.llm.token_ids import ByteTokenizer
from barrelbook.llm.toxicity import fit_toxicity, score_toxicity
from barrelbook.storage.scratch import materialize, new_scratch_path

SHARD_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNT_VOCABULARY = "piece_bpe_32k.model"
SOURCE_MIX = MixConfig(cyclic_weights([5, 2, 1]))
TOXICITY_THRESHOLD = 0.3


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards in training order, and read every sequence back."""
    output = output or new_scratch_path(spark, "shards")
    tokenizer = ByteTokenizer(get_tokenizer_path(SHARD_VOCABULARY))
    write_shards(read_corpus(spark, data_dir), output, tokenizer)
    return read_sequences(spark, output)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    report = repetition_report(read_corpus(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    detail_cols = ["repeat_chars", "longest_repeat", "repeat_spans"]
    return report.select("doc_id", *count_cols, "base_failed", "kept", *detail_cols)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus all findings' spans."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext, lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter("findings", lambda x: F.size(x.encodings) == 0)
    return find_secrets(read_corpus(spark, data_dir), with_names=True).select(
        "doc_id",
        *map(count_kind, DETECTORS),
        F.sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark text, and which items they match."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination_report(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove lines that recur across its site."""
    return strip_boilerplate(
        materialize(extract_page_text(read_corpus(spark, data_dir, "pages")))
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(COUNT_VOCABULARY)
    )
    return count_tokens(read_corpus(spark, data_dir), vocabulary)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of labels from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, folds=4)
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity, holding out 10% from training."""
    return score_documents(read_corpus(spark, data_dir), held_out=in_fold(0, folds=10))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the data mix, and its source's target."""
    return mix_report(read_corpus(spark, data_dir), SOURCE_MIX)
