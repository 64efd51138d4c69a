"""Detect benchmark contamination in training documents by searching their positional index.

Benchmark items are split into word n-grams. An item with fewer than n words yields a single n-gram,
and an item with no words yields none. Matching ignores punctuation, whitespace and ASCII case.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.corpus import to_keyed_rows, row_key
from barrelbook.llm.phrase_index import (
    build_index,
    find_phrases,
    term_of,
    tokenize_words,
)
from barrelbook.operators.joins import join_lookup
from barrelbook.storage.scratch import materialize, scratch_scope, write_scratch_table

WINDOW_WORDS = 10


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 1,
    index: DataFrame | None = None,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns, per document: ``n_words``; ``hit_words``, the word positions covered by an exact n-gram
    match; ``item_ids``, the items with an exact match; and ``near_item_ids``, additional items that
    match with words displaced by at most ``slop``. The arrays are sorted and never null. An item
    with a null ID contributes to ``hit_words`` but is not listed. Pass ``index`` to reuse
    previously stored postings for ``docs``.
    """
    index = build_index(docs) if index is None else index
    ngrams = _extract_ngrams(benchmark, ngram_size)
    matches = materialize(find_phrases(index, _distinct_phrases(ngrams), slop))
    matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = (
        matches.filter("exact")
        .groupBy("row_key")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(matched_positions))).alias(
                "hit_words"
            )
        )
    )
    exact_item_ids = F.collect_set(F.when(F.col("exact"), F.col("item_id")))
    matched_items = (
        join_lookup(
            matches, ngrams.select("phrase_id", "item_id"), ["phrase_id"], "inner"
        )
        .groupBy("row_key")
        .agg(
            exact_item_ids.alias("item_ids"),
            F.array_except(F.collect_set("item_id"), exact_item_ids).alias(
                "near_item_ids"
            ),
        )
    )
    doc_lengths = index.groupBy("row_key").agg(
        (F.max("position") + 1).cast("long").alias("n_words")
    )
    doc_stats = doc_lengths.join(hits, "row_key", "left").join(
        matched_items, "row_key", "left"
    )
    return join_lookup(docs.select("doc_id", row_key()), doc_stats, ["row_key"]).select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        *(
            F.sort_array(F.coalesce(name, F.array())).alias(name)
            for name in ("hit_words", "item_ids", "near_item_ids")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains any n-gram from ``benchmark``."""
    with scratch_scope() as retain:
        matches = find_phrases(
            build_index(docs), _distinct_phrases(_extract_ngrams(benchmark, ngram_size))
        )
        contaminated_keys = retain(
            write_scratch_table(matches.select("row_key").distinct())
        )
    return join_lookup(
        to_keyed_rows(docs), contaminated_keys, ["row_key"], "left_anti"
    ).select("row.*")


def _extract_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct n-grams of each item as ``phrase_id`` and ``terms``."""
    items = benchmark.select(
        "item_id", F.transform(tokenize_words("text"), term_of).alias("terms")
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - ngram_size + 1, F.lit(1))
    )
    return materialize(
        items.filter(F.size("terms") > 0)
        .withColumn("first", F.explode(start_positions))
        .select("item_id", F.slice("terms", "first", ngram_size).alias("terms"))
        .distinct()
        .withColumn("phrase_id", F.xxhash64("terms"))
    )


def _distinct_phrases(ngrams: DataFrame) -> DataFrame:
    return ngrams.select("phrase_id", "terms").distinct()
