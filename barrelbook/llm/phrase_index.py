"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each task indexes the texts it reads and writes their
postings sorted by term. Building the index therefore needs no shuffle, and the posting list of a
very common word is spread across all files. A term is the 64-bit hash of a word. The
implementation uses only the DataFrame API.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.llm.corpus import row_key
from barrelbook.operators.joins import join_lookup
from barrelbook.storage.scratch import materialize, write_scratch_table

# Matches runs of non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_KEYS = ["phrase_id", "row_key", "start"]


def tokenize_words(text: str) -> Column:
    """Split a text column into words. Non-ASCII characters are always part of a word."""
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def term_of(word: Column) -> Column:
    """Hash a word to its index term, lowercasing ASCII letters only."""
    is_ascii = F.octet_length(word) == F.length(word)
    normalized = F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return F.xxhash64(normalized)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return the ``term``, ``row_key`` and ``position`` of every word, to write as the index."""
    return (
        docs.select(row_key(), "text")
        .select(
            "row_key", F.posexplode(tokenize_words("text")).alias("position", "word")
        )
        .select(term_of(F.col("word")).alias("term"), "row_key", "position")
        .sortWithinPartitions("term")
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Write the output of :func:`build_postings` to a scratch table for this session."""
    return write_scratch_table(build_postings(docs), compression="zstd").rows


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases``, which has one row of ``terms`` per ``phrase_id``.

    Each match has ``phrase_id``, ``row_key``, the ``start`` word position, ``length`` and
    ``exact``. Each posting of a phrase's rarest term gives a candidate start. Intersecting with the
    second rarest term's postings, shifted by its offset, eliminates nearly all candidates, and the
    other posting lists are then read only for the remaining documents. A term may be up to ``slop``
    words from its expected position relative to the rarest term; ``exact`` is true if every term
    is at its expected position.
    """
    terms = _rank_terms_by_rarity(index, phrases)
    rarest_terms = terms.filter(F.col("rank") == 1).select(
        "term", "phrase_id", "offset"
    )
    candidate_starts = join_lookup(index, rarest_terms, ["term"], "inner").select(
        "phrase_id", "row_key", (F.col("position") - F.col("offset")).alias("start")
    )
    second_rarest_terms = terms.filter(F.col("rank") == F.least(F.lit(2), "length"))
    filtered_starts = materialize(
        _intersect_postings(candidate_starts, second_rarest_terms, index, slop)
        .select(_MATCH_KEYS)
        .distinct()
    )

    candidate_docs = filtered_starts.select("row_key").distinct()
    candidate_postings = join_lookup(index, candidate_docs, ["row_key"], "left_semi")
    exact_offset = F.when(
        F.col("position") == F.col("start") + F.col("offset"), F.col("offset")
    )
    return (
        _intersect_postings(filtered_starts, terms, candidate_postings, slop)
        .groupBy(*_MATCH_KEYS, "length")
        .agg(
            F.size(F.collect_set("offset")).alias("near"),
            F.count(exact_offset).alias("in_place"),
        )
        .filter(F.col("near") == F.col("length"))
        .select(
            *_MATCH_KEYS,
            "length",
            (F.col("in_place") == F.col("length")).alias("exact")
        )
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with their ``offset`` and frequency ``rank``, rarest first."""
    terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    term_counts = _lookup_postings(index.select("term"), terms).groupBy("term").count()
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    terms_with_counts = join_lookup(terms, term_counts, ["term"])
    ranked = terms_with_counts.withColumn("rank", F.row_number().over(rarity_window))
    return materialize(ranked.drop("count"))


def _lookup_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    return join_lookup(index, terms.select("term").distinct(), ["term"], "left_semi")


def _intersect_postings(
    starts: DataFrame, terms: DataFrame, index: DataFrame, slop: int
) -> DataFrame:
    """Return the postings of ``terms`` expected for ``starts`` that exist in ``index``."""
    expected_position = F.col("start") + F.col("offset")
    expected_postings = join_lookup(
        starts, terms.drop("rank"), ["phrase_id"], "inner"
    ).withColumn(
        "position",
        F.explode(F.sequence(expected_position - slop, expected_position + slop)),
    )
    # The join key includes the position, so common words and long texts do not cause skew.
    return expected_postings.join(
        _lookup_postings(index, terms), ["row_key", "position", "term"], "left_semi"
    )
