"""Quality filter for repetitive text, based on word-level suffix arrays.

Suffixes that share the longest prefixes are adjacent in a suffix array, so the larger of a suffix's
two longest common prefix (LCP) values is the length of the longest repeat starting at that word.
Repeat spans are merged, and limits apply to both their coverage of the text and the longest repeat.
No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import map_texts, offsets, split_words
from barrelbook.llm.corpus import WORD_PATTERN

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long, "
    "repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Filter thresholds. A repeat is a run of ``min_repeat`` or more words seen at least twice."""

    min_repeat: int = 8
    min_words: int = 20
    max_word_percent: int = 30
    max_char_percent: int = 30
    max_repeat: int = 100

    def fails_word_counts(self, metrics: Column) -> Column:
        """Return true if the text is too short or too many of its words are in repeats."""
        return (metrics.n_words < self.min_words) | (
            100 * metrics.n_repeat_words > self.max_word_percent * metrics.n_words
        )

    def passes(self, metrics: Column) -> Column:
        """Return true if the text is within all limits."""
        return (
            ~self.fails_word_counts(metrics)
            & (100 * metrics.repeat_chars <= self.max_char_percent * metrics.word_chars)
            & (metrics.longest_repeat <= self.max_repeat)
        )


def repetition_report(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return per-document repetition metrics, symbol and duplicate-line counts, and ``kept``.

    Every occurrence of a repeat counts, including the first and any that overlap. ``repeat_spans``
    holds the covered ranges as word positions, end exclusive. A text with no words has all-zero
    metrics and is rejected as too short.
    """
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    metrics_df = docs.select(
        "doc_id",
        _repetition_metrics(limits.min_repeat).alias("measures"),
        F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).alias(
            "n_symbols"
        ),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
    )
    return metrics_df.select(
        "doc_id",
        "measures.*",
        F.col("n_symbols").cast("long"),
        F.col("n_dup_lines").cast("long"),
        limits.fails_word_counts(F.col("measures")).alias("base_failed"),
        limits.passes(F.col("measures")).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Filter to the rows that :func:`repetition_report` marks as ``kept``."""
    return docs.filter(limits.passes(_repetition_metrics(limits.min_repeat)))


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with the next in sorted order.

    The last symbol must be a unique sentinel. Uses prefix doubling, where each pass sorts only the
    suffixes that are still tied. The ranks from pass ``k`` identify substrings of length
    ``2 ** k``, so comparing them from the last pass to the first yields the LCP values.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks = [np.zeros(size, np.int32)]
    while len(tied):
        key_order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied[key_order]], keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks.append(rank := ranks[-1].copy())
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_len = 2 ** (len(ranks) - 2)
        keys = (
            rank[suffixes[tied]].astype(np.int64) * size
            + rank[suffixes[tied] + prefix_len]
        )

    lcp = np.zeros(size - 1, np.int64)
    matching_pairs = np.flatnonzero(symbols[suffixes[:-1]] == symbols[suffixes[1:]])
    left = suffixes[matching_pairs]
    right = suffixes[matching_pairs + 1]
    for power, rank in reversed(list(enumerate(ranks[1:-1]))):
        step = (rank[left] == rank[right]) * 2**power
        left, right = left + step, right + step
    lcp[matching_pairs] = left - suffixes[matching_pairs]
    return suffixes, lcp


def _repetition_metrics(min_repeat: int) -> Column:
    return map_texts(
        partial(_compute_repetition_metrics, min_repeat=min_repeat), _METRICS_SCHEMA
    )


def _compute_repetition_metrics(texts: pa.Array, min_repeat: int) -> pa.Array:
    words = split_words(texts)
    # Build one suffix array per batch. Each text gets a disjoint symbol range and its own
    # sentinel, so repeats never cross texts.
    sentinel = len(words.vocabulary)
    ids = np.insert(words.ids, np.cumsum(words.counts), sentinel)
    text_idx = np.repeat(np.arange(len(texts)), words.counts + 1)
    suffixes, lcp = build_suffix_array(text_idx * (sentinel + 1) + ids)

    repeat_lengths = np.empty_like(suffixes)
    repeat_lengths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    repeat_lengths[repeat_lengths < min_repeat] = 0
    positions = np.arange(len(ids))
    in_repeat = np.maximum.accumulate(positions + repeat_lengths) > positions

    text_offsets = offsets(words.counts + 1)[:-1]
    starts, ends = np.flatnonzero(np.diff(in_repeat, prepend=False)).reshape(-1, 2).T
    spans = pa.StructArray.from_arrays(
        [
            starts - text_offsets[text_idx[starts]],
            ends - text_offsets[text_idx[starts]],
        ],
        ["start", "end"],
    )
    word_lengths = np.append(pc.utf8_length(words.vocabulary).to_numpy(), 0)[ids]
    metrics = {
        "n_words": words.counts,
        "word_chars": np.add.reduceat(word_lengths, text_offsets),
        "n_repeat_words": np.add.reduceat(in_repeat, text_offsets),
        "repeat_chars": np.add.reduceat(word_lengths * in_repeat, text_offsets),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, text_offsets),
        "repeat_spans": pa.ListArray.from_arrays(
            offsets(np.bincount(text_idx[starts], minlength=len(texts))), spans
        ),
    }
    return pa.record_batch(metrics).to_struct_array()
