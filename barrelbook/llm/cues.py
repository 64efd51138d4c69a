"""Learn a language-agnostic lexicon of the words and stems that indicate toxic text.

A *cue* is a word followed by a space, or a prefix of that string. Cues are counted once per
distinct word in a text, so a stem gains weight from all its word forms but not from repetition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import offsets, iter_slices, split_words

_STEM_LENGTHS = (3, 4, 5, 7)
# The z-score of the Wilson lower bound on a cue's toxic share, which discounts rare cues.
_CUE_SHRINKAGE = 2.0
# Pseudocount added to a text's word count so that very short texts don't get inflated densities.
_LENGTH_PRIOR = 20


class _WordOccurrences(NamedTuple):
    """Per (text, distinct word): text index ``owner``, count ``times`` and a ``cue_ids`` column."""

    owner: np.ndarray
    times: np.ndarray
    cue_ids: np.ndarray
    cues: pa.Array


@dataclass(frozen=True)
class Lexicon:
    """Occurrence counts for ``cues``, in all examples (``seen``) and in toxic ones (``toxic``).

    A cue has zero weight unless its toxic share exceeds the ``neutral`` threshold.
    """

    cues: pa.Array
    toxic: np.ndarray
    seen: np.ndarray
    neutral: float

    def evidence(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return features per text: intercept, cue density, and total weight minus the maximum.

        A word takes the weight of its strongest cue. Pass ``labels`` for texts that the lexicon was
        fitted on. Each text is then scored with leave-one-out counts, which prevents target
        leakage.
        """
        text_ids, term_counts, cue_ids, cues = _extract_word_occurrences(texts)
        lexicon_ids = pc.index_in(cues, self.cues).fill_null(-1).to_numpy()[cue_ids]
        occurrence_ids = np.nonzero(lexicon_ids >= 0)[1]
        lexicon_ids = lexicon_ids[lexicon_ids >= 0]
        toxic_counts = self.toxic[lexicon_ids]
        total_counts = self.seen[lexicon_ids]
        if labels is not None:
            text_cue_pairs = np.unique_all(
                text_ids[occurrence_ids] * len(self.cues) + lexicon_ids
            )
            own_counts = text_cue_pairs.counts[text_cue_pairs.inverse_indices]
            toxic_counts = toxic_counts - own_counts * labels[text_ids[occurrence_ids]]
            total_counts = total_counts - own_counts
        word_weights = np.zeros(len(text_ids))
        max_weight = np.zeros(len(texts))
        np.maximum.at(
            word_weights, occurrence_ids, self._weights(toxic_counts, total_counts)
        )
        np.maximum.at(max_weight, text_ids, word_weights)
        total_weight = np.bincount(text_ids, word_weights * term_counts, len(texts))
        density = (
            1000
            * total_weight
            / (np.bincount(text_ids, term_counts, len(texts)) + _LENGTH_PRIOR)
        )
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([density, total_weight - max_weight])]
        )

    def _weights(
        self, toxic_counts: np.ndarray, total_counts: np.ndarray
    ) -> np.ndarray:
        """Weight cues from 0 to 1 by how far the toxic share's Wilson lower bound exceeds neutral."""
        margin = _CUE_SHRINKAGE * np.sqrt(
            toxic_counts * (total_counts - toxic_counts) / np.maximum(total_counts, 1)
            + _CUE_SHRINKAGE**2 / 4
        )
        lower_bound = (toxic_counts + _CUE_SHRINKAGE**2 / 2 - margin) / (
            total_counts + _CUE_SHRINKAGE**2
        )
        return np.maximum((lower_bound - self.neutral) / (1 - self.neutral), 0) ** 2


def fit_lexicon(examples: DataFrame, toxic_share: float, max_cues: int) -> Lexicon:
    """Fit a lexicon of the strongest cues from examples with ``text`` and a 0/1 ``toxic`` label."""
    neutral_share = 2 * toxic_share / (1 + toxic_share)
    top_cues = (
        examples.mapInArrow(_count_cues, "cue string, toxic long, seen long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
        .filter((F.col("toxic") > 1) & (F.col("toxic") > F.col("seen") * neutral_share))
        .orderBy(F.desc(F.col("toxic") / (F.col("seen") + _CUE_SHRINKAGE**2)), "cue")
        .limit(max_cues)
        .toArrow()
    )
    toxic_counts = top_cues["toxic"].to_numpy()
    total_counts = top_cues["seen"].to_numpy()
    return Lexicon(
        top_cues["cue"].combine_chunks(), toxic_counts, total_counts, neutral_share
    )


def _extract_word_occurrences(texts: pa.Array) -> _WordOccurrences:
    """Extract each text's distinct words and their cues. Words are runs of letters and digits."""
    raw_tokens = split_words(texts)
    words = split_words(
        pc.replace_substring_regex(raw_tokens.vocabulary, r"[^\pL\pM\pN]+", " ")
    )
    token_word_ids = (
        pa.ListArray.from_arrays(offsets(words.counts), words.ids)
        .take(raw_tokens.ids)
        .flatten()
    )
    vocab_size = len(words.vocabulary)
    token_text_ids = np.repeat(raw_tokens.owners(), words.counts[raw_tokens.ids])
    pair_keys, term_counts = np.unique_counts(
        token_text_ids * vocab_size + token_word_ids.to_numpy()
    )
    text_ids, word_ids = np.divmod(pair_keys, vocab_size)

    padded_words = pc.binary_join_element_wise(words.vocabulary, "", " ")
    cue_forms = [
        padded_words,
        *(pc.utf8_slice_codeunits(padded_words, 0, length) for length in _STEM_LENGTHS),
    ]
    cues = pa.concat_arrays(cue_forms).dictionary_encode()
    cue_ids = cues.indices.to_numpy().reshape(len(cue_forms), vocab_size)[:, word_ids]
    return _WordOccurrences(text_ids, term_counts, cue_ids, cues.dictionary)


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            text_ids, _, cue_ids, cues = _extract_word_occurrences(
                batch["text"][row_slice]
            )
            is_toxic = batch["toxic"][row_slice].to_numpy()[text_ids] == 1
            toxic_counts = np.bincount(
                cue_ids[:, is_toxic].ravel(), minlength=len(cues)
            )
            total_counts = np.bincount(cue_ids.ravel())
            yield pa.record_batch(
                {"cue": cues, "toxic": toxic_counts, "seen": total_counts}
            )
