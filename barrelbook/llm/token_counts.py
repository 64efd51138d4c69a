"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text in one pass, ordered by end
position. The Viterbi recursion over these matches stores only the best score and its token count
at each position, so it needs no lattice or backtracking. No shuffle is required.

Behaviour matches the unigram model in the ``tokenizers`` library. Scores are summed in double
precision, and ties go to the path with the longest final piece. An out-of-vocabulary character
scores 10 below the lowest-scoring piece. With byte fallback it counts as one token per byte;
otherwise a run of such characters counts as a single token.
"""

import heapq
import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from operator import itemgetter
from pathlib import Path
from typing import Self

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from barrelbook.llm.batches import map_texts

_SPACE_MARKER = "\u2581"
_UNKNOWN_PENALTY = 10.0
_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")
_WORD_CACHE_SIZE = 2**18


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their log ``scores``. U+2581 represents a space and is prepended to every text."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> Self:
        """Load the non-special pieces of a SentencePiece model, ignoring its normalisation."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return cls(
            {
                model.id_to_piece(piece_id): model.get_score(piece_id)
                for piece_id in normal_ids
            },
            any(map(model.is_byte, range(len(model)))),
        )


def token_count(vocabulary: UnigramVocabulary) -> Column:
    """Count the tokens in ``text``, excluding special tokens; zero for null or empty text."""
    return map_texts(_TokenCounter(vocabulary).count_texts, "long")


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id`` and each document's :func:`token_count` as ``n_tokens``."""
    return docs.select("doc_id", token_count(vocabulary).alias("n_tokens"))


class _TokenCounter:
    """Per-task token counter. The automaton and cache are built lazily on the executor."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._scores = vocabulary.scores
        self._byte_fallback = vocabulary.byte_fallback
        self._characters = {piece for piece in self._scores if len(piece) == 1}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        # If no piece crosses a word boundary, each word can be segmented independently.
        self._by_word = _SPACE_MARKER in self._characters and not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._scores
        )

    def count_texts(self, texts: pa.Array) -> list[int]:
        normalized = (
            text and f" {text}".replace(" ", _SPACE_MARKER)
            for text in texts.to_pylist()
        )
        if self._by_word:
            return [
                sum(map(self._count_word, _WORD_PATTERN.findall(text)))
                for text in normalized
            ]
        return [self._count(text) for text in normalized]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _count_word(self) -> Callable[[str], int]:
        return lru_cache(_WORD_CACHE_SIZE)(self._count)

    def _count(self, text: str) -> int:
        # Matches with the same end arrive longest first, so a later one must score strictly higher.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            oov_entry = (1, self._unknown_score, True)
            oov_matches = (
                (i, oov_entry)
                for i, char in enumerate(text)
                if char not in self._characters
            )
            matches = heapq.merge(matches, oov_matches, key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for last_idx, (length, score, is_unknown) in matches:
            end = last_idx + 1
            start = end - length
            if best_scores[start] + score > best_scores[end]:
                best_scores[end], ends_with_unknown[end] = (
                    best_scores[start] + score,
                    is_unknown,
                )
                if not is_unknown:
                    counts[end] = counts[start] + 1
                elif self._byte_fallback:
                    counts[end] = counts[start] + len(text[last_idx].encode())
                else:
                    counts[end] = counts[start] + (not ends_with_unknown[start])
        return counts[-1]
