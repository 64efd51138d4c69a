"""Normalize leetspeak, spaced-out letters and elongated words with a noisy channel model.

Each span that looks obfuscated is expanded into a lattice. Every run of a single character has a
few candidate decodings, each with the log probability that the channel turns it into that run.
Viterbi decoding picks the most likely path under the channel and a character language model
combined. The unchanged span is always one of the paths, and text with no sign of obfuscation has
only that path.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import map_texts, iter_slices, sanitize_text

# The letters that each character commonly replaces.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
_SEPARATOR_CHARS = " .-_*"

# Channel log probabilities (natural log) for a substitution, an inserted separator, a doubled
# letter, an elongated letter, and a non-letter character taken literally.
_SUBSTITUTED = -2.0
_SPACED = -1.0
_DOUBLED = -8.0
_STRETCHED = -2.0
_LITERAL = -5.0

_LETTER = r"[^\W\d_]"
_GLYPH = r"(?:[^\W_]|[!$+@|])"
_OBFUSCATED_WORD = re.compile(
    rf"(?<![^\W_])(?<![!$+@|])(?:"
    rf"{_GLYPH}(?:[ .\-_*]{{1,2}}{_GLYPH}(?![^\W_])){{2,}}"
    rf"|(?={_GLYPH}*?(?:[\d!$+@|]{_LETTER}|{_LETTER}[\d$@]|({_LETTER})\1\1)){_GLYPH}+)"
)

# The model's alphabet has 32 symbols: a word boundary, a-z, and five buckets for all other letters.
_SYMBOLS, _ORDER = 32, 4
_BOUNDARY_SYMBOL = 0
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)


class Deobfuscator:
    """A Viterbi decoder backed by the log probabilities of a character 4-gram language model."""

    def __init__(self, log_probabilities: np.ndarray) -> None:
        self._model = log_probabilities

    def restored(self) -> Column:
        """Return ``text`` lowercased and deobfuscated. Null becomes an empty string."""
        return map_texts(self.restore, "string")

    def restore(self, texts: pa.Array) -> list[str]:
        """Lowercase and deobfuscate an in-memory array of texts. See :meth:`restored`."""
        cached_decode = lru_cache(None)(self._decode)
        return [
            _OBFUSCATED_WORD.sub(lambda match: cached_decode(match[0]), text.lower())
            for text in texts.to_pylist()
        ]

    def _decode(self, obfuscated: str) -> str:
        if not any(map(str.isalpha, obfuscated)):
            return obfuscated
        model = memoryview(self._model)
        lattice = (
            _candidate_decodings(char, len(list(run)))
            for char, run in groupby(obfuscated)
        )
        # Map each end context to its best score and the corresponding path, as a linked list.
        paths = {0: (0.0, None)}
        for candidates in lattice:
            next_paths = {}
            for candidate, channel_log_prob in candidates:
                symbols = [_char_to_symbol(char) for char in candidate]
                for context, (score, path) in paths.items():
                    score += channel_log_prob
                    for symbol in symbols:
                        score += model[context * _SYMBOLS + symbol]
                        context = (
                            symbol and (context * _SYMBOLS + symbol) % _NUM_CONTEXTS
                        )
                    if context not in next_paths or score > next_paths[context][0]:
                        next_paths[context] = score, (path, candidate)
            paths = next_paths
        best_context = max(
            paths, key=lambda context: paths[context][0] + model[context * _SYMBOLS]
        )
        path, backtrace = paths[best_context][1], []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the character language model on all texts, with Witten-Bell smoothing.

    The alphabet is fixed, so the model has ``32 ** 4`` entries regardless of corpus size.
    """
    ngram_totals = (
        docs.select(sanitize_text())
        .mapInArrow(_count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[ngram_totals["gram"].to_numpy()] = ngram_totals["count"].to_numpy()
    counts = counts.reshape((_SYMBOLS,) * _ORDER)
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_dropped_axes in reversed(range(_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(n_dropped_axes)))
        n_types = np.maximum(
            np.count_nonzero(marginal_counts, axis=-1, keepdims=True), 1
        )
        probs = (marginal_counts + n_types * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + n_types
        )
    model = np.log(probs).astype(np.float32).ravel()
    # Treat consecutive word boundaries as a single boundary.
    model[0] = 0
    return Deobfuscator(model)


def _char_to_symbol(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    return 27 + ord(char) % 5 if char.isalpha() else _BOUNDARY_SYMBOL


def _candidate_decodings(char: str, run_length: int) -> list[tuple[str, float]]:
    """Return the candidate decodings of a character run, with their channel log probabilities."""
    is_letter_or_space = char.isalpha() or char == " "
    candidates = [
        (char * run_length, 0.0 if is_letter_or_space else _LITERAL * run_length)
    ]
    if char in _SEPARATOR_CHARS:
        candidates.append(("", _SPACED))
    for letter in char if char.isalpha() else LEET_SUBSTITUTIONS.get(char, ""):
        substitution_log_prob = 0.0 if letter == char else _SUBSTITUTED * run_length
        repeat_log_prob = _STRETCHED if run_length > 2 else _DOUBLED
        for length in range(1, min(run_length, 2) + 1):
            candidates.append(
                (
                    letter * length,
                    substitution_log_prob + repeat_log_prob * (length < run_length),
                )
            )
    return candidates


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the character n-grams in one partition. Contexts do not cross word boundaries."""
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            joined_text = " ".join([*batch["text"][row_slice].to_pylist(), ""]).lower()
            code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
            symbol_lookup = np.zeros(code_points.max() + 1, np.int32)
            distinct_code_points = np.flatnonzero(np.bincount(code_points))
            symbol_lookup[distinct_code_points] = [
                _char_to_symbol(chr(code_point)) for code_point in distinct_code_points
            ]
            symbols = symbol_lookup[code_points]
            ngram_ids, within_word = symbols.copy(), True
            for lag in range(1, _ORDER):
                lagged_symbols = np.roll(symbols, lag) * within_word
                within_word = lagged_symbols != _BOUNDARY_SYMBOL
                ngram_ids += lagged_symbols * _SYMBOLS**lag
            counts += np.bincount(ngram_ids, minlength=len(counts))
    ngram_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngram_ids, "count": counts[ngram_ids]})
