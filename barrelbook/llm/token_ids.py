"""Encode texts as token ids using a byte-level BPE vocabulary.

Tokens never cross the boundary just before a word's leading space. Texts are split there so that
each distinct word in a batch is encoded only once. The ids match those of the unsplit texts.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from barrelbook.llm.batches import map_texts, offsets

# Pre-tokenization pattern commonly used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_RUN_LENGTH = 2**18
_RUN_PATTERN = re.compile(r"\s+|\S+")
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3")


class ByteTokenizer:
    """Byte-level BPE tokenizer loaded from a rank file with one base64 token and its id per line.

    ``end_of_text`` is the highest id plus one. Input text is never parsed for special tokens.
    """

    def __init__(self, rank_file: str | Path) -> None:
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(self._ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")
        self._token_sizes = np.zeros(self.end_of_text, np.int32)
        self._token_sizes[list(self._ranks.values())] = list(map(len, self._ranks))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "encoding"}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoder, built lazily in the process that uses it."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def token_ids(self) -> Column:
        """Return the token ids of ``text`` plus ``end_of_text``, packed as ``dtype`` bytes."""
        return map_texts(self._encode, "binary")

    def _encode(self, texts: pa.Array) -> pa.Array:
        segments, text_offsets = _split_at_word_boundaries(texts)
        is_word = pc.binary_length(segments).to_numpy() < _MAX_RUN_LENGTH
        is_word[text_offsets[text_offsets < len(segments)]] = False
        words = segments.filter(is_word).dictionary_encode()
        encoded_non_words = [
            b"".join(self._ids(run).tobytes() for run in _split_long_runs(segment))
            for segment in segments.filter(~is_word).to_pylist()
        ]
        encoded = [
            self._encode_words(words.dictionary),
            pa.array(encoded_non_words, pa.binary()),
        ]
        indices = len(words.dictionary) + np.cumsum(~is_word, dtype=np.int32) - 1
        indices[is_word] = words.indices.to_numpy()
        ids_by_text = pa.ListArray.from_arrays(
            text_offsets, pa.concat_arrays(encoded).take(indices)
        )
        eot_bytes = np.array(self.end_of_text, self.dtype).tobytes()
        return pc.binary_join_element_wise(
            pc.binary_join(ids_by_text, b""), eot_bytes, b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words as one string and split the ids, relying on each word's leading space."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")
        ids = self._ids(joined[0].as_py())
        word_starts = offsets(pc.binary_length(words).to_numpy())
        token_offsets = np.searchsorted(offsets(self._token_sizes[ids]), word_starts)
        return _split_buffer(ids, token_offsets * self.dtype.itemsize, pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(
            self.dtype
        )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts and the index of each text's first segment."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_starts = offsets(pc.binary_length(texts).to_numpy())
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)
    # A text's trailing space is not the leading space of the next text's first word.
    is_boundary[text_starts - 1] = False
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, text_starts
    )


def _split_buffer(
    data: np.ndarray, boundaries: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Return a zero-copy array of the byte ranges between consecutive ``boundaries``."""
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(boundaries) - 1, buffers)


def _split_long_runs(text: str) -> Iterator[str]:
    """Split long whitespace or non-whitespace runs; 1M characters overflow the encoder's stack."""
    chunk_ends = range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
    boundaries = [
        end
        for end in chunk_ends
        if _RUN_PATTERN.fullmatch(text, end - _MAX_RUN_LENGTH, end)
    ]
    return (text[start:end] for start, end in pairwise([0, *boundaries, len(text)]))
