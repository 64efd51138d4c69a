"""Shingling, MinHash LSH banding and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", 2014) flips one bit for each MinHash sample. Samples shared by two sets cancel in the
XOR of their sketches, so its population count reflects only the few samples that differ.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName
from barrelbook.llm.batches import (
    hash_strings,
    map_texts,
    mix64,
    offsets,
    positions_within_runs,
    split_words,
)

_SIGNATURE_SCHEMA = (
    "n_shingles long, set_id long, sketch array<long>, buckets array<long>"
)
_SHINGLE_BATCH_SIZE = 1024
# Reject a pair only if its estimated similarity is this many standard errors below the threshold.
_MARGIN_STDDEVS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold, and settings that trade detection cost against accuracy.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``threshold``. The MinHash ``samples`` are split into the longest bands for
    which a pair exactly at the threshold shares no bucket with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold <= 1 or self.sketch_bits % 64:
            raise ValueError(
                "odd sketches need a threshold from 0.5 to 1 and whole 64-bit words"
            )

    @property
    def band_size(self) -> int:
        """The number of MinHash samples per LSH band."""
        return max(
            (
                size
                for size in range(1, self.samples + 1)
                if (1 - self.threshold**size) ** (self.samples // size)
                <= self.miss_rate
            ),
            default=1,
        )

    @property
    def max_distance(self) -> int:
        """The largest plausible Hamming distance between the sketches of near duplicates."""
        expected_mismatches = self.samples * (1 - self.threshold)
        parity_bias = math.exp(-4 * expected_mismatches / self.sketch_bits)
        sampling_variance = 4 * parity_bias**2 * expected_mismatches * self.threshold
        collision_variance = (
            self.sketch_bits * (1 - parity_bias**2) / 4
            - 2 * expected_mismatches * parity_bias**2
        )
        return math.ceil(
            self.sketch_bits * (1 - parity_bias) / 2
            + _MARGIN_STDDEVS * math.sqrt(sampling_variance + collision_variance)
        )

    def is_reached(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether the Jaccard similarity of two sets meets the threshold.

        ``total_size`` is the sum of the two set sizes, not the size of their union.
        """
        threshold = Fraction(str(self.threshold))
        return threshold.denominator * intersection_size >= threshold.numerator * (
            total_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text with fewer than ``shingle_words`` words yields one shingle of all its words.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.ids]
        positions = positions_within_runs(words.counts)
        remaining = np.repeat(words.counts, words.counts) - positions
        shingles = hashes
        for shift in range(1, self.shingle_words):
            extended = mix64(shingles) + np.roll(hashes, -shift)
            shingles = np.where(remaining > shift, extended, shingles)
        is_shingle_start = (remaining >= self.shingle_words) | (positions == 0)
        sizes = np.bincount(words.owners()[is_shingle_start], minlength=len(texts))
        return [
            _deduplicate_sorted(text_shingles)
            for text_shingles in np.split(
                mix64(shingles[is_shingle_start]), np.cumsum(sizes)[:-1]
            )
        ]

    def signature(self) -> Column:
        """Return ``n_shingles``, ``set_id``, the odd ``sketch`` and LSH ``buckets`` of ``text``.

        The fields form one struct column, and ``buckets`` has one entry per band.
        """
        return map_texts(self._signatures, _SIGNATURE_SCHEMA)

    def _signatures(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self.shingle_sets(texts)
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        multipliers = mix64(sample_ids).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(shingle_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(row, np.outer(batch, multipliers).min(axis=0), out=row)
        samples = mix64(sample_ids << 32 | min_hashes)

        bits = np.zeros((len(shingle_sets), self.sketch_bits), np.uint8)
        np.add.at(
            bits,
            (np.arange(len(shingle_sets))[:, None], samples % self.sketch_bits),
            np.uint8(1),
        )
        band_size = self.band_size
        bands = samples[:, : self.samples // band_size * band_size].reshape(
            len(shingle_sets), -1, band_size
        )
        columns = {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_id": np.array([shingles.sum() for shingles in shingle_sets]).view(
                np.int64
            ),
            "sketch": _to_list_array(np.packbits(bits & 1, axis=1).view(np.int64)),
            "buckets": _to_list_array(bands.sum(axis=2).view(np.int64)),
        }
        return pa.record_batch(columns).to_struct_array()


def sketch_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Hamming distance between two sketches."""
    bit_counts = F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bit_counts, F.lit(0), lambda acc, x: acc + x)


def pairwise_sketch_distances(sketches: np.ndarray) -> np.ndarray:
    """Compute :func:`sketch_distance` for every pair of rows in a matrix of sketches."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for word in sketches.view(np.uint64).T:
        distances += np.bitwise_count(word[:, None] ^ word)
    return distances


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets(np.full(len(matrix), matrix.shape[1])), matrix.ravel()
    )
