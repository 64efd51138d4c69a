"""Process a task's texts as Arrow and NumPy arrays in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barrelbook.functions import ColumnOrName

_SLICE_BYTES = 2 * 1024 * 1024
# Python workers are reused across tasks and retain the memory allocated for their largest batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class TokenizedTexts(NamedTuple):
    """A batch of texts as flattened token ``ids`` into a ``vocabulary``, with per-text ``counts``."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text")


def map_texts(
    batch_fn: Callable[[pa.Array], pa.Array | Sequence],
    return_type: str,
    text: ColumnOrName = "text",
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It must return one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(texts[chunk]), arrow_type) for chunk in iter_slices(texts)
        ]
        return pa.concat_arrays(results)

    return process_batch(sanitize_text(text))


def iter_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield similarly sized slices of whole texts, averaging at most ``target_bytes`` each."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    if len(end_offsets):
        slice_ids = (
            (end_offsets - 1) * -(-end_offsets[-1] // target_bytes) // end_offsets[-1]
        )
        split_points = np.flatnonzero(np.diff(slice_ids)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(end_offsets)])
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    counts = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_non_empty], minlength=len(texts)
    )
    encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(encoded.indices.to_numpy(), counts, encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(run_lengths, dtype=np.int64)])


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    run_offsets = offsets(run_lengths)
    return np.arange(run_offsets[-1]) - np.repeat(run_offsets[:-1], run_lengths)
