"""Tokenize a corpus into chunks of token IDs and compute corpus-wide word and bigram counts.

One row per token would make every shuffle many times larger than the corpus, so rows hold arrays
instead. A *chunk* is a few megabytes of whole documents. It sends each distinct word and bigram
once, to a *shard* chosen by hash partitioning, which avoids hot keys. Each shard aggregates the
counts it receives and records which chunk sent each key, so it can later reply with values only,
in the sender's key order. Words are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from barrelbook.llm.batches import (
    hash_strings,
    mix64,
    offsets,
    iter_slices,
    split_words,
    sanitize_text,
)
from barrelbook.storage.scratch import ScratchTable, write_scratch_table

# The element dtype of each array column. Arrays are stored as compressed binary values because
# Spark's shuffle codec compresses numeric data poorly.
_ELEMENT_DTYPES = {
    **dict.fromkeys(["words", "contexts"], np.uint64),
    **dict.fromkeys(
        ["counts", "senders", "tables", "table_sums", "root_tables"], np.int64
    ),
    **dict.fromkeys(["joined_after", "joined_for"], np.int64),
    **dict.fromkeys(["tokens", "tallies", "sizes", "slots"], np.int32),
    **dict.fromkeys(["own_weights", "backoffs", "root_shares"], np.float32),
}


def build_schema(*column_names: str) -> str:
    """Build a DDL schema in which array columns are binary and all other columns are long."""
    return ", ".join(
        f"{name} {'binary' if name in _ELEMENT_DTYPES else 'long'}"
        for name in column_names
    )


def values(table: pa.Table | pa.RecordBatch, column_name: str) -> np.ndarray:
    """Decompress and concatenate the arrays in a column."""
    buffers = map(
        zstandard.ZstdDecompressor().decompress, table[column_name].to_pylist()
    )
    return np.frombuffer(b"".join(buffers), _ELEMENT_DTYPES[column_name])


def array_lengths(table: pa.Table, column_name: str) -> np.ndarray:
    """Return the length of each array in a column."""
    byte_sizes = np.fromiter(
        map(zstandard.frame_content_size, table[column_name].to_pylist()), np.int64
    )
    return byte_sizes // np.dtype(_ELEMENT_DTYPES[column_name]).itemsize


def single_row_table(**fields: int | np.ndarray) -> pa.Table:
    """Build a single-row table from arrays and integer scalars."""
    return pa.table(
        {
            name: (
                _pack_binary(name, value, [len(value)])
                if name in _ELEMENT_DTYPES
                else [int(value)]
            )
            for name, value in fields.items()
        }
    )


def build_messages(
    sender: int, recipients: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Build one row per run of equal ``recipients``, holding the matching slice of each array."""
    run_starts = np.flatnonzero(np.diff(recipients, prepend=-1))
    run_lengths = np.diff(run_starts, append=len(recipients))
    columns = {
        "id": recipients[run_starts].astype(np.int64),
        "sender": np.full(len(run_starts), sender),
    }
    return pa.table(
        columns
        | {
            name: _pack_binary(name, array, run_lengths)
            for name, array in arrays.items()
        }
    )


def build_replies(shard: pa.Table, **arrays: np.ndarray) -> pa.Table:
    """Build messages that give each sender the entries of ``arrays`` for the keys it sent."""
    slots = values(shard, "slots")
    recipients = np.repeat(values(shard, "senders"), values(shard, "sizes"))
    payloads = {name: array[slots] for name, array in arrays.items()}
    return build_messages(shard["id"][0].as_py(), recipients, **payloads)


def get_reply_routing(received: pa.Table) -> dict[str, np.ndarray]:
    """Return the routing metadata that :func:`build_replies` needs in addition to ``slots``."""
    return {
        "senders": received["sender"].to_numpy(),
        "sizes": array_lengths(received, "words"),
    }


def map_rows(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], *output_columns: str
) -> DataFrame:
    """Apply ``func`` to one row at a time. ``output_columns`` names the columns it returns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(pa.table(batch.slice(row_index, 1))).to_batches()

    return df.mapInArrow(map_batches, build_schema(*output_columns))


def group_by_shard(df: DataFrame, shards: int) -> GroupedData:
    """Group rows by the shard number in ``id``, with one partition per shard."""
    with_partition_id = df.withColumn("task", F.col("id").cast("int"))
    return with_partition_id.repartitionById(shards, "task").groupBy("task")


def store_arrays(df: DataFrame, *totals: Column) -> ScratchTable:
    """Write one file per row so that readers never load many large rows at once."""
    return write_scratch_table(df, *totals, compression="none", maxRecordsPerFile="1")


def assign_shards(word_hashes: np.ndarray, shards: int) -> np.ndarray:
    """Assign each word to a shard by hash range, so sorted hashes are grouped by shard."""
    return ((word_hashes >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each (context, word) pair."""
    return mix64(contexts) + words


def tokenize(docs: DataFrame, held_out: Column, chunk_bytes: int) -> ScratchTable:
    """Tokenize ``docs`` into chunks, with the totals ``tokens`` and ``train_tokens``.

    In each chunk, ``words`` is the sorted vocabulary, ``tallies`` holds the word counts in its
    training documents, and ``tokens`` indexes into ``words``. The empty word is appended to every
    text as an end-of-document token.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], chunk_bytes):
                yield from _build_chunk(batch[row_slice]).to_batches()

    def sum_tokens(doc_array: Column) -> Column:
        return F.sum(
            F.aggregate(
                doc_array["n_tokens"], F.lit(0).cast("long"), lambda acc, x: acc + x
            )
        )

    texts = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), sanitize_text()
    )
    docs_ddl = f"docs array<struct<{texts.drop('text').schema.toNullable().toDDL()}, n_tokens long>>"
    return store_arrays(
        texts.mapInArrow(
            build_chunks, f"{build_schema('words', 'tallies', 'tokens')}, {docs_ddl}"
        ).withColumn("id", F.monotonically_increasing_id()),
        sum_tokens(F.col("docs")).alias("tokens"),
        sum_tokens(F.filter("docs", lambda doc: ~doc.held_out)).alias("train_tokens"),
    )


def chunk_documents(chunk: pa.Table) -> pa.Table:
    """Return ``doc_id``, ``held_out`` and ``n_tokens`` for each document in a chunk."""
    return pa.Table.from_struct_array(chunk["docs"].combine_chunks().flatten())


def extract_bigrams(
    tokens: np.ndarray, word_shards: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct bigrams in send order, their shards, and each token's bigram index.

    The context of a text's first word is the empty word. A bigram's shard depends on both words,
    so the bigrams of a very common word are spread across all shards.
    """
    vocab_size = len(word_shards)
    keys, token_bigram_ids = np.unique(
        np.roll(tokens, 1) * np.int64(vocab_size) + tokens, return_inverse=True
    )
    bigrams = np.stack(np.divmod(keys, vocab_size)).astype(np.int32)
    recipients = word_shards[bigrams].sum(axis=0) % shards
    order = np.argsort(recipients.astype(np.min_scalar_type(shards)), kind="stable")
    inverse_order = np.empty(len(order), np.int32)
    inverse_order[order] = np.arange(len(order))
    return bigrams[:, order], recipients[order], inverse_order[token_bigram_ids]


def count_words(chunks: DataFrame, shards: int) -> ScratchTable:
    """Return each shard's sorted ``words`` and training ``counts``, with the total ``known``."""

    def emit_word_counts(chunk: pa.Table) -> pa.Table:
        words = values(chunk, "words")
        partial_counts = values(chunk, "tallies")
        recipients = assign_shards(words, shards)
        return build_messages(
            chunk["id"][0].as_py(), recipients, words=words, tallies=partial_counts
        )

    def reduce_word_counts(received: pa.Table) -> pa.Table:
        words, slots = np.unique(values(received, "words"), return_inverse=True)
        counts = np.bincount(slots, values(received, "tallies"))
        return single_row_table(
            id=received["id"][0].as_py(),
            known=np.count_nonzero(counts),
            words=words,
            counts=counts,
            slots=slots,
            **get_reply_routing(received),
        )

    messages = map_rows(
        chunks.drop("docs", "tokens"),
        emit_word_counts,
        "id",
        "sender",
        "words",
        "tallies",
    )
    schema = build_schema("id", "known", "words", "counts", "slots", "senders", "sizes")
    word_counts = group_by_shard(messages, shards).applyInArrow(
        reduce_word_counts, schema
    )
    return store_arrays(word_counts, F.sum("known").alias("known"))


def count_bigrams(
    chunks: DataFrame, shards: int, passes: int = 2
) -> list[ScratchTable]:
    """Return each shard's ``contexts``, ``words`` and ``counts`` for repeated training bigrams.

    Other bigrams use sentinel slots instead of entries: -2 if unseen in training, -1 if seen once.
    This is the largest shuffle, so the shards are split across ``passes``, each producing a table.
    """
    schema = build_schema(
        "id", "contexts", "words", "counts", "slots", "senders", "sizes"
    )
    tables = []
    for shard_ids in np.array_split(np.arange(shards), min(passes, shards)):
        emit_counts = partial(
            _emit_bigram_counts, shards=shards, first=shard_ids[0], last=shard_ids[-1]
        )
        messages = map_rows(
            chunks, emit_counts, "id", "sender", "contexts", "words", "tallies"
        )
        tables.append(
            store_arrays(
                group_by_shard(messages, shards).applyInArrow(
                    _reduce_bigram_counts, schema
                )
            )
        )
    return tables


def _pack_binary(column_name: str, array: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split an array into consecutive slices of ``sizes`` rows and compress each to binary."""
    array = np.ascontiguousarray(array, _ELEMENT_DTYPES[column_name])
    compress = zstandard.ZstdCompressor().compress
    buffers = (array[start:end].tobytes() for start, end in pairwise(offsets(sizes)))
    return pa.array(map(compress, buffers), pa.binary())


def _build_chunk(docs: pa.RecordBatch) -> pa.Table:
    tokenized = split_words(pc.ascii_lower(docs["text"]))
    hashes = np.append(hash_strings(tokenized.vocabulary), hash_strings(pa.array([""])))
    words, word_ids = np.unique(hashes, return_inverse=True)
    tokens = word_ids[
        np.insert(tokenized.ids, np.cumsum(tokenized.counts), len(hashes) - 1)
    ]
    train_mask = np.repeat(
        ~docs["held_out"].to_numpy(zero_copy_only=False), tokenized.counts + 1
    )
    doc_metadata = docs.drop_columns("text").append_column(
        "n_tokens", pa.array(tokenized.counts + 1)
    )
    row = single_row_table(
        words=words, tallies=np.bincount(tokens, train_mask), tokens=tokens
    )
    return row.append_column(
        "docs", pa.ListArray.from_arrays([0, len(docs)], doc_metadata.to_struct_array())
    )


def _emit_bigram_counts(
    chunk: pa.Table, shards: int, first: int, last: int
) -> pa.Table:
    words = values(chunk, "words")
    docs = chunk_documents(chunk)
    tokens = values(chunk, "tokens")
    bigrams, recipients, token_bigram_ids = extract_bigrams(
        tokens, assign_shards(words, shards), shards
    )
    train_mask = np.repeat(~docs["held_out"].to_numpy(), docs["n_tokens"].to_numpy())
    pass_slice = slice(*np.searchsorted(recipients, [first, last + 1]))
    return build_messages(
        chunk["id"][0].as_py(),
        recipients[pass_slice],
        contexts=words[bigrams[0, pass_slice]],
        words=words[bigrams[1, pass_slice]],
        tallies=np.bincount(token_bigram_ids, train_mask)[pass_slice],
    )


def _reduce_bigram_counts(received: pa.Table) -> pa.Table:
    contexts = values(received, "contexts")
    words = values(received, "words")
    keys, slots = np.unique(hash_pairs(contexts, words), return_inverse=True)
    counts = np.bincount(slots, values(received, "tallies")).astype(np.int64)
    source_indices = np.empty(len(keys), np.int64)
    source_indices[slots] = np.arange(len(slots))
    is_repeated = counts > 1
    return single_row_table(
        id=received["id"][0].as_py(),
        contexts=contexts[source_indices[is_repeated]],
        words=words[source_indices[is_repeated]],
        counts=counts[is_repeated],
        slots=np.where(is_repeated, np.cumsum(is_repeated) - 1, counts - 2)[slots],
        **get_reply_routing(received),
    )
