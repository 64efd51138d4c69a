"""Write a corpus as binary token shards that a trainer can read sequentially.

Each document's token ids, followed by an end-of-text id, are concatenated into one stream that is
split into fixed-length sequences. A keyed permutation assigns each sequence a *slot* in the
training order, without a sort or a lookup table. Consecutive slots form a shard. Output layout:

- ``shards/shard=N/`` holds one file of records. A record is a sequence plus an extra end-of-text
  id, so a slot starts at byte ``slot % sequences_per_shard * stride`` and a run resumes by seeking.
- ``index/`` maps each slot to the documents it contains.
- ``manifest/`` describes the format. It is written last and marks the output as complete.

All output goes through Spark's built-in writers, so any file system is supported and failed tasks
leave no partial files.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.llm.batches import SMALL_BATCH_CONF, mix64
from barrelbook.llm.token_ids import ByteTokenizer
from barrelbook.operators.joins import join_lookup
from barrelbook.storage.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    scratch_scope,
    settings_changed,
    write_scratch_table,
)

_FEISTEL_ROUNDS = 8
_READ_BYTES = 2**21
# Stream offsets are computed per section (hash bucket). The number of sections is capped because
# their offsets are broadcast.
_SECTION_DOCUMENTS = 128
_MAX_SECTIONS = 2**18


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read the shards. ``dtype`` is a NumPy type string."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    seed: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.token_bytes


def feistel_permutation(indices: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``[0, size)`` keyed by ``seed``.

    A Feistel network permutes integers of an even bit width. Out-of-range results are permuted
    again until they are in range (cycle walking; Black and Rogaway, "Ciphers with arbitrary finite
    domains", 2002), which takes fewer than four iterations on average.
    """
    half_bits = max(math.ceil((size - 1).bit_length() / 2), 1)
    mask = np.uint64(2**half_bits - 1)
    round_keys = mix64(
        mix64(np.array([seed])) + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_shards(
    docs: DataFrame,
    path: str,
    tokenizer: ByteTokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
    passes: int = 2,
) -> Manifest:
    """Tokenize ``docs`` and write the shards to ``path``, which must not contain earlier output.

    A null or empty text produces a single end-of-text id, and duplicate rows are preserved. The
    stream's last sequence is padded with end-of-text ids. The output bytes depend on the rows and
    the ``seed`` but not on row order. Shards are written in ``passes`` ranges to limit how much
    token data is shuffled at a time.
    """
    spark = docs.sparkSession
    with scratch_scope(), settings_changed(
        spark, SHUFFLE_CLEANUP_SETTINGS | SMALL_BATCH_CONF
    ):
        stream, n_tokens = _build_token_stream(docs, tokenizer, seed)
        manifest = Manifest(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            tokenizer.dtype.str,
            tokenizer.end_of_text,
            seed,
        )
        chunks = _split_at_sequence_boundaries(stream, manifest)
        _build_sequence_index(chunks, manifest).write.parquet(f"{path}/index")
        shards_per_pass = max(math.ceil(manifest.n_shards / passes), 1)
        for first_shard in range(0, manifest.n_shards, shards_per_pass):
            _write_shard_range(
                chunks, first_shard, shards_per_pass, manifest, f"{path}/shards"
            )
    fields = (F.lit(value).alias(name) for name, value in asdict(manifest).items())
    spark.range(1, numPartitions=1).select(*fields).write.json(f"{path}/manifest")
    return manifest


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the manifest of a completed write."""
    return Manifest(**spark.read.json(f"{path}/manifest").first().asDict())


def read_sequences(spark: SparkSession, path: str, first_slot: int = 0) -> DataFrame:
    """Read the index from ``first_slot`` onward, joined with each slot's ``token_ids``.

    ``n_tokens`` excludes padding. ``doc_ids`` and ``doc_starts`` list the documents in the sequence
    and their start positions. Earlier shards are pruned and never opened.
    """
    manifest = read_manifest(spark, path)
    index = spark.read.parquet(f"{path}/index").filter(F.col("slot") >= first_slot)
    if not manifest.n_shards:
        return index.withColumn("token_ids", F.lit(b""))

    def parse_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                ids = np.frombuffer(content.as_buffer(), manifest.dtype)
                rows = ids.reshape(-1, manifest.sequence_length + 1)[:, :-1]
                slots = shard * manifest.sequences_per_shard + np.arange(len(rows))
                for row_idx in np.array_split(
                    np.arange(len(rows)), -(-ids.nbytes // _READ_BYTES)
                ):
                    token_ids = pa.array(
                        [row.tobytes() for row in rows[row_idx]], pa.binary()
                    )
                    yield pa.record_batch(
                        {"slot": slots[row_idx], "token_ids": token_ids}
                    )

    sequences = (
        spark.read.format("binaryFile")
        .load(f"{path}/shards")
        .filter(F.col("shard") >= first_slot // manifest.sequences_per_shard)
        .select("shard", "content")
        .mapInArrow(parse_shards, "slot long, token_ids binary")
    )
    joined_df = join_lookup(sequences, index, ["slot"], "inner", unique=True)
    return joined_df.select(*index.columns, "token_ids")


def _build_token_stream(
    docs: DataFrame, tokenizer: ByteTokenizer, seed: int
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens`` with ``start``/``end`` offsets, and the stream length."""
    n_sections = min(docs.count() // _SECTION_DOCUMENTS + 1, _MAX_SECTIONS)
    # Include the copy number in the sort hash so duplicate rows are spread out, not consecutive.
    copy_number = F.row_number().over(
        Window.partitionBy("section", "key").orderBy("key")
    )
    hash_order_window = Window.partitionBy("section").orderBy(
        F.xxhash64("key", "copy"), "key", "copy"
    )
    bucketed_table = write_scratch_table(
        _group_identical_documents(docs, tokenizer, seed)
        .withColumn("section", F.pmod("key", F.lit(n_sections)))
        .repartition("section")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumn(
            "size", (F.octet_length("tokens") / tokenizer.dtype.itemsize).cast("long")
        )
        .withColumn("copy", copy_number)
        .withColumn("end", F.sum("size").over(hash_order_window)),
        F.sum("size").alias("tokens"),
        compression="zstd",
    )
    preceding_window = Window.orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    section_offsets = materialize(
        bucketed_table.rows.groupBy("section")
        .agg(F.sum("size").alias("size"))
        .select(
            "section",
            F.coalesce(F.sum("size").over(preceding_window), F.lit(0)).alias("offset"),
        )
    )
    end = F.col("offset") + F.col("end")
    stream = bucketed_table.rows.join(F.broadcast(section_offsets), "section").select(
        "doc_id", "tokens", (end - F.col("size")).alias("start"), end.alias("end")
    )
    return stream, bucketed_table.totals["tokens"] or 0


def _group_identical_documents(
    docs: DataFrame, tokenizer: ByteTokenizer, seed: int
) -> DataFrame:
    """Return tokenized documents with a ``copies`` count and a partitioning ``key``.

    Identical rows share a key and therefore a section. To avoid skew, rows with a very frequent id
    are pre-aggregated, tokenized once, and split into groups with salted keys.
    """

    def tokenize(df: DataFrame) -> DataFrame:
        key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
        return df.select("doc_id", key, tokenizer.token_ids().alias("tokens"), "copies")

    hashed_df = docs.select(
        "doc_id", "text", F.xxhash64("doc_id").alias("id"), F.lit(1).alias("copies")
    )
    hot_ids = write_scratch_table(
        hashed_df.groupBy("id").count().filter(F.col("count") > _SECTION_DOCUMENTS)
    )
    if not hot_ids.count:
        return tokenize(hashed_df)
    hot_counts_df = (
        join_lookup(hashed_df, hot_ids, ["id"], "left_semi")
        .groupBy("doc_id", "text")
        .agg(F.count("*").alias("copies"))
    )
    group_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_SECTION_DOCUMENTS))
    # Leave the first group unsalted so a row's placement is independent of other rows with its id.
    salted_key = F.when(F.col("first") == 0, F.col("key")).otherwise(
        F.xxhash64("key", "first")
    )
    copies = F.least(F.col("copies") - F.col("first"), F.lit(_SECTION_DOCUMENTS))
    return (
        tokenize(hot_counts_df)
        .withColumn("first", F.explode(group_starts))
        .select("doc_id", salted_key.alias("key"), "tokens", copies.alias("copies"))
        .unionByName(tokenize(join_lookup(hashed_df, hot_ids, ["id"], "left_anti")))
    )


def _split_at_sequence_boundaries(stream: DataFrame, manifest: Manifest) -> DataFrame:
    """Split documents into chunks at sequence boundaries and assign each chunk its ``slot``."""

    @F.arrow_udf("long")
    def assign_slot(sequence_ids: pa.Array) -> pa.Array:
        indices = sequence_ids.to_numpy()
        return pa.array(
            feistel_permutation(indices, manifest.n_sequences, manifest.seed)
        )

    seq_len = manifest.sequence_length
    token_bytes = manifest.token_bytes
    spanned_sequences = F.sequence(
        F.expr(f"start div {seq_len}"), F.expr(f"(end - 1) div {seq_len}")
    )
    seq_start = F.col("sequence_id") * seq_len
    chunk_start = F.greatest("start", seq_start)
    chunk_size = F.least("end", seq_start + seq_len) - chunk_start
    byte_offset = ((chunk_start - F.col("start")) * token_bytes).cast("int")
    return (
        stream.withColumn("sequence_id", F.explode(spanned_sequences))
        .select(
            "sequence_id",
            "doc_id",
            (chunk_start - seq_start).cast("int").alias("position"),
            chunk_size.alias("size"),
            F.substring(
                "tokens", byte_offset + 1, (chunk_size * token_bytes).cast("int")
            ).alias("tokens"),
        )
        .withColumn("slot", assign_slot.asNondeterministic()("sequence_id"))
        .withColumn("shard", F.expr(f"slot div {manifest.sequences_per_shard}"))
    )


def _build_sequence_index(chunks: DataFrame, manifest: Manifest) -> DataFrame:
    doc_positions = F.sort_array(F.collect_list(F.struct("position", "doc_id")))
    return chunks.groupBy("slot", "shard", "sequence_id").agg(
        (F.col("slot") % manifest.sequences_per_shard * manifest.stride).alias(
            "byte_offset"
        ),
        F.sum("size").alias("n_tokens"),
        doc_positions["doc_id"].alias("doc_ids"),
        doc_positions["position"].alias("doc_starts"),
    )


def _write_shard_range(
    chunks: DataFrame, first: int, n_shards: int, manifest: Manifest, path: str
) -> None:
    """Write ``n_shards`` shards, one per task. Slots are dense, so no range sampling is needed."""
    end_of_text = np.array(manifest.end_of_text, manifest.dtype).tobytes()
    sorted_chunks = F.sort_array(F.collect_list(F.struct("position", "tokens")))[
        "tokens"
    ]
    sequence_bytes = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    record = F.rpad(
        sequence_bytes,
        manifest.sequence_length * manifest.token_bytes,
        F.lit(end_of_text),
    )
    records = (
        chunks.filter(F.col("shard").between(first, first + n_shards - 1))
        .withColumn("task", (F.col("shard") - first).cast("int"))
        .repartitionById(n_shards, "task")
        .groupBy("task", "shard", "slot")
        .agg(record.cast("string").alias("record"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", "record")
    )
    # The text writer outputs each value's bytes unchanged, followed by the line separator's bytes.
    writer = (
        records.write.mode("append")
        .partitionBy("shard")
        .option("encoding", "ISO-8859-1")
    )
    writer.text(path, lineSep=end_of_text.decode("latin-1"))
