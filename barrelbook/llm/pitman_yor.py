"""Perplexity scoring with a hierarchical Pitman-Yor bigram model trained on the whole corpus.

The model uses the Chinese restaurant process representation. Each context word has a restaurant
whose customers are the tokens that follow it, and whose dishes are their word types. Each table
contributes one customer to a shared root restaurant, whose base distribution is uniform over the
known words plus one unknown word.

A Gibbs sweep samples the table count of every dish in the word restaurants, and then in the root.
Within a level, all dishes are sampled in parallel, conditioned on the other dishes' table counts
from the previous sweep. This is the usual approximation in distributed samplers, and it means a
restaurant never has to fit in one task. Random numbers are derived by hashing the dish, so results
do not depend on partitioning.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import mix64, offsets
from barrelbook.llm.chunks import (
    build_replies,
    group_by_shard,
    chunk_documents,
    extract_bigrams,
    count_bigrams,
    count_words,
    array_lengths,
    map_rows,
    single_row_table,
    hash_pairs,
    build_messages,
    get_reply_routing,
    build_schema,
    assign_shards,
    store_arrays,
    tokenize,
    values,
)
from barrelbook.llm.seating import Prior, sample_table_counts
from barrelbook.storage.scratch import ScratchTable, materialize

CHUNK_BYTES = 8 * 1024 * 1024
_SHARD_TOKENS = 2_000_000
_BASE_SMOOTHING = 0.1
_ROUTING_COLUMNS = ("slots", "senders", "sizes")
_SEATING_COLUMNS = ("id", "contexts", "words", "counts", "tables", "table_sums")


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings, including the priors for the word and root levels.

    The sampler discards the first ``burn_in`` sweeps and retains the next ``samples`` sweeps.
    """

    word_prior: Prior = Prior(discount=0.8, strength=1.0)
    root_prior: Prior = Prior(discount=0.75, strength=1000.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        priors = self.word_prior, self.root_prior
        if self.samples < 1 or not all(
            0 < discount < 1 and strength > 0 for discount, strength in priors
        ):
            raise ValueError(
                "take a sample or more, discounts in (0, 1) and positive strengths"
            )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    sampler: SamplerConfig = SamplerConfig(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the documents for which ``held_out`` is not true, and score all documents.

    A document's tokens are its ASCII-lowercased words followed by an end-of-document token, so an
    empty text has one token. Each output row has ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram baseline
    with add-0.1 smoothing), ``score`` (log10 probability under the model, with each token's
    probability averaged over the samples) and ``perplexity``. If there are no training documents,
    every token is the unknown word and both scores are zero.
    """
    chunks = tokenize(docs, held_out, chunk_bytes)
    n_shards = max(
        math.ceil((chunks.totals["tokens"] or 0) / _SHARD_TOKENS),
        min(chunks.count, docs.sparkSession.sparkContext.defaultParallelism),
        1,
    )
    words = count_words(chunks.rows, n_shards)
    bigram_tables = count_bigrams(chunks.rows, n_shards)
    bigrams = reduce(DataFrame.union, (table.rows for table in bigram_tables))
    model = _PitmanYorModel(
        sampler,
        n_shards,
        chunks.totals["train_tokens"] or 0,
        words.totals["known"] or 0,
    )
    seating, root_samples = _run_gibbs_sampler(model, words.rows, bigrams)
    bigram_replies = materialize(_build_bigram_replies(model, bigrams, seating.rows))
    for table in (*bigram_tables, seating):
        table.release()
    word_replies = materialize(_build_word_replies(model, words.rows, root_samples))
    for table in (words, *root_samples):
        table.release()
    replies = word_replies.unionByName(bigram_replies, allowMissingColumns=True)

    output_schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
        "n_known long, train_tokens long, base_score double, score double"
    )
    scores = (
        chunks.rows.select("id", "docs", "tokens")
        .groupBy("id")
        .cogroup(replies.groupBy("id"))
        .applyInArrow(
            lambda chunk, chunk_replies: model.score(chunk, chunk_replies),
            output_schema,
        )
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


@dataclass(frozen=True)
class _PitmanYorModel:
    """Model parameters shared by all tasks, and the operations run on each shard or chunk.

    Restaurant totals are stored as the number of customers who *joined* an existing table rather
    than opening a new one. ``joined_after`` sums them by context word, and ``joined_for`` sums them
    by dish across all restaurants. Only repeated bigrams contribute to these totals, so sweeps skip
    the many bigrams that occur once.
    """

    sampler: SamplerConfig
    shards: int
    train_tokens: int
    known_words: int

    def first_seating(self, bigrams: pa.Table) -> pa.Table:
        counts = values(bigrams, "counts")
        return _build_seating_row(
            bigrams, np.ceil(np.sqrt(counts)), np.zeros_like(counts)
        )

    def report_joined(self, seating: pa.Table) -> pa.Table:
        """Build messages to the word shards with this bigram shard's joined-customer counts."""
        words, context_indices, dish_indices = _index_shard_words(seating)
        joined_counts = values(seating, "counts") - values(seating, "tables")
        return build_messages(
            seating["id"][0].as_py(),
            assign_shards(words, self.shards),
            words=words,
            joined_after=np.bincount(context_indices, joined_counts, len(words)),
            joined_for=np.bincount(dish_indices, joined_counts, len(words)),
        )

    def seat_root(
        self, root: pa.Table, messages: pa.Table, total_tables: int, sweep: int
    ) -> pa.Table:
        """Aggregate a word shard's messages and sample its table counts in the root restaurant."""
        words = values(root, "words")
        counts = values(root, "counts")
        slots = np.searchsorted(words, values(messages, "words"))
        joined_counts = {
            name: np.bincount(slots, values(messages, name), len(words)).astype(
                np.int64
            )
            for name in ("joined_after", "joined_for")
        }
        customers = counts - joined_counts["joined_for"]
        tables = np.minimum(customers, 1)
        previous_tables = values(root, "root_tables") if sweep else tables
        needs_sampling = customers > 1
        tables[needs_sampling] = sample_table_counts(
            customers[needs_sampling],
            total_tables - previous_tables[needs_sampling],
            np.full(needs_sampling.sum(), 1 / (self.known_words + 1)),
            self.sampler.root_prior,
            self._uniform(words[needs_sampling], sweep),
        )
        return single_row_table(
            id=root["id"][0].as_py(),
            n_customers=customers.sum(),
            n_tables=tables.sum(),
            words=words,
            counts=counts,
            root_tables=tables,
            **joined_counts,
            slots=slots,
            **get_reply_routing(messages),
        )

    def answer_reports(self, root: pa.Table, totals: dict[str, int]) -> pa.Table:
        """Build replies to the bigram shards with each word's table total and root probability."""
        tables = values(root, "counts") - values(root, "joined_after")
        return build_replies(
            root, tables=tables, root_shares=self._root_shares(root, totals)
        )

    def seat_pairs(self, seating: pa.Table, replies: pa.Table, sweep: int) -> pa.Table:
        """Sample a bigram shard's table counts in the word restaurants."""
        replies = replies.sort_by("sender")
        words, context_indices, dish_indices = _index_shard_words(seating)
        tables = sample_table_counts(
            values(seating, "counts"),
            values(replies, "tables")[context_indices] - values(seating, "tables"),
            values(replies, "root_shares")[dish_indices],
            self.sampler.word_prior,
            self._uniform(
                hash_pairs(words[context_indices], words[dish_indices]), sweep
            ),
        )
        is_past_burn_in = sweep > self.sampler.burn_in
        return _build_seating_row(
            seating, tables, values(seating, "table_sums") + is_past_burn_in * tables
        )

    def answer_pairs(self, bigrams: pa.Table, seating: pa.Table) -> pa.Table:
        """Build replies to the chunks with each bigram's discounted count, averaged over samples."""
        discount = self.sampler.word_prior.discount
        mean_tables = values(seating, "table_sums") / self.sampler.samples
        discounted_counts = values(seating, "counts") - discount * mean_tables
        return build_replies(
            bigrams, own_weights=np.append(discounted_counts, [0, 1 - discount])
        )

    def answer_words(
        self, words: pa.Table, root_samples: pa.Table, totals: list[dict]
    ) -> pa.Table:
        """Build replies to the chunks with word counts, backoff weights and root probabilities.

        Each word has one backoff weight and one root probability per sample.
        """
        root_samples, counts = root_samples.sort_by("sample"), values(words, "counts")
        samples = [root_samples.slice(i, 1) for i in range(len(root_samples))]
        backoffs = [
            self.sampler.word_prior.new_table_share(
                counts, counts - values(root, "joined_after")
            )
            for root in samples
        ]
        root_probs = [
            self._root_shares(root, sample_totals)
            for root, sample_totals in zip(samples, totals)
        ]
        return build_replies(
            words,
            counts=counts,
            backoffs=np.stack(backoffs, 1),
            root_shares=np.stack(root_probs, 1),
        )

    def score(self, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("sender")
        word_replies = replies.filter(replies["counts"].is_valid())
        bigram_replies = replies.filter(replies["own_weights"].is_valid())
        tokens = values(chunk, "tokens")
        counts = values(word_replies, "counts")
        contexts = np.roll(tokens, 1)
        word_shards = np.repeat(
            word_replies["sender"].to_numpy(), array_lengths(word_replies, "counts")
        )
        bigram_indices = extract_bigrams(tokens, word_shards, self.shards)[2]

        denominators = self.sampler.word_prior.strength + counts[contexts]
        token_probs = (
            values(bigram_replies, "own_weights")[bigram_indices] / denominators
        )
        backoffs = values(word_replies, "backoffs").reshape(len(counts), -1)
        root_probs = values(word_replies, "root_shares").reshape(len(counts), -1)
        token_probs += (backoffs[contexts] * root_probs[tokens]).mean(
            axis=1, dtype=np.float64
        )
        smoothed_total = self.train_tokens + _BASE_SMOOTHING * (self.known_words + 1)
        base_log_probs = np.log10((counts + _BASE_SMOOTHING) / smoothed_total)

        docs = chunk_documents(chunk)
        doc_starts = offsets(docs["n_tokens"].to_numpy())[:-1]
        metrics = {
            "n_known": np.add.reduceat(counts[tokens] > 0, doc_starts),
            "train_tokens": np.full(len(docs), self.train_tokens),
            "base_score": np.add.reduceat(base_log_probs[tokens], doc_starts),
            "score": np.add.reduceat(np.log10(token_probs), doc_starts),
        }
        return pa.table(dict(zip(docs.column_names, docs.columns)) | metrics)

    def _root_shares(self, root: pa.Table, totals: dict[str, int]) -> np.ndarray:
        """Return each word's predictive probability in the root restaurant."""
        prior = self.sampler.root_prior
        customers = values(root, "counts") - values(root, "joined_for")
        discounted_counts = customers - prior.discount * values(root, "root_tables")
        new_table_prob = prior.new_table_share(totals["customers"], totals["tables"])
        return discounted_counts / (
            prior.strength + totals["customers"]
        ) + new_table_prob / (self.known_words + 1)

    def _uniform(self, keys: np.ndarray, sweep: int) -> np.ndarray:
        salt = mix64(mix64(np.array([self.sampler.seed])) + np.uint64(sweep + 1))
        return ((mix64(keys ^ salt) >> 11) + 0.5) / 2**53


def _run_gibbs_sampler(
    model: _PitmanYorModel, words: DataFrame, bigrams: DataFrame
) -> tuple[ScratchTable, list[ScratchTable]]:
    """Return the final bigram seating and the root restaurant state of each sweep after burn-in."""
    seating = store_arrays(
        map_rows(
            bigrams.drop(*_ROUTING_COLUMNS), model.first_seating, *_SEATING_COLUMNS
        )
    )
    root = _sweep_root(model, words, seating.rows, model.known_words, sweep=0)
    root_samples = []
    for sweep in range(1, model.sampler.burn_in + model.sampler.samples + 1):
        previous = seating
        seating = _sweep_bigrams(model, seating.rows, root, sweep)
        previous.release()
        previous = root
        root = _sweep_root(model, root.rows, seating.rows, root.totals["tables"], sweep)
        if not root_samples:
            previous.release()
        if sweep > model.sampler.burn_in:
            root_samples.append(root)
    return seating, root_samples


def _sweep_bigrams(
    model: _PitmanYorModel, seating: DataFrame, root: ScratchTable, sweep: int
) -> ScratchTable:
    reply_fn = partial(model.answer_reports, totals=root.totals)
    replies = map_rows(
        root.rows.drop("words"), reply_fn, "id", "sender", "tables", "root_shares"
    )
    cogrouped = group_by_shard(seating, model.shards).cogroup(
        group_by_shard(replies, model.shards)
    )
    return store_arrays(
        cogrouped.applyInArrow(
            lambda shard, shard_replies: model.seat_pairs(shard, shard_replies, sweep),
            build_schema(*_SEATING_COLUMNS),
        )
    )


def _sweep_root(
    model: _PitmanYorModel,
    root: DataFrame,
    seating: DataFrame,
    total_tables: int,
    sweep: int,
) -> ScratchTable:
    joined_columns = ("joined_after", "joined_for")
    messages = map_rows(
        seating, model.report_joined, "id", "sender", "words", *joined_columns
    )
    root_state = root.drop(*joined_columns, *_ROUTING_COLUMNS)
    columns = ("id", "n_customers", "n_tables", "words", "counts", "root_tables")
    updated_root = (
        group_by_shard(root_state, model.shards)
        .cogroup(group_by_shard(messages, model.shards))
        .applyInArrow(
            lambda shard, shard_messages: model.seat_root(
                shard, shard_messages, total_tables, sweep
            ),
            build_schema(*columns, *joined_columns, *_ROUTING_COLUMNS),
        )
    )
    return store_arrays(
        updated_root,
        F.sum("n_customers").alias("customers"),
        F.sum("n_tables").alias("tables"),
    )


def _build_word_replies(
    model: _PitmanYorModel, words: DataFrame, root_samples: list[ScratchTable]
) -> DataFrame:
    totals = [root.totals for root in root_samples]
    samples = reduce(
        DataFrame.union,
        (
            root.rows.drop("words", *_ROUTING_COLUMNS).withColumn("sample", F.lit(i))
            for i, root in enumerate(root_samples)
        ),
    )
    return (
        group_by_shard(words.drop("words"), model.shards)
        .cogroup(group_by_shard(samples, model.shards))
        .applyInArrow(
            lambda shard, shard_samples: model.answer_words(
                shard, shard_samples, totals
            ),
            build_schema("id", "sender", "counts", "backoffs", "root_shares"),
        )
    )


def _build_bigram_replies(
    model: _PitmanYorModel, bigrams: DataFrame, seating: DataFrame
) -> DataFrame:
    return (
        group_by_shard(bigrams.select("id", *_ROUTING_COLUMNS), model.shards)
        .cogroup(
            group_by_shard(seating.select("id", "counts", "table_sums"), model.shards)
        )
        .applyInArrow(
            lambda shard, shard_seating: model.answer_pairs(shard, shard_seating),
            build_schema("id", "sender", "own_weights"),
        )
    )


def _index_shard_words(seating: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bigram shard's sorted vocabulary, and each bigram's context and dish index in it."""
    all_words = np.concatenate([values(seating, "contexts"), values(seating, "words")])
    words, indices = np.unique(all_words, return_inverse=True)
    return words, *np.split(indices, 2)


def _build_seating_row(
    bigrams: pa.Table, tables: np.ndarray, table_sums: np.ndarray
) -> pa.Table:
    passthrough_columns = {
        name: values(bigrams, name) for name in ("contexts", "words", "counts")
    }
    return single_row_table(
        id=bigrams["id"][0].as_py(),
        **passthrough_columns,
        tables=tables,
        table_sums=table_sums,
    )
