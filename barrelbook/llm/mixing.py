"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents that is reshuffled for every epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's
target. Sorting by finish time interleaves the sources so that every range of the output has the
target proportions, and the output is truncated at the budget. Documents are never split, so each
source meets its target to within about one document.

A null source is treated like any other source, duplicate rows count as separate documents, and
documents with no words are excluded. The output is deterministic for the same rows and seed,
regardless of how the input is stored.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.corpus import row_key, word_count
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import nulls_last
from barrelbook.operators.ordering import with_running_total
from barrelbook.storage.scratch import ScratchTable, materialize, write_scratch_table

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    ``budget`` is the output size as a fraction of the corpus, and ``max_epochs`` limits how many
    times a document can be repeated.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Sources with zero weight are excluded from the mix."""
    weight = F.lit(float(default_weight))
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code-point order, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed_sources = sources.withColumns(
            {"_name": nulls_last("source"), "_one": F.lit(1)}
        )
        cycle_index = ((F.col("_number") - 1) % len(cycle)).cast("int")
        return with_running_total(
            keyed_sources, [], ["_name"], "_one", "_number"
        ).select(
            *sources.columns,
            F.lit([float(value) for value in cycle])[cycle_index].alias("weight")
        )

    return add_weights


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``size``, its source's size and ``target``, and the words ``taken``.

    ``offsets`` lists the word offset at which each copy of the document starts in the mix.
    """
    doc_sizes = materialize(_select_document_sizes(docs).drop("row"))
    targets = compute_source_targets(doc_sizes, config)
    copy_offsets = (
        _schedule_copies(doc_sizes, targets, config)
        .groupBy("row_no")
        .agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
    )
    offsets = F.coalesce("offsets", F.array())
    return (
        join_lookup(doc_sizes, targets, ["queue"])
        .join(copy_offsets, "row_no", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(offsets)).alias("taken"),
            F.col("queue.value").alias("source"),
            offsets.alias("offsets"),
        )
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled documents in mix order, with one row per scheduled copy."""
    sized_docs = write_scratch_table(
        _select_document_sizes(docs), compression="zstd"
    ).rows
    doc_sizes = sized_docs.drop("row")
    schedule = _schedule_copies(
        doc_sizes, compute_source_targets(doc_sizes, config), config
    )
    mixed = join_lookup(
        sized_docs.select("row_no", "row"), schedule, ["row_no"], "inner", unique=True
    )
    return mixed.orderBy("offset").select("row.*")


def compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> ScratchTable:
    """Allocate the word budget by weight, redistributing any shortfall to the other sources."""
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = write_scratch_table(
        config.weights(
            materialize(source_sizes.withColumn("source", F.col("queue.value")))
        ),
        F.sum("source_size").alias("words"),
        F.min("weight").alias("lightest"),
    )
    if (sources.totals["lightest"] or 0) < 0:
        raise ValueError("a source's weight must not be negative")
    budget = config.budget * (sources.totals["words"] or 0)
    capacity = F.col("source_size") * config.max_epochs
    weight = F.col("weight")

    # Water-filling: raise the words per unit of weight until no further source is exhausted.
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity < weight * words_per_weight
        allocated, remaining_weight = sources.rows.agg(
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if (
            not remaining_weight
            or (budget - allocated) / remaining_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - allocated) / remaining_weight
    target = F.least(capacity.cast("double"), weight * words_per_weight).alias("target")
    targets = sources.rows.select("queue", "source_size", target)
    return write_scratch_table(targets, F.sum("target").alias("words"))


def _select_document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        row_key(),
        "doc_id",
        nulls_last("source").alias("queue"),
        word_count().alias("size"),
        F.struct("*").alias("row"),
    )


def _schedule_copies(
    doc_sizes: DataFrame, targets: ScratchTable, config: MixConfig
) -> DataFrame:
    """Return the ``row_no`` and ``offset`` of each document copy included in the mix."""
    epochs = F.least(
        F.ceil(F.col("target") / F.col("source_size")), F.lit(config.max_epochs)
    )
    candidates = (
        join_lookup(doc_sizes.filter(F.col("size") > 0), targets, ["queue"], "inner")
        .filter(F.col("target") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), epochs)))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "epoch", "queue", "row_key"))
        .select("queue", "epoch", "lot", "row_no", "size", "target")
    )
    queued = with_running_total(
        candidates, ["queue"], ["epoch", "lot", "row_no"], "size", "sent"
    )
    finish_time = (F.col("sent") / F.col("target")).alias("finish")
    finish_times = materialize(queued.select(finish_time, "lot", "row_no", "size"))
    return (
        with_running_total(finish_times, [], ["finish", "lot", "row_no"], "size", "end")
        .filter(F.col("end") <= round(targets.totals["words"] or 0))
        .select("row_no", (F.col("end") - F.col("size")).alias("offset"))
    )
