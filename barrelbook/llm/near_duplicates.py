"""Near-duplicate detection using MinHash LSH, an odd sketch prefilter and exact verification.

Documents with the same shingle set share one graph node. An LSH bucket is *unresolved* until its
nodes are known to belong to one group. The pairs in a bucket are never materialized:

1. Each node is compared with one partner: the closest of its buckets' pivots by sketch distance.
   This resolves most buckets at linear cost, and repeats while it keeps shrinking large buckets.
2. Unresolved buckets are split into tiles of bounded size, so that any two nodes from different
   groups share a tile. Each tile fetches only the texts that pass the sketch prefilter, and
   returns only edges that merge two groups.

Every candidate pair is therefore either compared or already connected. Shingles, shingle sets and
rows are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import SMALL_BATCH_CONF, offsets, iter_slices, sanitize_text
from barrelbook.llm.corpus import to_keyed_rows, row_key
from barrelbook.llm.odd_sketch import (
    SimilarityConfig,
    sketch_distance,
    pairwise_sketch_distances,
)
from barrelbook.operators.graphs import connected_components
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import nulls_last
from barrelbook.storage.scratch import (
    ScratchTable,
    materialize,
    scratch_scope,
    settings_changed,
    write_scratch_table,
)

BLOCK_SIZE = 512


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, with nulls
    ordered last, and ``kept`` is true when it equals the document's own ID. A text with no words
    never matches another. Each task holds at most about twice ``block_size`` texts.
    """
    rows, groups = _group_near_duplicates(docs, similarity, block_size)
    component_id = F.coalesce("first.doc_id.value", "doc_id")
    return join_lookup(rows, groups, ["group"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per group, with the smallest ``doc_id``, even if it has exact copies."""
    rows, groups = _group_near_duplicates(docs, similarity, block_size)
    is_first = F.col("row_key") == F.col("first.row_key")
    duplicate_keys = write_scratch_table(
        join_lookup(rows, groups, ["group"], "inner")
        .groupBy("row_key", is_first.alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1)),
        F.count_if("is_first").alias("repeated"),
    )
    deduplicated = join_lookup(
        to_keyed_rows(docs), duplicate_keys, ["row_key"], "left_anti"
    )
    if duplicate_keys.totals["repeated"]:
        repeated_keys = duplicate_keys.rows.filter("is_first")
        exact_copies = join_lookup(
            to_keyed_rows(docs), repeated_keys, ["row_key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_copies.dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def _group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``group``, and the ``first`` row of each multi-row group."""
    signature = similarity.signature().alias("signature")
    with scratch_scope() as retain, settings_changed(
        docs.sparkSession, SMALL_BATCH_CONF
    ):
        signatures = materialize(
            docs.select("doc_id", row_key(), signature)
            .select("doc_id", "row_key", "signature.*")
            .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("set_id")))
        )
        members, texts = _find_candidates(docs, signatures)
        labels = write_scratch_table(
            _find_duplicate_components(members, texts, similarity, block_size)
        )
        labelled = _with_groups(
            signatures.select("doc_id", "row_key", "n_shingles", "node"), labels
        )
        rows = retain(write_scratch_table(labelled)).rows
    first_row = F.min(F.struct(nulls_last("doc_id").alias("doc_id"), "row_key")).alias(
        "first"
    )
    group_size = F.count("*").alias("group_size")
    groups = rows.dropna(subset="group").groupBy("group").agg(first_row, group_size)
    return rows, groups.filter(F.col("group_size") > 1)


def _find_candidates(
    docs: DataFrame, signatures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all multi-node buckets, and one text for each of those nodes."""
    nodes = materialize(
        signatures.dropna(subset="node")
        .select("node", "row_key", "sketch", "buckets")
        .dropDuplicates(["node"])
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    candidates = materialize(
        join_lookup(members, shared_buckets, ["bucket"], "left_semi")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(nodes.drop("buckets"), "node")
    )
    texts = join_lookup(
        docs.select(row_key(), sanitize_text()),
        candidates.select("row_key", "node"),
        ["row_key"],
        "inner",
    )
    return (
        candidates.select("node", "sketch", F.explode("buckets").alias("bucket")),
        materialize(texts.select("node", "text").dropDuplicates(["node"])),
    )


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    edges = members.select("node", F.col("node").alias("component")).limit(0)
    unresolved_members = members.withColumn("group", F.col("node"))
    previous_overflow, attempt = float("inf"), 0
    while True:
        pivot_edges = _match_against_pivots(
            unresolved_members, texts, similarity, attempt
        )
        labels = write_scratch_table(connected_components(edges.union(pivot_edges)))
        edges = labels.rows
        grouped_members = _with_groups(members, labels)
        buckets = _find_unresolved_buckets(grouped_members, block_size)
        if not buckets.count:
            return edges
        unresolved_members = join_lookup(grouped_members, buckets, ["bucket"], "inner")
        if not 0 < buckets.totals["crowded"] < previous_overflow / 2:
            break
        previous_overflow = buckets.totals["crowded"]
        attempt = attempt + 1
    return connected_components(
        edges.union(
            _match_within_tiles(unresolved_members, texts, similarity, block_size)
        )
    )


def _with_groups(nodes: DataFrame, labels: ScratchTable) -> DataFrame:
    labelled = join_lookup(nodes, labels, ["node"])
    return labelled.select(
        *nodes.columns, F.coalesce("component", "node").alias("group")
    )


def _find_unresolved_buckets(members: DataFrame, block_size: int) -> ScratchTable:
    """Return each multi-group bucket's ``largest`` group and remaining node count, ``others``."""
    buckets = (
        members.groupBy("bucket", "group")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "group")).alias("largest"),
            (F.sum("size") - F.max("size")).alias("others"),
        )
    )
    overflow = F.sum(F.when(F.col("others") > block_size, F.col("others")).otherwise(0))
    return write_scratch_table(
        buckets.filter(F.col("others") > 0), overflow.alias("crowded")
    )


def _match_against_pivots(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, attempt: int
) -> DataFrame:
    """Return at most one verified edge per node, to the pivot of one of its buckets."""
    pivot = F.min_by(
        F.struct("node", "group", "sketch"), F.xxhash64(F.lit(attempt), "node")
    )
    pivots = members.groupBy("bucket").agg(pivot.alias("pivot"))
    closest_pivot = F.min(F.struct("distance", "pivot.node"))["node"]
    pairs = materialize(
        join_lookup(members, pivots, ["bucket"], "inner")
        .filter(F.col("group") != F.col("pivot.group"))
        .withColumn("distance", sketch_distance("sketch", "pivot.sketch"))
        .filter(F.col("distance") <= similarity.max_distance)
        .groupBy("node")
        .agg(closest_pivot.alias("partner"))
    )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        matches = [
            similarity.is_reached(
                len(np.intersect1d(left, right, True)), len(left) + len(right)
            )
            for batch_slice in iter_slices(left_texts)
            for left, right in zip(
                *map(
                    similarity.shingle_sets,
                    (left_texts[batch_slice], right_texts[batch_slice]),
                )
            )
        ]
        return pa.array(matches, pa.bool_())

    partner_texts = texts.toDF("partner", "partner_text").join(
        pairs.select("partner").distinct(), "partner"
    )
    return (
        join_lookup(
            materialize(pairs.join(texts, "node")), partner_texts, ["partner"], "inner"
        )
        .withColumn(
            "linked", is_near_duplicate.asNondeterministic()("text", "partner_text")
        )
        .filter("linked")
        .select("node", "partner")
    )


def _match_within_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return verified edges that merge all remaining matching groups in the unresolved buckets."""
    # Blocks of a bucket's largest group are numbered last and need no comparison with each other.
    n_mixed_blocks = F.ceil(F.col("others") / block_size)
    n_largest_blocks = F.ceil(F.col("largest.size") / block_size)
    in_largest = F.col("group") == F.col("largest.group")
    block_id = F.when(
        in_largest, n_mixed_blocks + F.pmod("node", n_largest_blocks)
    ).otherwise(F.pmod("node", n_mixed_blocks))
    paired_block_id = F.explode(
        F.sequence(
            F.lit(0),
            F.when(in_largest, n_mixed_blocks).otherwise(
                n_mixed_blocks + n_largest_blocks
            )
            - 1,
        )
    )
    tiles = (
        members.withColumn("own", block_id)
        .withColumn("met", paired_block_id)
        .filter(F.col("own") != F.col("met"))
        .groupBy("bucket", F.least("own", "met"), F.greatest("own", "met"))
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "group", "sketch"))).alias(
                "members"
            )
        )
        .select("members")
    )
    return (
        tiles.mapInArrow(
            partial(_prefilter_tiles, similarity.max_distance), tiles.schema
        )
        .distinct()
        .select(F.xxhash64("members").alias("tile"), "members")
        .select("tile", F.inline("members"))
        .join(texts, "node")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_tile(tile, similarity), "node long, partner long"
        )
    )


def _candidate_pair_mask(
    groups: np.ndarray, sketches: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Return a mask of node pairs in different groups with sketches within ``max_distance``."""
    distances = pairwise_sketch_distances(
        sketches.flatten().to_numpy().reshape(len(groups), -1)
    )
    return (distances <= max_distance) & (groups[:, None] != groups)


def _prefilter_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each tile to the members that appear in at least one candidate pair."""
    for batch in batches:
        filtered_tiles = []
        for tile in batch["members"]:
            _, groups, sketches = tile.values.flatten()
            is_candidate = _candidate_pair_mask(
                groups.to_numpy(), sketches, max_distance
            ).any(axis=0)
            if is_candidate.any():
                filtered_tiles.append(tile.values.filter(is_candidate))
        if filtered_tiles:
            tile_offsets = offsets([len(members) for members in filtered_tiles])
            members = pa.ListArray.from_arrays(
                tile_offsets, pa.concat_arrays(filtered_tiles)
            )
            yield pa.record_batch([members.cast(batch["members"].type)], batch.schema)


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    nodes = tile["node"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    candidate_mask = _candidate_pair_mask(
        groups, tile["sketch"].combine_chunks(), similarity.max_distance
    )
    texts = tile["text"].combine_chunks()
    shingle_sets = [
        shingles
        for batch_slice in iter_slices(texts)
        for shingles in similarity.shingle_sets(texts[batch_slice])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])

    edges = {"node": [], "partner": []}
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    for i, shingles in enumerate(shingle_sets):
        partners = np.flatnonzero(candidate_mask[i, :i] & (groups[:i] != groups[i]))
        if not len(partners):
            continue
        in_current_set[shingles] = True
        is_shared = in_current_set[np.concatenate([shingle_sets[j] for j in partners])]
        in_current_set[shingles] = False
        intersection_sizes = np.add.reduceat(is_shared, offsets(sizes[partners])[:-1])
        matches = partners[
            similarity.is_reached(intersection_sizes, sizes[i] + sizes[partners])
        ]
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        edges["node"] += [nodes[i]] * len(matched_groups)
        edges["partner"] += nodes[matches[first_indices]].tolist()
        groups[np.isin(groups, matched_groups)] = groups[i]
    return pa.table(
        {name: pa.array(node_ids, pa.int64()) for name, node_ids in edges.items()}
    )
