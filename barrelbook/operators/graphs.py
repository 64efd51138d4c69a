"""Connected components of an edge table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.operators.skew import get_max_task_rows
from barrelbook.storage.scratch import ScratchTable, materialize, write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``node`` and ``component`` label for each node in a two-column edge table.

    Connected nodes share a label, which is the ID of one node in the component. Nodes with only
    self-loops are omitted. This uses randomised contraction (Boegeholz, Brand and Todor,
    "In-database connected component analysis", 2020): each node is relabelled with the ID that has
    the lowest hash among itself and its neighbours, and nodes with the same label are merged. The
    graph shrinks by a constant factor per step, so even a long chain needs only O(log n) steps. On
    alternate steps a node cannot choose itself, which merges all the leaves of a star into one node
    at once. Contraction stops when the remaining edges fit in a single task.
    """
    graph = _deduplicate_edges(edges.toDF("one", "other"))
    mappings = []
    while graph.count > get_max_task_rows(edges.sparkSession):
        mapping = _find_min_neighbours(graph.rows, step=len(mappings))
        mappings.append(mapping)
        contracted = _deduplicate_edges(
            _relabel(_relabel(graph.rows, "one", mapping), "other", mapping)
        )
        graph.release()
        graph = contracted
    # Later mappings are smaller, so propagate the labels from the last step back to the first.
    labels = _label_in_single_partition(graph.rows)
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> ScratchTable:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return write_scratch_table(
        edges.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            pa.concat_batches(batches).columns
        ).dictionary_encode()
        edge_index = endpoints.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(endpoints.dictionary))
        while (root[edge_index[0]] != root[edge_index[1]]).any():
            np.minimum.at(
                root, root[edge_index].max(axis=0), root[edge_index].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
        )

    return materialize(
        edges.coalesce(1).mapInArrow(
            label_components, edges.toDF("node", "component").schema
        )
    )


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(step), node_col).alias("rank"),
            F.col(node_col).alias("name"),
        )

    candidate = (
        F.least(build_sort_key("neighbour"), build_sort_key("node"))
        if step % 2
        else build_sort_key("neighbour")
    )
    symmetric_edges = edges.union(edges.select("other", "one")).toDF(
        "node", "neighbour"
    )
    return materialize(
        symmetric_edges.groupBy("node").agg(F.min(candidate)["name"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = df.join(labels.toDF(column, "_label"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(df.columns)
