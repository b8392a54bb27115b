"""Connected components by randomised contraction.

In each iteration every node takes the lowest random label in its neighbourhood, and nodes with the
same label merge. That removes a constant fraction of the nodes for any graph topology, so even a
long path needs only a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from gradeloom.operators.skew import lookup_join
from gradeloom.session import get_max_group_rows
from gradeloom.workspace import materialise, delete_materialised


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign an opaque ``component`` to every ``node`` in an edge list of two bigint columns.

    An isolated node can be given as a self-loop.
    """
    rows_per_task = get_max_group_rows(edges.sparkSession)
    edges = materialise(edges.toDF("a", "b").distinct())
    label_history = []
    while (n_edges := edges.count()) or not label_history:
        # For a fixed seed this hash permutes the 64-bit integers, so labels never collide.
        hashes = {
            endpoint: xxhash64(lit(len(label_history)), endpoint)
            for endpoint in ("a", "b")
        }
        labels = materialise(
            edges.select(
                "a", "b", hashes["a"].alias("a_label"), hashes["b"].alias("b_label")
            )
            .coalesce(max(1, math.ceil(n_edges / rows_per_task)))
            .mapInArrow(
                partial(_label_local_components, at_once=rows_per_task),
                "node bigint, label bigint",
            )
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        label_history.append(labels)
        edges, previous_edges = materialise(_contract_edges(edges, labels)), edges
        delete_materialised(previous_edges)
    return _resolve_component_labels(label_history)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``n_rows`` rows. Larger tables mean fewer iterations."""
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < n_rows
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        yield pa.Table.from_batches(buffer)


def _label_local_components(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lowest label reachable from each node within its batch of edges."""
    for batch in _coalesce_batches(batches, at_once):
        a, b, a_label, b_label = (column.to_numpy() for column in batch.columns)
        labels, first_index, endpoints = np.unique(
            np.concatenate([a_label, b_label]), return_index=True, return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(labels))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": np.concatenate([a, b])[first_index], "label": labels[root]}
        )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace every node with its label, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint]
        )
    return (
        edges.filter(col("a_label") != col("b_label"))
        .select(least("a_label", "b_label"), greatest("a_label", "b_label"))
        .toDF("a", "b")
        .distinct()
    )


def _resolve_component_labels(label_history: list[DataFrame]) -> DataFrame:
    """Identify each node's component by its last iteration and its label in that iteration."""
    resolved = None
    for iteration, labels in reversed(list(enumerate(label_history))):
        component = struct(lit(iteration).alias("pass_no"), "label")
        if resolved is not None:
            labels = lookup_join(
                labels, resolved.toDF("label", "merged_into"), ["label"], "left"
            )
            component = coalesce("merged_into", component)
        resolved = labels.select("node", component.alias("component"))
    return resolved
