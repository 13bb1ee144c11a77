"""Connected components over integer node IDs, using union-find within partitions of bounded size.

Each task contracts its partition of the edges into star graphs. Every node is then merged into whichever of
its roots has the smallest hash, which shrinks any graph by a constant factor on average. The algorithm then
recurses on the contracted graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from tillworks.llm.tasks import Columns, map_partitions, materialize
from tillworks.llm.words import generate_odd_multipliers
from tillworks.operators.joins import skew_safe_join

EDGES_PER_TASK = 250_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each `node` in undirected (`node`, `neighbour`) edges with its `component`, the smallest reachable ID.

    Nodes that have only self-loops are excluded.
    """
    edges = materialize(edges.filter(col("node") != col("neighbour")))
    num_partitions = max(-(-edges.count() // edges_per_task), 1)
    to_stars = partial(_contract_to_stars, seed if num_partitions > 1 else None)
    stars = materialize(
        map_partitions(
            edges.repartition(num_partitions),
            to_stars,
            "node long, component long, draw long",
        )
    )
    if num_partitions == 1:
        return stars.drop("draw")

    roots = materialize(
        stars.groupBy("node").agg(min_by("component", "draw").alias("target"))
    )
    contracted = join_labels(
        join_labels(stars, "node", roots, "one"), "component", roots, "other"
    )
    root_edges = contracted.selectExpr("one AS node", "other AS neighbour").distinct()
    labeled = materialize(
        join_labels(
            roots,
            "target",
            find_connected_components(root_edges, edges_per_task, seed + 1),
            "group",
        )
    )
    component_ids = labeled.groupBy("group").agg(F.min("node").alias("component"))
    return materialize(
        skew_safe_join(labeled, component_ids, "group").select("node", "component")
    )


def join_labels(
    df: DataFrame, join_key: str, labels: DataFrame, label_col: str
) -> DataFrame:
    """Add `label_col` by looking up `join_key` in the two-column `labels` table, defaulting to the key if unmatched."""
    return skew_safe_join(df, labels.toDF(join_key, label_col), join_key).withColumn(
        label_col, coalesce(label_col, join_key)
    )


def _contract_to_stars(
    seed: int | None, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Contract a partition's edges into stars rooted at the node with the smallest hash (smallest ID if `seed` is None)."""
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in parts
    ]
    if not edge_arrays:
        return
    nodes = hashes = np.concatenate(edge_arrays).ravel()
    if seed is not None:
        for multiplier in generate_odd_multipliers(2, f"star {seed}").view(np.int64):
            hashes = (hashes * multiplier).byteswap()
    hashes, first_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )

    parents = np.arange(len(hashes))
    edges = inverse_indices.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield [nodes[first_indices], nodes[first_indices[parents]], hashes[parents]]
