"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In every iteration, each node merges into the neighbour with the smallest hash. This shrinks any graph
by a constant factor on average, so even a long chain needs only a logarithmic number of iterations,
each with fewer nodes than the last. There are at most two nodes per edge, so the merge mapping is
broadcast once the edge set is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.operators.joins import SizeStats, skew_safe_join
from tillworks.session import materialize

_EDGE_COLUMNS = ("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected (`node`, `neighbour`) edges with their `component`.

    The label is one of the component's nodes. Nodes that only have self-loops are excluded.
    """
    edges = materialize(_drop_self_loops(edges))
    merges: list[tuple[DataFrame, SizeStats]] = []
    while (size := SizeStats(edges)).rows:
        targets = materialize(_choose_merge_targets(edges, seed=len(merges)))
        merges.append((targets, size))
        for endpoint in _EDGE_COLUMNS:
            edges = _relabel(edges, endpoint, targets, size)
        edges = materialize(_drop_self_loops(edges))

    labels, size = merges.pop() if merges else (edges.toDF("node", "component"), size)
    for targets, previous_size in reversed(merges):
        labels = _relabel(targets, "component", labels, size)
        size = previous_size
    return labels


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least(*_EDGE_COLUMNS).alias("node"), greatest(*_EDGE_COLUMNS).alias("neighbour")
    )
    return canonical_edges.filter(col("node") != col("neighbour")).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(str(seed)), endpoint), col(endpoint).alias("node"))
        for endpoint in _EDGE_COLUMNS
    ]
    candidates = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"),
        least(*hashed_endpoints).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min("draw")["node"].alias("component"))


def _relabel(
    df: DataFrame, column: str, targets: DataFrame, size: SizeStats
) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    joined = skew_safe_join(
        df,
        targets.selectExpr(f"node AS {column}", "component AS _into"),
        column,
        size=size,
    )
    return joined.withColumn(column, coalesce("_into", column)).select(*df.columns)
