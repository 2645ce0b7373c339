"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from adgauge.sources.files import materialize

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, graph_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of independent graphs, each identified by ``graph_col``.

    ``edges`` has bigint endpoints ``a`` and ``b``. The result assigns each ``node`` that has an edge
    to another node a ``component``, which is the id of one of the component's nodes.

    Each iteration merges every node into the neighbour with the lowest hash. This shrinks any graph,
    even a long chain, by a constant factor. Once no graph has more than ``edges_per_task`` edges
    left, each is solved in memory within a task.
    """
    contractions = []
    remaining = _normalize_edges(edges, graph_col)
    while (
        not remaining.groupBy(graph_col)
        .count()
        .where(col("count") > edges_per_task)
        .isEmpty()
    ):
        leaders = _select_leaders(remaining, graph_col, seed=len(contractions))
        for endpoint in ("a", "b"):
            remaining = _relabel(remaining, endpoint, leaders, graph_col)
        remaining = _normalize_edges(remaining, graph_col)
        contractions.append(leaders)

    schema = f"{graph_col} {edges.schema[graph_col].dataType.simpleString()}, node bigint, component bigint"
    labels = remaining.groupBy(graph_col).applyInPandas(_label_in_memory, schema)
    for leaders in reversed(contractions):
        labels = _relabel(
            leaders, "component", materialize(labels, "labels"), graph_col
        )
    return labels


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node id reachable via ``edges`` from each node 0 to ``n_nodes - 1``, computed in memory."""
    root = np.arange(n_nodes)
    while (root[edges[:, 0]] != root[edges[:, 1]]).any():
        np.minimum.at(root, root[edges].max(axis=1), root[edges].min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    return root


def _normalize_edges(edges: DataFrame, graph_col: str) -> DataFrame:
    canonical = edges.where("a <> b").selectExpr(
        graph_col, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical.distinct(), "edges")


def _select_leaders(edges: DataFrame, graph_col: str, seed: int) -> DataFrame:
    endpoints = edges.withColumn("node", explode(array("a", "b")))
    candidates = endpoints.withColumn("option", explode(array("a", "b")))
    leader = min_by("option", xxhash64(lit(seed), "option"))
    return materialize(
        candidates.groupBy(graph_col, "node").agg(leader.alias("component")), "leaders"
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, graph_col: str
) -> DataFrame:
    """Replace ``column`` with its label, if any. Both sides are plain shuffles, so AQE can split skewed partitions."""
    lookup = labels.select(
        graph_col, col("node").alias(column), col("component").alias("_label")
    )
    return df.join(lookup, [graph_col, column], "left").withColumn(
        column, coalesce("_label", column)
    )[df.columns]


def _label_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoints = np.unique(
        edges[["a", "b"]].to_numpy().ravel(), return_inverse=True
    )
    root = find_component_roots(endpoints.reshape(-1, 2), len(nodes))
    graph_col = edges.columns[0]
    return pd.DataFrame(
        {graph_col: edges[graph_col].iloc[0], "node": nodes, "component": nodes[root]}
    )
