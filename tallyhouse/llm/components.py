"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import with_group_totals
from tallyhouse.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `doc_id` and `root`, the smallest id in its component, for every non-root node.

    `edge_list` has two id columns, in either order. Each iteration is materialized to truncate the lineage.
    """
    pairs = edge_list.toDF("a", "b").where("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS doc_id", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, doc_id, root, root, doc_id) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND min(neighbour) < node AS unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges),
        ["node"],
        ["neighbour"],
        lowest=("min", "least(node, neighbour)"),
    )
    return edges_with_min.where("neighbour > node").selectExpr(
        "neighbour AS doc_id", "lowest AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    edges_with_min = with_group_totals(
        edges, ["doc_id"], ["root"], lowest=("min", "root")
    )
    return edges_with_min.selectExpr(
        "if(root = lowest, doc_id, root) AS doc_id", "lowest AS root"
    ).distinct()
