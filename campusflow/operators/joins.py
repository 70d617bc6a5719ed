"""Joins that resolve ids against a table of known ones.

Which side is broadcast is left to the planner, which knows the sizes when the
query runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ids(nodes: DataFrame, node_col: str) -> DataFrame:
    return nodes.select(F.col(node_col).alias("__id"))


def keep_known(edges: DataFrame, nodes: DataFrame, edge_col: str, node_col: str) -> DataFrame:
    """Edges whose ``edge_col`` names an existing node (unknown ids skipped)."""
    return edges.join(_ids(nodes, node_col), F.col(edge_col) == F.col("__id"), "left_semi")


def unknown_ends(edges: DataFrame, nodes: DataFrame, edge_col: str, node_col: str) -> DataFrame:
    """Edges whose non-NULL ``edge_col`` names no node."""
    return (edges.filter(F.col(edge_col).isNotNull())
            .join(_ids(nodes, node_col), F.col(edge_col) == F.col("__id"), "left_anti"))


def require_known(edges: DataFrame, nodes: DataFrame, edge_col: str, node_col: str) -> None:
    """Raise when an edge names an unknown node; show a few of them."""
    orphans = unknown_ends(edges, nodes, edge_col, node_col).limit(5).collect()
    if orphans:
        raise ValueError(f"unknown {edge_col} in edges, e.g. {[r.asDict() for r in orphans]}")
