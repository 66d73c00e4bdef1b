"""Connected components of a graph with bigint node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from creditloom.llm.documents import StagedTable
from creditloom.sources.workspace import stage_with_metrics

JUMPS_PER_PASS = 3


def find_connected_components(edges_df: DataFrame) -> StagedTable:
    """Given edges ``a, b``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration links every node to its minimum neighbour, if smaller, and contracts the resulting trees to their
    roots. Every node merges with another within two iterations, so the iteration count is logarithmic. No step
    collects a node's neighbours in a single task, and every iteration is materialized.
    """
    edges = _distinct_edges(edges_df)
    parents_df = edges.table.select(
        col("a").alias("node"), col("b").alias("root")
    ).limit(0)
    while edges.rows:
        roots = _compress_paths(
            edges.table.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        parents_df = parents_df.unionByName(roots.table)
        edges = _distinct_edges(
            replace_with_roots(replace_with_roots(edges.table, "a", roots), "b", roots)
        )
    return _compress_paths(parents_df)


def replace_with_roots(df: DataFrame, column: str, roots: StagedTable) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. The ``moved`` flag indicates whether a root was found."""
    joined_df = (
        roots.renamed(root="next").renamed(node=column).join_to(df, column, "left")
    )
    return joined_df.withColumns(
        {column: coalesce("next", column), "moved": col("next").isNotNull()}
    ).drop("next")


def _distinct_edges(edges_df: DataFrame) -> StagedTable:
    canonical_df = edges_df.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    return StagedTable.stage(canonical_df.where(col("a") != col("b")).distinct())


def _compress_paths(forest_df: DataFrame) -> StagedTable:
    """Resolve every node in a forest to its root using pointer jumping."""
    parents = StagedTable.stage(forest_df)
    num_unresolved = parents.rows
    while num_unresolved:
        ancestors_df = parents.table
        for _ in range(JUMPS_PER_PASS):
            ancestors_df = replace_with_roots(ancestors_df, "root", parents)
        staged_df, metrics = stage_with_metrics(ancestors_df, moved=count_if("moved"))
        parents = StagedTable(
            staged_df.select("node", "root"), parents.rows, parents.size_bytes
        )
        num_unresolved = metrics["moved"]
    return parents


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find within a task, updating ``roots`` in place to map each index to the smallest in its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
