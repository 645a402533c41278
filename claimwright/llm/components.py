"""Connected components by randomised contraction.

Each node merges into its lowest-hash neighbour, which removes a constant fraction of the nodes on average,
regardless of graph topology. Neighbours are only aggregated, never collected into lists, and joins on
high-degree nodes are salted. Once the remaining edge count fits in one task, union-find computes the rest.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.lookup import join_lookup
from claimwright.operators.sizing import SizedDataFrame, group_row_limit, measure
from claimwright.storage.scratch import checkpoint


def _deduplicate_edges(links: DataFrame) -> SizedDataFrame:
    return measure(
        links.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    pairs_df = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
    return pairs_df.groupBy("node").agg(
        F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels_df``, leaving unmatched nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("component").alias("label")
    )
    return (
        join_lookup(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("label", column))
        .drop("label")
    )


def _union_find(links: pa.Table) -> pa.Table:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return pa.table({"node": list(parent), "component": list(map(find_root, parent))})


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (long columns ``a`` and ``b``) with a representative ``component`` node."""
    remaining = _deduplicate_edges(links)
    merge_dfs = []
    while remaining.row_count > group_row_limit(links.sparkSession):
        merge_dfs.append(
            checkpoint(_choose_merge_targets(remaining.rows, seed=len(merge_dfs)))
        )
        remaining = _deduplicate_edges(
            _relabel(_relabel(remaining.rows, "a", merge_dfs[-1]), "b", merge_dfs[-1])
        )
    labels_df = remaining.rows.groupBy().applyInArrow(
        _union_find, "node long, component long"
    )
    for merge_df in reversed(merge_dfs):
        labels_df = _relabel(merge_df, "component", labels_df)
    return labels_df.select("node", "component")
