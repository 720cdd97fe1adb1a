"""Distributed connected components, without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tickshelf.llm.frames import Materializer, spread_join


def connected_components(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each linked ``doc_id`` with the smallest reachable ID as its ``component_id``.

    Edges point from the larger ID to the smaller, and a node's smallest target is its parent. Each
    iteration links every node to its grandparent and relinks its other edges to the parents of
    both endpoints, until only star graphs remain. Path lengths halve with each iteration (Liu and
    Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).

    Args:
        links: Pairs of ``doc_id`` and ``other_id``, in either order. Duplicates are allowed.
    """
    while True:
        edges = materialize(
            links.filter(col("doc_id") != col("other_id"))
            .select(
                greatest("doc_id", "other_id").alias("doc_id"),
                least("doc_id", "other_id").alias("target"),
            )
            .distinct()
        )
        targets = edges.select(col("target").alias("doc_id"))
        endpoints = edges.unionByName(targets, allowMissingColumns=True)
        parent = F.min("target").alias("parent")
        degree = count("*").alias("n_rows")
        nodes = materialize(endpoints.groupBy("doc_id").agg(parent, degree))
        if nodes.filter(col("parent").isNotNull() & (col("n_rows") > 1)).isEmpty():
            return nodes.select(
                "doc_id", coalesce("parent", "doc_id").alias("component_id")
            )
        links = _relink_to_parents(edges, nodes)


def _relink_to_parents(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    targets = nodes.withColumnsRenamed({"doc_id": "target", "parent": "target_parent"})
    edges = spread_join(edges, nodes, ["doc_id"], spread_by=["target"]).drop("n_rows")
    edges = spread_join(edges, targets, ["target"])
    is_parent_edge = col("target") == col("parent")
    return edges.select(
        when(is_parent_edge, col("doc_id")).otherwise(col("parent")).alias("doc_id"),
        coalesce("target_parent", "target").alias("other_id"),
    )
