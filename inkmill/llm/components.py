"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from inkmill.llm.workspace import Store
from inkmill.operators.sizing import broadcast_if_small


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``node, component`` for each node connected to a smaller id in a two-column edge list.

    The component id is the smallest reachable node id, so a node missing from the result is the
    root of its own component. Duplicate edges, self-loops and null endpoints are ignored.

    Edges are directed from the larger id to the smaller. In each iteration a node keeps only its
    smallest parent, links its other parents to that one, and shortcuts to its grandparent, until
    all trees are stars (Liu and Tarjan 2019). A path converges in a logarithmic number of
    iterations, the edge count never grows, and no step collects a node's adjacency list.
    """
    src_col, dst_col = edges.columns
    edges = store(
        _orient_edges(edges.filter(col(src_col) != col(dst_col)), src_col, dst_col)
    )
    while True:
        parents = store(edges.groupBy("node").agg(F.min("parent").alias("component")))
        lookup = broadcast_if_small(parents)
        joined = edges.join(lookup, "node").join(
            lookup.toDF("parent", "above"), "parent", "left"
        )
        has_smaller_parent = col("parent") != col("component")
        updated_edges = joined.select(
            when(has_smaller_parent, col("component"))
            .otherwise(col("node"))
            .alias("one"),
            coalesce("above", "parent").alias("other"),
            (has_smaller_parent | col("above").isNotNull()).alias("moved"),
        )
        updated_edges = updated_edges.filter(col("one") != col("other"))
        edges = store(_orient_edges(updated_edges, "one", "other", "moved"))
        if not edges.filter("moved").count():
            return parents


def _orient_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "parent"
    )
    return edges.select(*endpoints, *extra_cols)
