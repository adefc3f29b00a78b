"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup
from tastemill.scratch import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected `node` and its component `label`, given numeric edges (`a`, `b`).

    The label is one of the component's nodes. Each iteration contracts the graph by mapping every
    node to the minimum of itself and its neighbours under a new hash order, then relabeling the
    edges. This removes a constant fraction of the nodes regardless of topology (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Adjacency lists are never
    materialized.
    """
    mappings = []
    edges = checkpointed(_deduplicate_edges(edges))
    for iteration in itertools.count():
        n_edges = edges.count()
        if mappings and not n_edges:
            break
        hash_a, hash_b = (
            F.xxhash64(F.lit(iteration), endpoint) for endpoint in ("a", "b")
        )
        min_node = F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b"))
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        mapping = checkpointed(
            endpoints.groupBy("node").agg(
                F.min_by(min_node, F.least(hash_a, hash_b)).alias("label")
            )
        )
        mappings.append((mapping, 2 * n_edges))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mapping, 2 * n_edges)
        edges = checkpointed(_deduplicate_edges(edges))

    # Compose the mappings in reverse order, because later iterations have fewer nodes.
    labels, max_rows = mappings.pop()
    for mapping, n_nodes in reversed(mappings):
        labels = checkpointed(_relabel_nodes(mapping, "label", labels, max_rows))
        max_rows = n_nodes
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, max_rows: int
) -> DataFrame:
    joined_df = lookup(df, mapping.toDF(column, "moved_to"), [column], "left", max_rows)
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).select(
        *df.columns
    )
