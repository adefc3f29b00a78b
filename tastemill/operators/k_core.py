"""K-core filtering of the rating matrix: keep users and items that meet a minimum degree.

Pruning a low-degree user can push an item below the threshold and vice versa, often for dozens of
iterations. These cascades follow edges between low-degree users and items, so they are propagated
on that small subgraph, and the full edge set is rescanned only after a cascade converges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.concurrency import map_jobs
from tastemill.operators.joins import lookup_each
from tastemill.schemas import ITEM, USER
from tastemill.scratch import checkpointed, staged

_DEGREE = {USER: "user_degree", ITEM: "item_degree"}
_IS_PRUNED = {USER: "user_is_out", ITEM: "item_is_out"}
_STEPS_PER_CHECKPOINT = 4


def k_core(ratings: DataFrame, k: int = 5, margin: int = 30) -> DataFrame:
    """Return the ratings in the maximal subgraph where every node has at least `k` neighbors.

    Adds `user_degree` and `item_degree`, which count distinct neighbors. Removals are propagated
    among nodes with degree below `k + margin`. `margin` affects performance only, not the result.
    """
    edges = staged(ratings.select(USER, ITEM).distinct())
    degrees = _compute_degrees(edges)
    while not all(_filter_below_degree(degrees, side, k).isEmpty() for side in degrees):
        low_degree_nodes = [
            (_filter_below_degree(degrees, side, k + margin), [side])
            for side in degrees
        ]
        flagged_edges = _propagate_removals(lookup_each(edges, low_degree_nodes), k)
        removals = []
        for side in degrees:
            pruned_nodes = flagged_edges.filter(F.col(_IS_PRUNED[side])).select(side)
            removals.append(
                (
                    _filter_below_degree(degrees, side, k)
                    .select(side)
                    .union(pruned_nodes),
                    [side],
                )
            )
        edges = staged(lookup_each(edges, removals, "anti"))
        degrees = _compute_degrees(edges)

    core = lookup_each(
        ratings, [(degree_df, [side]) for side, degree_df in degrees.items()]
    )
    return core.select(*ratings.columns, *_DEGREE.values())


def _compute_degrees(edges: DataFrame) -> dict[str, DataFrame]:
    def count_neighbors(side: str) -> DataFrame:
        return checkpointed(edges.groupBy(side).agg(F.count("*").alias(_DEGREE[side])))

    sides = (ITEM, USER)
    return dict(zip(sides, map_jobs(edges.sparkSession, count_neighbors, sides)))


def _filter_below_degree(
    degrees: dict[str, DataFrame], side: str, threshold: int
) -> DataFrame:
    return degrees[side].filter(F.col(_DEGREE[side]) < threshold)


def _propagate_removals(edges: DataFrame, k: int) -> DataFrame:
    """Flag the nodes that must be pruned even if all neighbors outside `edges` are retained.

    Both endpoints of every edge have a low degree, so the window partitions stay small.
    """

    def is_pruned(side: str, other_side: str) -> Column:
        n_pruned_neighbors = F.count_if(_IS_PRUNED[other_side]).over(
            Window.partitionBy(side)
        )
        return F.col(_DEGREE[side]) - n_pruned_neighbors < k

    edges = edges.withColumn(_IS_PRUNED[ITEM], F.col(_DEGREE[ITEM]) < k)
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            edges = edges.withColumn(
                _IS_PRUNED[USER], is_pruned(USER, ITEM)
            ).withColumns(
                {
                    "was_out": F.col(_IS_PRUNED[ITEM]),
                    _IS_PRUNED[ITEM]: is_pruned(ITEM, USER),
                }
            )
        edges = checkpointed(edges)
        if edges.filter(F.col(_IS_PRUNED[ITEM]) != F.col("was_out")).isEmpty():
            return edges
