"""Exact top-N maximum inner product search between two sets of vectors.

Both sets can be large, and the cross join is never materialized. Queries are hashed into groups
and candidates are split into blocks by descending norm. Each tile (one group and one block) is a
matrix multiplication that emits only each query's top matches. Every query is scored against the
first block. Since a dot product cannot exceed the product of the two norms, that result prunes
most later blocks (as in LEMP, Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill import kernels
from tastemill.functions.vectors import norm
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import top_n_per_group, with_row_index
from tastemill.operators.skew import choose_num_partitions, deduplicate_hot_key_rows
from tastemill.scratch import checkpointed

_TILE_KEYS = ["group", "block"]
# Blocks are replicated per group, so use small groups only when tasks would otherwise be idle.
_MIN_QUERIES_PER_GROUP = 1024
_MAX_QUERIES_PER_GROUP = 8192
# Tiles are hash partitioned, so extra partitions reduce collisions when there are few tiles.
_MIN_TILES_PER_TASK = 0.5
_BOUND_SLACK = 1 + 1e-9
_STEP_GROWTH = 1.25


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    exclusions: DataFrame,
    rank: int,
    n: int,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top `n` candidates per query as `query`, `place`, `candidate` and `dot`.

    `queries` and `candidates` have two columns: a unique long id and a vector of dimension `rank`.
    `exclusions` holds the (query, candidate) id pairs to exclude. Ties go to the lower id.
    `block_size` affects performance only, not the result.
    """
    queries = queries.toDF("query", "vector")
    by_norm = with_row_index(
        candidates.toDF("candidate", "vector").withColumn(
            "length", norm("vector", rank)
        ),
        [F.desc("length"), "candidate"],
        "position",
    ).withColumn("block", F.floor(F.col("position") / block_size).cast("int"))
    n_candidates = by_norm.count()
    exclusions = lookup(
        deduplicate_hot_key_rows(exclusions.toDF("query", "candidate"), "query"),
        by_norm.select("candidate", "block"),
        ["candidate"],
        max_rows=n_candidates,
    )
    n_queries = queries.count()
    n_groups = max(
        choose_num_partitions(queries.sparkSession, n_queries, _MIN_QUERIES_PER_GROUP),
        math.ceil(n_queries / _MAX_QUERIES_PER_GROUP),
    )
    group = F.pmod(F.xxhash64("query"), F.lit(n_groups)).cast("int")
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    n_tiles = n_groups * math.ceil(n_candidates / block_size)
    n_partitions = choose_num_partitions(
        queries.sparkSession, n_tiles, _MIN_TILES_PER_TASK
    )
    blocks = by_norm.select("block", "candidate", "vector")
    is_first_block = F.col("block") == 0

    all_groups = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    first_matches = _search_tiles(
        queries.withColumns({"to_beat": F.lit(None).cast("double"), "block": F.lit(0)}),
        blocks.where(is_first_block)
        .repartition(n_partitions)
        .withColumn("group", all_groups),
        exclusions.where(is_first_block),
        group,
        n,
        n_partitions,
    )
    if n_candidates <= block_size:
        return first_matches

    first_matches = checkpointed(first_matches)
    thresholds = first_matches.where(F.col("place") == n).select(
        "query", F.col("dot").alias("to_beat")
    )
    min_norm = F.try_divide("to_beat", norm("vector", rank) * _BOUND_SLACK)
    block_limit = _count_blocks_to_search(by_norm, n_candidates, block_size, min_norm)
    pending = checkpointed(
        queries.join(thresholds, "query", "left")
        .withColumn("reach", block_limit)
        .where("reach > 1")
    )
    later_blocks = F.explode(F.sequence(F.lit(1), F.col("reach") - 1))
    probes = pending.select("query", "vector", "to_beat", later_blocks.alias("block"))
    tiles = (
        probes.select(group, "block")
        .distinct()
        .toDF(*_TILE_KEYS)
        .repartition(n_partitions, *_TILE_KEYS)
    )
    later_exclusions = lookup(
        exclusions.where(~is_first_block), pending.select("query", "reach"), ["query"]
    )
    later_matches = _search_tiles(
        probes,
        lookup(tiles, blocks, ["block"]),
        later_exclusions.where("block < reach"),
        group,
        n,
        n_partitions,
    )
    return top_n_per_group(
        first_matches.union(later_matches), ["query"], [F.desc("dot"), "candidate"], n
    )


def _count_blocks_to_search(
    by_norm: DataFrame, n_candidates: int, block_size: int, min_norm: Column
) -> Column:
    """Count the leading blocks that may hold a norm of at least `min_norm` (all if it is null).

    Norms are sampled at geometrically spaced blocks, so a few dozen samples cover any block count.
    """
    n_blocks = math.ceil(n_candidates / block_size)
    steps = range(math.ceil(math.log(n_blocks, _STEP_GROWTH)))
    offsets = sorted({int(_STEP_GROWTH**step) * block_size for step in steps})
    boundary_rows = by_norm.where(F.col("position").isin(offsets))
    blocks, norms = zip(*sorted(boundary_rows.select("block", "length").collect()))
    pruned_norms = F.filter(
        F.lit(list(norms)), lambda block_norm: block_norm < min_norm
    )
    return F.lit([*blocks, n_blocks])[len(blocks) - F.size(pruned_norms)]


def _search_tiles(
    probes: DataFrame,
    candidates: DataFrame,
    exclusions: DataFrame,
    group: Column,
    n: int,
    n_partitions: int,
) -> DataFrame:
    """Return the top `n` candidates in the tile of each (query, block) pair in `probes`."""
    probes = probes.withColumn("group", group)
    # Use empty vectors, not nulls: Spark takes quadratic time to send consecutive null arrays.
    exclusion_rows = exclusions.select("query", "candidate", "block").withColumns(
        {"group": group, "vector": F.array()}
    )
    requests = probes.unionByName(exclusion_rows, allowMissingColumns=True)
    return (
        requests.repartition(n_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(candidates.groupBy(*_TILE_KEYS))
        .applyInArrow(
            lambda left, right: kernels.top_n_by_dot_product(left, right, n),
            from_arrow_schema(kernels.MATCHES),
        )
    )
