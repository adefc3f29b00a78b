"""Exact item-item Jaccard similarity over the sets of users who rated each item.

Co-occurrence counts are the product of the sparse rating matrix with its transpose. The cost per
user is quadratic in their item count, so one account that lists the whole catalog would dominate
the job. The computation is therefore split into two exact parts:

* Heavy users, whose squared item count exceeds the number of matrix entries, each get one bit in a
  per-item bitmask, so their contribution to an item pair is a popcount. Each pair of masks is
  compared once, in a tile that emits only its top candidates.
* For all other users, each task multiplies its own slice of the matrix and emits partial counts.

Ratings and counts are shuffled as one array per user or item rather than one row per pair. Items
are indexed by ascending frequency and each count is keyed by the lower index of its pair, so the
most popular items receive very little shuffle data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill import kernels
from tastemill.operators.joins import lookup, lookup_each
from tastemill.operators.ordering import top_n_per_group, with_row_index
from tastemill.operators.skew import split_by_hot_keys, choose_num_partitions
from tastemill.schemas import ITEM, USER
from tastemill.scratch import checkpointed, staged, stored

OTHER_ITEM = "other_id"
_MASK_BITS = 63
_LISTS_PER_TILE = 4
_TILE_KEYS = ("row", "column")
_MIN_RATINGS_PER_TASK = 50_000
_BANDS_PER_TASK = 64


def top_similar_items(
    ratings: DataFrame, n: int = 10, chunk_size: int = 1000
) -> DataFrame:
    """Return each item's `n` most similar items among those that share at least one user with it.

    Outputs `place`, `other_id`, `n_shared` and `similarity`, breaking ties by lower id. Each user's
    items are processed in chunks of about `chunk_size`, which affects performance only.
    """
    interactions = stored(ratings.select(USER, ITEM))
    item_index = _index_items_by_frequency(interactions)
    item_lists = staged(_collect_user_item_lists(interactions, item_index, chunk_size))
    pairs = _pairs(item_lists)
    n_pairs = pairs.count()
    # Both parts are compute-heavy for their input size, so Spark must not coalesce the partitions.
    n_partitions = choose_num_partitions(
        ratings.sparkSession, n_pairs, _MIN_RATINGS_PER_TASK
    )
    long_list_degrees = checkpointed(
        item_lists.where(~F.col("short"))
        .groupBy(USER)
        .agg(F.sum(F.size("titles")).alias("degree"))
    )
    is_heavy = F.col("degree") > max(chunk_size, math.sqrt(n_pairs))
    heavy_users = long_list_degrees.where(is_heavy).orderBy(F.desc("degree"), USER)
    # Heavy users that do not fit in the bitmask fall back to regular co-occurrence counting.
    bitmask_users = [row[USER] for row in heavy_users.take(_MASK_BITS)]
    user_bits = [
        F.when(F.col(USER) == user, 1 << i) for i, user in enumerate(bitmask_users)
    ]
    mask = F.bit_or(F.coalesce(*user_bits, F.lit(0)).cast("long"))
    item_stats = pairs.groupBy("number").agg(
        F.count("*").alias("audience"), mask.alias("mask")
    )
    items = checkpointed(item_index.join(item_stats, "number"))

    counts = _count_cooccurrences(
        item_lists.where(~F.col(USER).isin(bitmask_users)),
        long_list_degrees,
        chunk_size,
        n_partitions,
    )
    enriched_counts = lookup_each(
        counts, [(items, ["number"]), (_rename_as_other_item(items), ["other_number"])]
    )
    top_matches = _top_n_by_similarity(
        _with_jaccard_similarity(enriched_counts, F.col("n") + _shared_bit_count()),
        n,
        ITEM,
    )
    if bitmask_users:
        # If both methods find a pair, `top_matches` has the complete count, so take the maximum.
        bitmask_candidates = _top_bitmask_candidates(
            items, n, _LISTS_PER_TILE * chunk_size, n_partitions
        )
        candidates = top_matches.unionByName(
            bitmask_candidates, allowMissingColumns=True
        )
        deduplicated = candidates.groupBy(ITEM, OTHER_ITEM).agg(
            F.max("n_shared").alias("n_shared"), F.max("similarity").alias("similarity")
        )
        top_matches = _top_n_by_similarity(deduplicated, n, ITEM)
    return top_matches.select(ITEM, "place", OTHER_ITEM, "n_shared", "similarity")


def _index_items_by_frequency(interactions: DataFrame) -> DataFrame:
    """Assign each item a zero-based index, `number`, in ascending order of row count."""
    ranked = with_row_index(
        interactions.groupBy(ITEM).count(), ["count", ITEM], "number"
    )
    return ranked.select(ITEM, F.col("number").cast("int"))


def _collect_user_item_lists(
    interactions: DataFrame, item_index: DataFrame, chunk_size: int
) -> DataFrame:
    """Collect each user's distinct item indexes into `titles`; `short` flags single-chunk lists.

    Hot users keep one row per item to avoid collecting all their items in a single task.
    """
    regular_df, hot_df = split_by_hot_keys(interactions, USER)
    item_lists = (
        lookup(regular_df, item_index, [ITEM])
        .groupBy(USER)
        .agg(F.collect_set("number").alias("titles"))
        .withColumn("short", F.size("titles") <= chunk_size)
    )
    if hot_df is None:
        return item_lists
    singleton_lists = lookup(hot_df.distinct(), item_index, [ITEM]).select(
        USER, F.array("number"), F.lit(False)
    )
    return item_lists.union(singleton_lists)


def _pairs(item_lists: DataFrame) -> DataFrame:
    return item_lists.select(USER, F.explode("titles").alias("number"))


def _count_cooccurrences(
    item_lists: DataFrame,
    long_list_degrees: DataFrame,
    chunk_size: int,
    n_partitions: int,
) -> DataFrame:
    """Count the shared users `n` for each item pair (`number`, `other_number`), in both directions.

    Long lists are split into chunks of about `chunk_size` and expanded to one row per chunk pair.
    """
    short_list_pairs = (
        item_lists.where(F.col("short") & F.col(USER).isNotNull())
        .repartition(n_partitions, USER)
        .select(F.col("titles").alias("left"), F.col("titles").alias("right"))
    )
    n_chunks = F.ceil(F.col("degree") / chunk_size).cast("int")
    chunks = checkpointed(
        lookup(_pairs(item_lists.where(~F.col("short"))), long_list_degrees, [USER])
        .groupBy(
            USER,
            n_chunks.alias("parts"),
            F.pmod(F.hash("number"), n_chunks).alias("part"),
        )
        .agg(F.collect_list("number").alias("titles"))
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = chunks.select(USER, chunk_ids.alias("part"), F.col("titles").alias("left"))
    right = chunks.select(USER, "part", F.col("titles").alias("right"))
    chunk_pairs = (
        left.repartition(n_partitions, USER, "part")
        .join(
            right.repartition(n_partitions, USER, "part").hint("merge"), [USER, "part"]
        )
        .select("left", "right")
    )
    # Aggregate one band of items at a time so a task never needs a hash table of all its pairs.
    upper_triangle = (
        short_list_pairs.union(chunk_pairs)
        .mapInArrow(kernels.co_occurrence_lists, from_arrow_schema(kernels.COUNT_LISTS))
        .withColumn("band", F.col("low") % (n_partitions * _BANDS_PER_TASK))
        .repartition(n_partitions, "band")
        .groupBy("band")
        .applyInArrow(kernels.summed_counts, from_arrow_schema(kernels.COUNTS))
    )
    directions = [
        F.struct(
            F.col(item_col).alias("number"), F.col(other_col).alias("other_number")
        )
        for item_col, other_col in (("low", "high"), ("high", "low"))
    ]
    return upper_triangle.select(F.inline(F.array(*directions)), "n")


def _top_bitmask_candidates(
    items: DataFrame, n: int, tile_size: int, n_partitions: int
) -> DataFrame:
    """Return each item's top candidates, counting only bitmask users in the intersection.

    Among items with the same mask, those with the fewest users always score highest, so `n` + 1
    candidates per mask suffice. Results are computed once per distinct mask and user count.
    """
    signature_cols = ["mask", "audience"]
    items = items.where(F.col("mask") != 0)
    signatures = checkpointed(items.select(*signature_cols).distinct())
    least_rated = top_n_per_group(items, ["mask"], ["audience", ITEM], n + 1)
    candidates = checkpointed(
        least_rated.select(F.col(ITEM).alias(OTHER_ITEM), *signature_cols)
    )
    n_tile_rows, n_tile_cols = (
        math.ceil(df.count() / tile_size) for df in (signatures, candidates)
    )

    def group_by_tile(
        df: DataFrame, axis: str, n_blocks: int, other_axis: str, n_other_blocks: int
    ) -> GroupedData:
        block_id = F.pmod(F.hash(*df.columns), F.lit(n_blocks)).alias(axis)
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(n_other_blocks - 1))
        ).alias(other_axis)
        return (
            df.select("*", block_id, other_block_ids)
            .repartition(n_partitions, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    matches = (
        group_by_tile(signatures, "row", n_tile_rows, "column", n_tile_cols)
        .cogroup(group_by_tile(candidates, "column", n_tile_cols, "row", n_tile_rows))
        .applyInArrow(
            lambda left, right: kernels.top_n_by_mask_similarity(left, right, n + 1),
            from_arrow_schema(kernels.MASK_MATCHES),
        )
    )
    top_matches = _top_n_by_similarity(
        _with_jaccard_similarity(matches, F.col("n_shared")), n + 1, *signature_cols
    )
    signature_matches = checkpointed(
        top_matches.select(*signature_cols, OTHER_ITEM, "n_shared", "similarity")
    )
    return lookup(items, signature_matches, signature_cols).where(
        F.col(ITEM) != F.col(OTHER_ITEM)
    )


def _rename_as_other_item(items: DataFrame) -> DataFrame:
    renames = {name: f"other_{name}" for name in ("number", "audience", "mask")}
    return items.withColumnsRenamed({ITEM: OTHER_ITEM, **renames})


def _shared_bit_count() -> Column:
    return F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))).cast("long")


def _with_jaccard_similarity(pairs: DataFrame, n_shared: Column) -> DataFrame:
    union_size = F.col("audience") + F.col("other_audience") - n_shared
    return pairs.withColumns(
        {"n_shared": n_shared, "similarity": n_shared / union_size}
    )


def _top_n_by_similarity(pairs: DataFrame, n: int, *group_cols: str) -> DataFrame:
    return top_n_per_group(pairs, group_cols, [F.desc("similarity"), OTHER_ITEM], n)
