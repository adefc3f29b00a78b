"""Popularity-based recommendations, which also work for cold-start users."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.cohort import POPULARITY, item_counts, popularity_order
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import top_n_per_group, with_row_index
from tastemill.schemas import ITEM, USER
from tastemill.scratch import checkpointed

_PAGE_SIZE = 64
_ALL_SEEN_MASK = -1


def popular_unseen(users: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most-rated titles that each user has not rated, ranked by `place`.

    The popularity ranking is split into pages of 64 titles, and a user's ratings on each page are
    encoded as a bitmask. The first unset bits are the recommendations. This is exact however many
    titles a user has rated, scales linearly with the ratings, and never collects a user's history.
    """
    ranking = with_row_index(item_counts(ratings), popularity_order(), "position")
    seen_bits = lookup(ratings, ranking.drop(POPULARITY), [ITEM]).selectExpr(
        USER,
        f"position div {_PAGE_SIZE} AS page",
        f"shiftleft(1L, int(position % {_PAGE_SIZE})) AS seen",
    )
    pages = _build_seen_masks(users, seen_bits, n)

    # Each page that is not fully seen has at least one candidate, so the first `n` are enough.
    candidate_pages = top_n_per_group(
        pages.filter(F.col("seen") != _ALL_SEEN_MASK), [USER], ["page"], n
    )
    cumulative_unseen = F.sum(_n_unseen()).over(
        Window.partitionBy(USER).orderBy("page")
    )
    unseen_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(_PAGE_SIZE - 1)), lambda i: F.getbit("seen", i) == 0
    )
    recommendations = (
        candidate_pages.withColumn(
            "before", (cumulative_unseen - _n_unseen()).cast("int")
        )
        .filter(F.col("before") < n)
        .join(users.select(USER), USER, "semi")
        .select(
            USER,
            "page",
            "before",
            F.posexplode(F.slice(unseen_offsets, 1, n - F.col("before"))),
        )
        .select(
            USER,
            (F.col("before") + F.col("pos") + 1).alias("place"),
            (F.col("page") * _PAGE_SIZE + F.col("col")).alias("position"),
        )
    )
    return lookup(recommendations, ranking, ["position"]).select(
        USER, "place", ITEM, POPULARITY
    )


def _build_seen_masks(users: DataFrame, seen_bits: DataFrame, n: int) -> DataFrame:
    """Build the `seen` bitmask of every page that could contain a user's recommendations.

    The leading pages have enough unseen titles for most users, so later pages are only built for
    the rest. A later page with no ratings is only needed if it closely follows one with a rating.
    """
    n_leading = math.ceil(n / _PAGE_SIZE)

    def aggregate_masks(
        rated_bits: DataFrame, user_rows: DataFrame, first_empty_page: Column
    ) -> DataFrame:
        empty_pages = F.explode(
            F.sequence(first_empty_page, first_empty_page + (n_leading - 1))
        )
        padded_bits = rated_bits.union(user_rows.select(USER, empty_pages, F.lit(0)))
        return padded_bits.groupBy(USER, "page").agg(F.bit_or("seen").alias("seen"))

    is_leading = F.col("page") < n_leading
    leading = checkpointed(
        aggregate_masks(seen_bits.filter(is_leading), users, F.lit(0))
    )
    remaining_users = (
        leading.groupBy(USER)
        .agg(F.sum(_n_unseen()).alias("free"))
        .filter(F.col("free") < n)
    )
    remaining_bits = lookup(seen_bits, checkpointed(remaining_users), [USER], "semi")
    return leading.union(
        aggregate_masks(remaining_bits, remaining_bits, F.col("page") + 1).filter(
            ~is_leading
        )
    )


def _n_unseen() -> Column:
    return _PAGE_SIZE - F.bit_count("seen")
