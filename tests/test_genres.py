"""Tests for partitioning of the genre profile computation."""

from __future__ import annotations

from tastemill.operators.genres import favourite_genres
from tests.support import configured, create_df, partition_sizes


def test_partition_count_scales_with_genres_per_item(spark):
    ratings = spark.range(30_000).selectExpr(
        "id % 100 AS user_id", "1L AS anime_id", "7 AS score"
    )
    items = create_df(
        spark, [(1, ", ".join(map(str, range(50))))], "anime_id long, genre string"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        sizes = partition_sizes(favourite_genres(ratings, items))
    assert sum(sizes) == 300 and len(sizes) == 3
