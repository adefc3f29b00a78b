"""Tests for score summary edge cases and shuffle volume."""

from __future__ import annotations

import statistics

import pytest

from tastemill.operators.profiling import score_summary
from tests.support import bag, create_ratings_df, count_shuffled_rows


def test_score_summary_avoids_shuffling_one_row_per_user(spark):
    ratings = spark.range(60_000, numPartitions=4).selectExpr(
        "id div 5 AS user_id", "id % 5 AS anime_id", "int(id % 7) AS score"
    )
    assert 0 < count_shuffled_rows(spark, lambda: score_summary(ratings)) < 1000


def test_score_summary_counts_distinct_users_of_hot_item_across_partitions(
    spark, either_plan
):
    ratings = spark.range(60_000, numPartitions=6).selectExpr(
        "nullif(id % 20000 - 9, 0) * 8589934592 AS user_id",
        "7L AS anime_id",
        "3 AS score",
    )
    assert bag(score_summary(ratings)) == bag(
        [(7, 60_000, 19_999, 3.0, 0.0, 3.0, 3.0, 3.0)]
    )


def test_score_summary_handles_duplicates_and_nulls(spark, either_plan):
    max_int = 2**31 - 1
    rows = [
        (1, 10, 2),
        (1, 10, 2),
        (None, 10, -4),
        (2, 10, 12),
        (3, 10, None),
        (None, 20, 5),
    ]
    rows += [(1, 30, None), (2, 30, None), (1, 40, 6), (2, 40, None), (1, None, 9)]
    rows += [(1, 50, max_int), (1, 50, max_int), (2, 50, max_int - 3)]
    expected = [
        (10, 5, 3, 3.0, statistics.stdev([2, 2, -4, 12]), 0.5, 2.0, 4.5),
        (20, 1, 0, 5.0, None, 5.0, 5.0, 5.0),
        (30, 2, 2, None, None, None, None, None),
        (40, 2, 2, 6.0, None, 6.0, 6.0, 6.0),
        (50, 3, 2, max_int - 1, 3**0.5, max_int - 1.5, max_int, max_int),
    ]
    actual = sorted(map(tuple, score_summary(create_ratings_df(spark, rows)).collect()))
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]
    assert not bag(score_summary(create_ratings_df(spark, [])))
