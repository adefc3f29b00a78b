"""Tests comparing approximate statistics with exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastemill.operators import sketches
from tastemill.queries import cleaning, cohorts, estimates
from tests.support import get_data_folder, fetch_sql_rows


@pytest.fixture(params=["generated", "odd_dir", "empty_dir"])
def data_dir(request):
    is_fixture = request.param != "generated"
    return (
        request.getfixturevalue(request.param)
        if is_fixture
        else get_data_folder("sf0.01")
    )


def assert_within_rank_error(percent, n_values, estimate, rows):
    values = [value for (value,) in rows]
    assert n_values == len(values)
    if not values:
        assert estimate is None
        return
    assert (
        sum(value <= estimate for value in values)
        >= (percent - 0.2) / 100 * n_values - 1
    )
    assert (
        sum(value < estimate for value in values)
        <= (percent + 0.2) / 100 * n_values + 1
    )


def test_activity_quartiles_are_within_rank_error(spark, data_dir):
    counts = fetch_sql_rows(
        f"SELECT n_completed FROM ({cohorts.USER_ACTIVITY_SQL})", data_dir
    )
    rows = estimates.approx_activity_quartiles(spark, data_dir).collect()
    assert [row.percent for row in rows] == [25, 50, 75]
    for row in rows:
        assert_within_rank_error(*row, counts)


def test_profile_quartiles_are_within_rank_error(spark, data_dir):
    rows = estimates.approx_profile_quartiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == 18
    for name, *stats in rows:
        finite_values_sql = (
            f"SELECT {name}::DOUBLE FROM user_dump WHERE isfinite({name}::DOUBLE)"
        )
        assert_within_rank_error(*stats, fetch_sql_rows(finite_values_sql, data_dir))


def exact_counts(data_dir):
    counts_sql = f"""SELECT anime_id, count(*), count(DISTINCT user_name)
        FROM ({cleaning.CAST_SCORE_SQL}) GROUP BY anime_id"""
    return fetch_sql_rows(counts_sql, data_dir)


def test_distinct_raters_are_within_tolerance_and_row_counts_are_exact(spark, data_dir):
    actual = sorted(estimates.approx_distinct_raters(spark, data_dir).collect())
    exact = sorted(exact_counts(data_dir))
    assert actual == [
        (item, n, pytest.approx(n_raters, rel=0.05)) for item, n, n_raters in exact
    ]


def test_popular_items_include_all_frequent_and_no_rare_items(spark, data_dir):
    exact = {item: n for item, n, _ in exact_counts(data_dir)}
    total = sum(exact.values())
    actual = estimates.approx_popular_items(spark, data_dir).collect()
    assert {row.anime_id for row in actual} >= {
        item for item, n in exact.items() if n >= 0.002 * total
    }
    for item, estimate, n_total in actual:
        assert n_total == total and exact[item] >= 0.001 * total
        assert abs(estimate - exact[item]) <= 0.001 * total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    value = F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    df = spark.range(500_000, numPartitions=8).select(value.alias("value"))
    actual = sketches.heavy_hitters(df, "value", share=0.01).collect()
    assert actual == [(-1, pytest.approx(5000, abs=500), 500_000)]


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    df = spark.range(400_000).select(
        F.lit(1).alias("g"), (F.col("id") % 200_000).alias("v")
    )
    actual = sketches.approx_distinct_counts(df, "g", "v").collect()
    assert actual == [(1, 400_000, pytest.approx(200_000, rel=0.04))]
