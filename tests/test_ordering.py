"""Tests for row indexes, running totals, ranks and exact quartiles across partitions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.operators import ordering
from tastemill.operators.quantiles import distributed_quartiles
from tastemill.operators.skew import HOT_KEY_ROWS_CONF
from tests.support import bag, configured, create_df, partition_sizes, get_physical_plan


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_index_is_contiguous_and_output_is_sorted(spark):
    values = random.Random(1).choices(range(50), k=400)
    df = create_df(spark, [(value,) for value in values], "value long")
    indexed_df = ordering.with_row_index(df, ["value"], "position")
    assert len(partition_sizes(indexed_df)) > 1
    assert [(r.position, r.value) for r in indexed_df.collect()] == list(
        enumerate(sorted(values))
    )


def test_row_index_distributes_duplicate_keys_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(F.lit(1).alias("value"))
    indexed_df = ordering.with_row_index(duplicates_df, ["value"], "position")
    assert max(partition_sizes(indexed_df)) <= 2000
    assert [row.position for row in indexed_df.collect()] == list(range(8000))


def test_running_totals_reset_per_group(spark, either_plan):
    weights = {"big": list(range(200)), "small": [5], "zero": [0, 0]}
    rows = [
        (group, index, w) for group, ws in weights.items() for index, w in enumerate(ws)
    ]
    df = create_df(spark, rows, "g string, at int, w long")
    totals = ordering.with_running_totals(df, ["at"], {"sum": F.col("w")}, ["g"])
    assert bag(totals.drop("w")) == bag(
        (group, index, running_total, sum(ws))
        for group, ws in weights.items()
        for index, running_total in enumerate(itertools.accumulate(ws))
    )


@pytest.mark.parametrize("n_picked", [0, 3, 100])
def test_subset_rows_get_global_row_index(spark, n_picked):
    df = spark.range(300).select((F.col("id") * 2**33).alias("key"), "id")
    subset_df = df.filter(F.col("id").between(50, 49 + n_picked))
    indexed_df = ordering.with_global_row_index(subset_df, df, "key", "position")
    assert bag(indexed_df.select("id", "position")) == bag(
        (n, n) for n in range(50, 50 + n_picked)
    )


def test_ranks_are_correct_for_hot_and_regular_keys(spark, either_plan):
    rng = random.Random(2)
    rows = [
        (g, rng.randrange(30))
        for g, n in {1: 90, 2**40: 60, 5: 7}.items()
        for _ in range(n)
    ]
    df = create_df(spark, rows, "g long, v long")
    ranked_df = ordering.with_descending_rank(df, "g", "v", "r", "n")
    assert bag(ranked_df.select("g", "v", "n", "r")) == bag(
        (g, v, sum(h == g for h, _ in rows), 1 + sum(h == g and w > v for h, w in rows))
        for g, v in rows
    )


def test_ranking_distributes_hot_key_across_partitions(spark):
    group = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    df = spark.range(30_000, numPartitions=8).select(
        group.alias("g"), F.col("id").alias("v")
    )
    with configured(spark, {HOT_KEY_ROWS_CONF: 1000}):
        ranked_df = ordering.with_descending_rank(df, "g", "v", "r", "n")
        assert max(partition_sizes(ranked_df.filter("r <= n"))) < 5000


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("g", F.col("id") % 2)
    top_df = ordering.top_n_per_group(df, ["g"], [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert bag(top_df.select("id", "place")) == bag(
        [(99, 1), (97, 2), (98, 1), (96, 2)]
    )


def test_max_row_per_key_treats_null_as_smallest(spark):
    rows = [(1, None, 9), (1, 2, None), (1, 2, 0), (2, None, None)]
    df = create_df(spark, rows, "k int, a int, b int")
    assert bag(ordering.max_row_per_key(df, ["k"])) == bag([(1, 2, 0), (2, None, None)])


def test_quartiles_are_exact_and_interpolated(spark):
    rng = np.random.default_rng(3)
    groups = {
        "four": [1, 2, 3, 4],
        "one": [7],
        "many": rng.normal(size=501).round(1).tolist(),
    }
    df = create_df(
        spark, [(g, v) for g in groups for v in groups[g]], "g string, value double"
    )
    frequencies = df.groupBy("g", "value").agg(F.count("*").alias("frequency"))
    actual = {
        row[0]: row[1:] for row in distributed_quartiles(frequencies, "g").collect()
    }
    assert actual["four"] == (1.75, 2.5, 3.25)
    for group, values in groups.items():
        assert actual[group] == pytest.approx(np.percentile(values, [25, 50, 75]))
