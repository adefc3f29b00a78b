"""Tests for size-aware broadcast joins and key skew handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastemill.operators.joins import (
    BROADCAST_BYTES,
    PrepartitionedFrame,
    fits_broadcast,
    lookup,
    lookup_each,
    prefilter_lookup,
)
from tastemill.operators.skew import (
    HOT_KEY_ROWS_CONF,
    detect_hot_keys,
    aggregate_by_key,
)
from tests.support import (
    AT_SCALE_CONF,
    bag,
    configured,
    fail_on_read,
    create_df,
    partition_sizes,
    get_physical_plan,
)

NO_AQE_CONF = {
    **AT_SCALE_CONF,
    HOT_KEY_ROWS_CONF: 1000,
    "spark.sql.adaptive.enabled": "false",
}


def create_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    return spark.range(60_000, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, either_plan, how):
    keys = [1] * 70 + [None] * 50 + [2, 3, 3]
    fact_df = create_df(spark, [(key, "x") for key in keys], "key long, fact string")
    lookup_df = create_df(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (9, "e")],
        "key long, v string",
    )
    assert bag(lookup(fact_df, lookup_df, ["key"], how)) == bag(
        fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("together", [False, True])
def test_two_non_broadcast_lookups_compute_input_once(spark, together):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    df = spark.range(900).selectExpr("id % 3 AS a", "id % 50 AS b")
    fact_df = df.mapInArrow(count_rows, df.schema)
    lookup_a, lookup_b = ((spark.range(50).toDF(key), [key]) for key in "ab")
    with configured(spark, AT_SCALE_CONF):
        joined_df = (
            lookup_each(fact_df, [lookup_a, lookup_b])
            if together
            else lookup(lookup(fact_df, *lookup_a), *lookup_b)
        )
        assert joined_df.count() == n_computed.value == 900


def test_variable_width_values_count_toward_broadcast_limit(spark):
    with configured(spark, {BROADCAST_BYTES: 1000}):
        assert fits_broadcast(create_df(spark, [("short",)], "v string"))
        assert not fits_broadcast(
            create_df(spark, [("long" * 300,)], "v string"), max_rows=1
        )
        assert not fits_broadcast(create_df(spark, [([0.0] * 300,)], "v array<float>"))
        assert not fits_broadcast(spark.range(100), max_rows=100)


def test_max_rows_avoids_scan_for_fixed_width_schema(spark):
    assert fits_broadcast(fail_on_read(spark.range(5)), max_rows=5)


def test_large_lookup_is_prefiltered_only_for_small_batch(spark):
    lookup_df = spark.range(1000)
    with configured(spark, {BROADCAST_BYTES: 1000}):
        assert bag(prefilter_lookup(lookup_df, spark.range(998, 1005), ["id"])) == bag(
            [(998,), (999,)]
        )
        assert prefilter_lookup(lookup_df, spark.range(500), ["id"]) is lookup_df


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    fact_df = create_skewed_df(spark, hot_key)
    lookup_df = spark.range(5000).toDF("key")
    with configured(spark, NO_AQE_CONF):
        sizes = partition_sizes(lookup(fact_df, lookup_df, ["key"], "left"))
    assert sum(sizes) == 60_000
    assert max(sizes) < 1.6 * 60_000 / 8


def test_detect_hot_keys_returns_approximate_row_counts(spark):
    with configured(spark, NO_AQE_CONF):
        ((key, n_rows),) = detect_hot_keys(
            create_skewed_df(spark, 7), ["key"]
        ).collect()
    assert (key, n_rows) == (7, pytest.approx(20_000, rel=0.1))


def test_hot_key_limit_depends_on_partition_count(spark):
    df = spark.range(5000).select((F.col("id") % 100).alias("key"))
    with configured(spark, AT_SCALE_CONF):
        assert detect_hot_keys(df, ["key"]).count() == 16


@pytest.mark.parametrize("hot_key", [7, None])
def test_aggregate_by_key_distributes_hot_key_across_partitions(spark, hot_key):
    df = create_skewed_df(spark, hot_key).union(create_df(spark, [(None,)], "key long"))
    with configured(spark, NO_AQE_CONF):
        assert (
            max(partition_sizes(aggregate_by_key(df, "key", lambda subset: subset)))
            < 60_000 / 8
        )
        counts = aggregate_by_key(
            df, "key", lambda subset: subset.groupBy("key").count()
        )
        assert bag(counts) == bag(df.groupBy("key").count())


def test_prepartitioned_frame_joins_own_aggregates_without_shuffle(spark):
    fact_df = spark.range(1000).select((F.col("id") % 100).alias("key"))
    with configured(spark, NO_AQE_CONF), PrepartitionedFrame(
        fact_df, ["key"]
    ) as partitioned:
        joined_df = partitioned.join(partitioned.rows.groupBy("key").count())
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(joined_df)
        assert bag(joined_df) == {(key, 10): 10 for key in range(100)}


def test_aggregate_by_key_scales_partitions_with_row_count(spark):
    df = spark.range(2_000_000).toDF("key")
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        counts = aggregate_by_key(
            df, "key", lambda subset: subset.groupBy(F.spark_partition_id()).count()
        )
        sizes = [row["count"] for row in counts.collect()]
    assert sum(sizes) == 2_000_000 and max(sizes) < 550_000
