"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

Adaptive query execution is not enough on its own: it splits a skewed join only when neither side
has just been aggregated on the join key, and it never splits a window partition.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.scratch import checkpointed

HOT_KEY_ROWS_CONF = "spark.tastemill.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 200
_SALT_BUCKETS_PER_TASK = 4
_AGGREGATED_ROWS_PER_TASK = 500_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Choose a partition count for a shuffle Spark must not resize, capped at the session setting."""
    return max(1, min(shuffle_partitions(spark), math.ceil(total_work / work_per_task)))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys above the hot key threshold, with their estimated `n_rows`.

    The result only affects partitioning, never a job's output, so it is estimated from a small
    sample of the keys with minimal shuffling.

    The result is capped at twice the number of shuffle partitions, so it is safe to broadcast or
    collect. Any key beyond the cap has less than half the rows of an average partition.
    """
    spark = df.sparkSession
    threshold = hot_key_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    return (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("n_rows"))
        .filter(F.col("n_rows") > threshold)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(2 * shuffle_partitions(spark))
    )


def split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular and hot key rows. The second result is None if no key is hot."""
    hot_keys = [row[key] for row in detect_hot_keys(df, [key]).collect()]
    if not hot_keys:
        return df, None
    is_hot = F.when(F.col(key).isNull(), None in hot_keys).otherwise(
        F.col(key).isin(set(hot_keys) - {None})
    )
    return df.filter(~is_hot), df.filter(is_hot)


def deduplicate_hot_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate hot key rows for a step that ignores duplicates. Other keys are not worth a shuffle."""
    regular_df, hot_df = split_by_hot_keys(df, key)
    return regular_df if hot_df is None else regular_df.union(hot_df.distinct())


def aggregate_by_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[[DataFrame], DataFrame],
    fan_out: float = 1.0,
) -> DataFrame:
    """Apply `agg_func`, whose aggregations or windows must all group by `key`, with skew handling.

    Regular keys are repartitioned once, so no later step needs a shuffle. Hot keys skip the
    repartition and are reduced by each step's partial aggregation instead.

    The partition count is based on row count. Spark would size partitions by shuffle bytes, but a
    row that compresses to a few bytes takes hundreds in the aggregation hash tables. `fan_out` is
    the approximate number of rows `agg_func` generates per input row before aggregating.
    """
    regular_df, hot_df = split_by_hot_keys(df, key)
    spark, n_rows = df.sparkSession, df.count()
    cores = spark.sparkContext.defaultParallelism
    min_partitions = min(
        cores, choose_num_partitions(spark, n_rows, hot_key_rows(spark))
    )
    n_partitions = max(
        min_partitions, math.ceil(n_rows * fan_out / _AGGREGATED_ROWS_PER_TASK)
    )
    aggregated_df = agg_func(regular_df.repartition(n_partitions, key))
    return (
        aggregated_df if hot_df is None else aggregated_df.unionByName(agg_func(hot_df))
    )


class SaltedJoin:
    """Salts the hot keys of a fact table and replicates the other side's matching rows per salt.

    Both sides are then joined on `join_keys`. If there are no hot keys, neither side is modified.
    """

    def __init__(self, fact_df: DataFrame, keys: Sequence[str]) -> None:
        spark = fact_df.sparkSession
        tasks_per_key = F.least(
            F.ceil(F.col("n_rows") / hot_key_rows(spark)),
            F.lit(shuffle_partitions(spark)),
        )
        # Salt buckets are hash-partitioned, so several per task are needed to balance the load.
        self._hot = checkpointed(
            detect_hot_keys(fact_df, keys).select(
                *[F.col(key).alias(f"_hot_{key}") for key in keys],
                (tasks_per_key * _SALT_BUCKETS_PER_TASK).cast("int").alias("_slices"),
            )
        )
        self._keys = list(keys)
        self._needed = not self._hot.isEmpty()
        self.join_keys = [*keys, "_salt"] if self._needed else [*keys]

    def spread(self, fact_df: DataFrame) -> DataFrame:
        """Assign each hot key's rows to salt buckets by input partition id.

        Unlike a random salt, this is deterministic across task retries. Unlike a row hash, it also
        distributes exact duplicates.
        """
        if not self._needed:
            return fact_df
        salt = F.pmod(F.spark_partition_id(), F.col("_slices"))
        return self._with_slices(fact_df).select(*fact_df.columns, salt.alias("_salt"))

    def join(self, salted_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join the output of `spread` to `lookup_df` without broadcasting either side."""
        if self._needed:
            salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
            lookup_df = self._with_slices(lookup_df).select(
                *lookup_df.columns, salts.alias("_salt")
            )
        return salted_df.join(lookup_df.hint("merge"), self.join_keys, how).drop(
            "_salt"
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        join_condition = reduce(
            operator.and_,
            (F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._keys),
        )
        return df.join(F.broadcast(self._hot), join_condition, "left").withColumn(
            "_slices", F.coalesce("_slices", F.lit(1))
        )
