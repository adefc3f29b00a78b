"""Row indexes, running totals and ranks that never process a whole table or hot key in one task.

An unpartitioned window runs in a single task. These operators instead range-partition and sort the
table, compute results per partition, and offset them by the totals of the preceding partitions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup
from tastemill.operators.skew import hot_key_rows, split_by_hot_keys
from tastemill.scratch import checkpointed

SortKeys = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 2**33
_SMALL_SUBSET_MAX_ROWS = 64


def with_row_index(df: DataFrame, order_by: SortKeys, index_col: str) -> DataFrame:
    """Sort the rows and add a zero-based index. Tied rows get consecutive indexes.

    Shuffles the rows once, preserves the sort order, and collects one count per partition.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    sizes = dict(sorted_df.groupBy("_partition").count().collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(preceding_sizes, initial=0)
    )
    return sorted_df.select(
        *df.columns, F.expr(f"array({offsets})[_partition] + _row").alias(index_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortKeys,
    weights: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums of integer weights, globally or within groups of any size.

    For each entry in `weights`, adds `<name>` with the sum up to and including the current row,
    and `<name>_total` with the group total. The group columns must not contain nulls.
    """
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    segment_keys = [*group_cols, "_partition"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_partition")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_window = (
        Window.partitionBy(*segment_keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    # A group has at most one subtotal per partition, so the windows over subtotals are small.
    subtotals = sorted_df.groupBy(*segment_keys).agg(
        *[F.sum(w).alias(name) for name, w in weights.items()]
    )
    offsets = subtotals.select(
        *segment_keys,
        *[
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in weights
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in weights],
    )
    return (
        lookup(sorted_df, checkpointed(offsets), segment_keys)
        .withColumns(
            {
                name: F.col(name) + F.sum(w).over(segment_window)
                for name, w in weights.items()
            }
        )
        .select(*df.columns, *offsets.drop(*segment_keys).columns)
    )


def with_global_row_index(
    subset_df: DataFrame, full_df: DataFrame, key: str, index_col: str
) -> DataFrame:
    """Add each subset row's zero-based index within `full_df`, ordered by the unique `key`.

    For a small subset, counts the smaller keys in a single scan to avoid a sort.
    """
    subset_df = checkpointed(subset_df)
    subset_keys = [
        row[key] for row in subset_df.select(key).take(_SMALL_SUBSET_MAX_ROWS + 1)
    ]
    if len(subset_keys) > _SMALL_SUBSET_MAX_ROWS:
        return subset_df.join(
            with_row_index(full_df.select(key), [key], index_col), key
        )
    if not subset_keys:
        return subset_df.withColumn(index_col, F.lit(None).cast("long"))
    indexes = full_df.agg(
        *[F.count_if(F.col(key) < value) for value in subset_keys]
    ).first()
    cases = [
        F.when(F.col(key) == value, index) for value, index in zip(subset_keys, indexes)
    ]
    return subset_df.withColumn(index_col, F.coalesce(*cases).cast("long"))


def with_descending_rank(
    df: DataFrame,
    group_col: str,
    value_col: str,
    rank_col: str,
    size_col: str,
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add each group's row count and each row's rank within its group by descending `value_col`.

    Ties share a rank and leave a gap, as in SQL `RANK`. Neither input column may contain nulls.
    Regular groups use a single window; hot groups are counted per value and ranked across tasks.
    `max_group_size` is a known upper bound on rows per group, which can avoid hot key detection.
    """
    may_have_hot_keys = max_group_size > hot_key_rows(df.sparkSession)
    regular_df, hot_df = (
        split_by_hot_keys(df, group_col) if may_have_hot_keys else (df, None)
    )
    rank_window = Window.partitionBy(group_col).orderBy(F.desc(value_col))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = regular_df.withColumns(
        {
            size_col: F.count("*").over(group_window),
            rank_col: F.rank().over(rank_window).cast("long"),
        }
    )
    if hot_df is None:
        return ranked_df

    counts = hot_df.groupBy(group_col, value_col).agg(F.count("*").alias("_n"))
    ranks = with_running_totals(
        counts, [F.desc(value_col)], {"_rows": F.col("_n")}, [group_col]
    ).select(
        group_col,
        value_col,
        F.col("_rows_total").alias(size_col),
        (F.col("_rows") - F.col("_n") + 1).alias(rank_col),
    )
    return ranked_df.unionByName(
        lookup(hot_df, checkpointed(ranks), [group_col, value_col])
    )


def top_n_rows(df: DataFrame, order_by: SortKeys, n: int) -> DataFrame:
    """Return the top `n` rows with a one-based `place`. Each task emits only its local top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortKeys, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a one-based `place`.

    Spark also applies the limit before the shuffle, so a hot group shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def max_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the maximum row per key, comparing non-key columns in order with nulls lowest."""
    value_cols = [column for column in df.columns if column not in keys]
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*value_cols)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*").select(*df.columns)


def _range_partition_and_sort(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort, add the `_partition` id and the `_row` index within that partition, and checkpoint.

    The input partition id breaks ties, so rows with equal sort keys can span several partitions.
    The checkpoint is needed because Spark resamples the range bounds whenever it recomputes a sort.
    """
    return checkpointed(
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*order_by, "_source")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_partition"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROWS_PER_PARTITION - 1)
            .alias("_row"),
        )
    )
