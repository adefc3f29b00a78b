"""Exact summary statistics for the user file and the rating table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tastemill.functions.text import empty_as_null
from tastemill.operators.cohort import NUM_ITEMS, user_counts
from tastemill.operators.ingest import rename_user_id_to_name
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import top_n_rows, with_global_row_index
from tastemill.operators.quantiles import (
    QUARTILE_PERCENTS,
    distributed_quartiles,
    quartiles,
)
from tastemill.operators.storage import normalize_missing_values
from tastemill.schemas import FILE_POS, ITEM, SCORE, USER, USER_NAME, named
from tastemill.scratch import checkpointed

_PROFILE_COLUMNS = (USER_NAME, "user_url", "last_online_date")
# Spark keeps up to 128 unspillable sets on the heap before falling back to sort-based aggregation.
_RATINGS_PER_SET = 5_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the `file_pos` metadata column."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != FILE_POS
    ]


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = named(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each column's finite values."""
    stat_structs, value_structs = [], []
    for name in columns:
        label = F.lit(name).alias("column_name")
        value = finite_or_null(name)
        value_structs.append(F.struct(label, value.alias("value")))
        stat_structs.append(
            F.struct(
                label,
                F.count(value).alias("n_values"),
                F.avg(value).alias("mean_value"),
                F.stddev_samp(value).alias("std_value"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
    stats_df = df.agg(F.inline(F.array(*stat_structs)))
    value_counts = (
        df.select(F.inline(F.array(*value_structs)))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("frequency"))
    )
    quartiles_df = distributed_quartiles(value_counts, "column_name")
    return stats_df.join(quartiles_df, "column_name", "left").select(
        *stats_df.drop("max_value").columns,
        *quartiles_df.drop("column_name").columns,
        "max_value",
    )


def describe_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Compute the `describe` row for ids 0 to n-1 in closed form, without assigning the ids."""
    n = F.col("n_values")
    max_id = F.when(n > 0, n - 1.0)
    return df.agg(F.count("*").alias("n_values")).select(
        F.lit(name).alias("column_name"),
        n,
        (max_id / 2).alias("mean_value"),
        F.when(n > 1, F.sqrt(n * (n + 1.0) / 12)).alias("std_value"),
        F.when(n > 0, 0.0).alias("min_value"),
        *[
            (max_id * percent / 100).alias(f"q{percent}")
            for percent in QUARTILE_PERCENTS
        ],
        max_id.alias("max_value"),
    )


def most_recently_online(users: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` users by descending `last_online_date` string, with surrogate ids."""
    sort_keys = [empty_as_null(F.col("last_online_date")).desc_nulls_last(), FILE_POS]
    recent_users = top_n_rows(_select_profiles(users), sort_keys, n)
    return with_global_row_index(recent_users, users, FILE_POS, USER).select(
        "place", USER, *_PROFILE_COLUMNS
    )


def find_users(users: DataFrame, column: str, value: object) -> DataFrame:
    """Return the users whose `column` in the user file equals `value`, with surrogate ids."""
    matched_users = _select_profiles(users.filter(named(column) == value))
    return with_global_row_index(matched_users, users, FILE_POS, USER).select(
        USER, *_PROFILE_COLUMNS
    )


def activity_quartiles(ratings: DataFrame) -> DataFrame:
    """Compute exact quartiles of the number of ratings per user.

    The per-user counts are first reduced to a histogram. The distinct counts sum to at most the
    total number of ratings, so even a trillion ratings produce fewer than 1.5 million bins.
    """
    histogram = (
        user_counts(ratings).groupBy(NUM_ITEMS).agg(F.count("*").alias("n_users"))
    )
    return histogram.agg(*quartiles(NUM_ITEMS, "n_users"))


def score_summary(ratings: DataFrame) -> DataFrame:
    """Compute per-item row and distinct user counts, and score mean, sample stddev and exact quartiles."""
    valid_ratings = ratings.filter(F.col(ITEM).isNotNull())
    score_stats = checkpointed(_compute_score_stats(valid_ratings))
    return score_stats.join(
        _count_distinct_users(valid_ratings, score_stats), ITEM
    ).select(ITEM, "n_ratings", "n_users", *score_stats.drop(ITEM, "n_ratings").columns)


def _compute_score_stats(ratings: DataFrame) -> DataFrame:
    """Compute each item's statistics from its score histogram."""
    score = F.col(SCORE)
    frequency = F.col("frequency")
    item_window = Window.partitionBy(ITEM)
    n_scores = F.sum(F.when(score.isNotNull(), frequency))
    mean = F.sum(score.cast("double") * frequency).over(item_window) / n_scores.over(
        item_window
    )
    sum_of_squares = F.sum((score - F.col("mean")) ** 2 * frequency)
    histograms = ratings.groupBy(ITEM, SCORE).agg(F.count("*").alias("frequency"))
    return (
        histograms.withColumn("mean", mean)
        .groupBy(ITEM)
        .agg(
            F.sum(frequency).alias("n_ratings"),
            F.first("mean").alias("mean_score"),
            F.when(n_scores > 1, F.sqrt(sum_of_squares / (n_scores - 1))).alias(
                "std_score"
            ),
            *quartiles(SCORE, "frequency"),
        )
    )


def _count_distinct_users(ratings: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Compute each item's `n_users` using sets, which shuffle far less data than a row per user.

    For items with a high `n_ratings` in `item_stats`, users are hash-bucketed into several sets.
    """
    n_buckets = F.ceil(F.col("n_ratings") / _RATINGS_PER_SET)
    popular_items = item_stats.filter(n_buckets > 1).select(
        ITEM, n_buckets.alias("parts")
    )
    bucket = F.pmod(F.hash(USER), F.coalesce("parts", F.lit(1)))
    return (
        lookup(ratings.select(ITEM, USER), popular_items, [ITEM], "left")
        .groupBy(ITEM, bucket)
        .agg(F.size(F.collect_set(USER)).alias("n_users"))
        .groupBy(ITEM)
        .agg(F.sum("n_users").alias("n_users"))
    )


def _select_profiles(users: DataFrame) -> DataFrame:
    return normalize_missing_values(
        rename_user_id_to_name(users).select(FILE_POS, *_PROFILE_COLUMNS)
    )
