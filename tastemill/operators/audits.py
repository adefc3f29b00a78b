"""Data quality reports. Both sides of a comparison are aggregated by key before the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.ingest import (
    rename_user_id_to_name,
    is_completed,
    is_valid_rating,
    get_min_user_ids,
    assign_user_ids,
    extract_valid_ratings,
)
from tastemill.operators.joins import lookup
from tastemill.operators.skew import aggregate_by_key, split_by_hot_keys
from tastemill.schemas import FILE_POS, ITEM, SCORE, SHARD, USER, USER_NAME
from tastemill.scratch import checkpointed

# Spark would size partitions by shuffle bytes, which greatly underestimate the data to be sorted.
_ENTRIES_PER_TASK = 400_000


def summarize_load_outcomes(entries: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Count entries and the ratings they would load, per shard and `outcome`.

    Invalid entries are labelled 'not_completed' or 'missing_value'. The rest are labelled
    'unknown_user', 'ambiguous_user' or 'matched', depending on how many users match the name.
    """
    entry_counts = entries.groupBy(
        SHARD,
        F.coalesce(is_completed(), F.lit(False)).alias("completed"),
        F.when(is_valid_rating(), F.col(USER)).alias(USER_NAME),
    ).agg(F.count("*").alias("n"))
    n_matches = F.col("n_matches")
    outcome = (
        F.when(~F.col("completed"), "not_completed")
        .when(F.col(USER_NAME).isNull(), "missing_value")
        .when(n_matches == 0, "unknown_user")
        .when(n_matches > 1, "ambiguous_user")
        .otherwise("matched")
    )
    fan_out = F.when(F.col(USER_NAME).isNull(), 0).otherwise(
        F.greatest(n_matches, F.lit(1))
    )
    return (
        _with_match_counts(entry_counts, raw_users)
        .groupBy(SHARD, outcome.alias("outcome"))
        .agg(F.sum("n").alias("n_rows"), F.sum(F.col("n") * fan_out).alias("n_loaded"))
    )


def find_unresolved_names(entries: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Return rater names that match zero or multiple users, with rating and shard counts."""
    raters = (
        extract_valid_ratings(entries, SHARD)
        .groupBy(USER_NAME)
        .agg(F.count("*").alias("n_ratings"), F.count_distinct(SHARD).alias("n_shards"))
    )
    return (
        _with_match_counts(raters, raw_users)
        .filter(F.col("n_matches") != 1)
        .select(USER_NAME, "n_matches", "n_ratings", "n_shards")
    )


def audit_catalog_coverage(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return catalog and rating counts and a coverage `state` for each title id in either table."""
    catalog_counts = catalog.groupBy(ITEM).agg(F.count("*").alias("n_catalog_rows"))
    rating_counts = ratings.groupBy(ITEM).agg(F.count("*").alias("n_ratings"))
    state = (
        F.when(F.col("n_catalog_rows") == 0, "not_in_catalog")
        .when(F.col("n_catalog_rows") > 1, "listed_twice")
        .when(F.col("n_ratings") == 0, "unrated")
        .otherwise("ok")
    )
    return (
        catalog_counts.join(rating_counts, ITEM, "full")
        .filter(F.col(ITEM).isNotNull())
        .fillna(0, ["n_catalog_rows", "n_ratings"])
        .withColumn("state", state)
    )


def find_duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Return duplicate (user, title) pairs with their row counts and score statistics."""
    aggregates = (
        F.count("*").alias("n_rows"),
        F.count_distinct(SCORE).alias("n_scores"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
    )
    pairs = aggregate_by_key(
        ratings, USER, lambda df: df.groupBy(USER, ITEM).agg(*aggregates)
    )
    return pairs.filter(F.col("n_rows") > 1)


def reconcile_completed_counts(raw_users: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each profile's `gap`: reported `num_completed` minus distinct completed titles."""
    n_partitions = entries.count() // _ENTRIES_PER_TASK + 1
    title_counts = _count_distinct_titles(
        rename_user_id_to_name(entries.filter(is_completed())), n_partitions
    )
    profiles = (
        rename_user_id_to_name(raw_users)
        .filter((F.col(USER_NAME) != "") & F.col("num_completed").isNotNull())
        .select(FILE_POS, USER_NAME, "num_completed")
    )
    n_found = F.coalesce("n_found", F.lit(0))
    return lookup(profiles, checkpointed(title_counts), [USER_NAME], "left").select(
        *profiles.columns,
        n_found.alias("n_found"),
        (F.col("num_completed") - n_found).alias("gap"),
    )


def detect_id_drift(users: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Compare each name's stored `old_id` with its `new_id` after a full reload, adding `state`."""
    old_ids = get_min_user_ids(users).withColumnRenamed(USER, "old_id")
    reloaded = assign_user_ids(raw_users.select(FILE_POS, USER))
    new_ids = get_min_user_ids(reloaded).withColumnRenamed(USER, "new_id")
    state = (
        F.when(F.col("old_id").isNull(), "new")
        .when(F.col("new_id").isNull(), "gone")
        .when(F.col("old_id") == F.col("new_id"), "same")
        .otherwise("moved")
    )
    return old_ids.join(new_ids, USER_NAME, "full").withColumn("state", state)


def _count_distinct_titles(entries: DataFrame, n_partitions: int) -> DataFrame:
    """Count distinct titles as `n_found` for each user name that has at least one.

    `count_distinct` shuffles by name and title and then again by name, which only hot keys need.
    Other keys are shuffled once and sorted, and the dense rank of the last title gives the count.
    """
    valid_df = entries.filter((F.col(USER_NAME) != "") & F.col(ITEM).isNotNull())
    regular_df, hot_df = split_by_hot_keys(valid_df.select(USER_NAME, ITEM), USER_NAME)
    window = Window.partitionBy(USER_NAME).orderBy(ITEM)
    counts = (
        regular_df.repartition(n_partitions, USER_NAME)
        .withColumns(
            {"rank": F.dense_rank().over(window), "next": F.lead(ITEM).over(window)}
        )
        .filter(F.col("next").isNull())
        .select(USER_NAME, F.col("rank").cast("long").alias("n_found"))
    )
    if hot_df is None:
        return counts
    return counts.unionByName(
        hot_df.groupBy(USER_NAME).agg(F.count_distinct(ITEM).alias("n_found"))
    )


def _with_match_counts(df: DataFrame, raw_users: DataFrame) -> DataFrame:
    match_counts = (
        rename_user_id_to_name(raw_users)
        .groupBy(USER_NAME)
        .agg(F.count("*").alias("n_matches"))
    )
    return df.join(match_counts, USER_NAME, "left").fillna(0, ["n_matches"])
