"""Approximate profiles with bounded error, for inputs too large to sort or count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import sketches
from tastemill.operators.cohort import NUM_ITEMS, POPULARITY, user_counts
from tastemill.operators.ingest import extract_valid_ratings
from tastemill.operators.profiling import numeric_columns
from tastemill.queries._shared import read_known_user_ratings
from tastemill.schemas import ITEM, USER_NAME
from tastemill.sources.datasets import read_dataset


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of ratings per user, with a rank error of 0.1%."""
    quartiles = sketches.approx_column_quartiles(
        user_counts(read_known_user_ratings(spark, data_dir)), [NUM_ITEMS]
    )
    return quartiles.drop("column_name").withColumnRenamed("n_values", "n_users")


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the user file's numeric columns in a single pass."""
    users = read_dataset(spark, data_dir, "user_dump")
    return sketches.approx_column_quartiles(users, numeric_columns(users))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct raters per title, to detect inflated popularity."""
    ratings = extract_valid_ratings(read_dataset(spark, data_dir, "rating_dump"))
    counts = sketches.approx_distinct_counts(ratings, ITEM, USER_NAME)
    return counts.toDF(ITEM, POPULARITY, "approx_raters")


def approx_popular_items(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find titles with at least `min_share` of a crawl's ratings, using bounded memory.

    Titles below half of that threshold are never reported. `n_total` is exact.
    """
    ratings = extract_valid_ratings(read_dataset(spark, data_dir, "rating_dump"))
    return sketches.heavy_hitters(ratings, ITEM, min_share).toDF(
        ITEM, "approx_popularity", "n_total"
    )
