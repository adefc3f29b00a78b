"""Exact data profiling of the user file and the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators import profiling
from tastemill.queries._shared import (
    KNOWN_RATINGS_CTE,
    NUMBERED_USERS_CTE,
    read_known_user_ratings,
)
from tastemill.schemas import USER
from tastemill.sources.datasets import read_dataset

EXAMPLE_PROFILE_URL = "https://ratings.example/profile/velo_rinaku"


def _quartiles_sql(expr: str) -> str:
    return ", ".join(
        f"quantile_cont({expr}::DOUBLE, 0.{p}) AS q{p}" for p in (25, 50, 75)
    )


def _describe_sql(source: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, count(*) AS n_values, avg(v) AS mean_value,
               stddev_samp(v) AS std_value, min(v) AS min_value, {_quartiles_sql("v")},
               max(v) AS max_value
        FROM (SELECT {column}::DOUBLE AS v FROM {source}) WHERE isfinite(v)"""
        for column in columns
    )


_PROFILE_NUMERIC_COLUMNS = [
    "num_watching",
    "num_completed",
    "num_episodes",
    "num_days",
    "mean_score",
    "privacy_level",
]
DESCRIBE_USERS_SQL = f"""WITH {NUMBERED_USERS_CTE} {_describe_sql("user_dump", _PROFILE_NUMERIC_COLUMNS)}
UNION ALL {_describe_sql("numbered", ["user_id"])}"""


def describe_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of the user file's numeric columns.

    Null, NaN and infinite values are excluded per column. An additional `user_id` row describes the
    surrogate IDs that a load would assign.
    """
    users = read_dataset(spark, data_dir, "user_dump")
    stats = profiling.describe(users, profiling.numeric_columns(users))
    return stats.unionByName(profiling.describe_row_numbers(users, USER))


DESCRIBE_NUMERIC_SQL = _describe_sql("rating_dump", ["anime_id", "score"])


def describe_numeric(
    spark: SparkSession, data_dir: str, dataset: str = "rating_dump"
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of a dataset's numeric columns."""
    df = read_dataset(spark, data_dir, dataset)
    return profiling.describe(df, profiling.numeric_columns(df))


RECENT_USERS_SQL = f"""WITH {NUMBERED_USERS_CTE}
SELECT row_number() OVER (ORDER BY last_online_date DESC NULLS LAST, user_id)::INT AS place,
       user_id, user_name, user_url, last_online_date
FROM numbered QUALIFY place <= 5"""


def recent_users(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the `n` most recently online users, ordered by the user file's raw date string.

    The sort is lexicographic and descending, so 'Now' precedes any date and nulls come last.
    """
    return profiling.most_recently_online(read_dataset(spark, data_dir, "user_dump"), n)


LOOKUP_USER_BY_URL_SQL = f"""WITH {NUMBERED_USERS_CTE}
SELECT user_id, user_name, user_url, last_online_date
FROM numbered WHERE user_url = '{EXAMPLE_PROFILE_URL}'"""


def lookup_user_by_url(
    spark: SparkSession, data_dir: str, url: str = EXAMPLE_PROFILE_URL
) -> DataFrame:
    """Look up user file rows by exact profile URL, with the surrogate IDs a load would assign."""
    return profiling.find_users(
        read_dataset(spark, data_dir, "user_dump"), "user_url", url
    )


POINT_LOOKUP_SQL = (
    f"SELECT * FROM stored_users WHERE user_url = '{EXAMPLE_PROFILE_URL}'"
)


def point_lookup(
    spark: SparkSession, data_dir: str, url: str = EXAMPLE_PROFILE_URL
) -> DataFrame:
    """Look up stored users by exact profile URL. The predicate is pushed down to the file scan."""
    return read_dataset(spark, data_dir, "stored_users").filter(
        F.col("user_url") == url
    )


ACTIVITY_QUARTILES_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT {_quartiles_sql("n")} FROM (SELECT count(*) AS n FROM known GROUP BY user_id)"""


def activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of ratings per user, to help choose the activity band.

    Quartiles are linearly interpolated. Users without ratings are excluded.
    """
    return profiling.activity_quartiles(read_known_user_ratings(spark, data_dir))


TITLE_SCORE_SUMMARY_SQL = f"""
SELECT anime_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(score) AS mean_score, stddev_samp(score) AS std_score, {_quartiles_sql("score")}
FROM stored_ratings GROUP BY anime_id"""


def title_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, stddev and exact quartiles of each title's scores."""
    return profiling.score_summary(read_dataset(spark, data_dir, "stored_ratings"))
