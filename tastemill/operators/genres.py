"""Genre parsing and statistics. Each title's genres arrive as one string delimited by ", "."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import fill_missing, split_tokens
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import top_n_per_group
from tastemill.operators.skew import aggregate_by_key
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import checkpointed

GENRE = "genre"
# The genre list delimiter, and the placeholder for a missing list.
SEPARATOR = ", "
NO_GENRE = "NONE"


def explode_genres(titles: DataFrame) -> DataFrame:
    """Explode each `genre` list to one row per name. Names are neither trimmed nor case-folded."""
    names = split_tokens(fill_missing(F.col(GENRE), NO_GENRE), SEPARATOR)
    return titles.withColumn(GENRE, F.explode(names))


def count_genre_mentions(titles: DataFrame) -> DataFrame:
    """Count the occurrences of each genre as `n_mentions`."""
    return explode_genres(titles).groupBy(GENRE).agg(F.count("*").alias("n_mentions"))


def title_genres(titles: DataFrame) -> DataFrame:
    """Return distinct (title, genre) pairs, so repeated genres don't duplicate joined ratings."""
    return checkpointed(explode_genres(titles).select(ITEM, GENRE).distinct())


def rating_stats(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute each genre's mean score and counts of rated titles, ratings and distinct users.

    Only the user count needs a row per rating and genre. The rest rolls up from per-title totals.
    """
    genres = title_genres(titles)

    def with_genre(df: DataFrame) -> DataFrame:
        return lookup(df, genres, [ITEM], "left").fillna({GENRE: NO_GENRE})

    title_totals = ratings.groupBy(ITEM).agg(
        F.count("*").alias("n"), F.sum(SCORE).alias("total")
    )
    genre_stats = (
        with_genre(title_totals)
        .groupBy(GENRE)
        .agg(
            F.count("*").alias("n_titles"),
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_score"),
        )
    )
    # Count distinct users with bitmaps (64 consecutive ids per word) to shuffle far fewer rows.
    user_counts = (
        with_genre(ratings)
        .groupBy(GENRE, F.shiftright(USER, 6))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({USER} & 63)))").alias("word"))
        .groupBy(GENRE)
        .agg(F.coalesce(F.sum(F.bit_count("word")), F.lit(0)).alias("n_users"))
    )
    return genre_stats.join(user_counts, GENRE).select(
        GENRE, "n_titles", "n_ratings", "n_users", "mean_score"
    )


def favourite_genres(ratings: DataFrame, titles: DataFrame, n: int = 3) -> DataFrame:
    """Return each user's `n` most-rated genres, excluding the placeholder and empty names."""
    valid_genres = title_genres(titles).filter(~F.col(GENRE).isin(NO_GENRE, ""))

    def get_top_genres(df: DataFrame) -> DataFrame:
        user_genre_stats = (
            lookup(df, valid_genres, [ITEM])
            .groupBy(USER, GENRE)
            .agg(F.count("*").alias("n_ratings"), F.avg(SCORE).alias("mean_score"))
        )
        return top_n_per_group(
            user_genre_stats, [USER], [F.desc("n_ratings"), GENRE], n
        )

    genres_per_title = valid_genres.groupBy(ITEM).count().agg(F.avg("count")).first()[0]
    top_genres = aggregate_by_key(
        ratings, USER, get_top_genres, fan_out=genres_per_title or 1.0
    )
    return top_genres.select(USER, "place", GENRE, "n_ratings", "mean_score")
