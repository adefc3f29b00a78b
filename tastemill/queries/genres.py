"""Genre vocabulary and rating aggregations by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions import text
from tastemill.operators import genres
from tastemill.operators.genres import GENRE
from tastemill.queries import files
from tastemill.queries._shared import KNOWN_RATINGS_CTE, read_known_user_ratings
from tastemill.schemas import ITEM
from tastemill.sources.datasets import read_dataset

_UNNEST_GENRES = (
    "unnest(string_split(coalesce(nullif(genre, ''), 'NONE'), ', ')) AS genre"
)
_TITLE_GENRES = f"(SELECT DISTINCT anime_id, {_UNNEST_GENRES} FROM anime_genres)"

FILL_MISSING_SQL = """
SELECT anime_id, title, coalesce(nullif(genre, ''), 'NONE') AS genre FROM anime_genres"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null or empty genre lists in the title list with 'NONE'."""
    titles = read_dataset(spark, data_dir, "anime_genres")
    return titles.withColumn(GENRE, text.fill_missing(F.col(GENRE), genres.NO_GENRE))


SPLIT_TOKENS_SQL = f"SELECT anime_id, {_UNNEST_GENRES} FROM anime_genres"


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each row of the title list into one row per listed genre."""
    return genres.explode_genres(read_dataset(spark, data_dir, "anime_genres")).select(
        ITEM, GENRE
    )


GENRE_CARDINALITY_SQL = (
    f"SELECT count(DISTINCT genre) AS n_genres FROM ({SPLIT_TOKENS_SQL})"
)


def genre_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct genres in the title list."""
    return split_tokens(spark, data_dir).agg(F.count_distinct(GENRE).alias("n_genres"))


GENRE_VOCABULARY_SQL = f"""
SELECT genre, count(*) AS n_mentions
FROM (SELECT {_UNNEST_GENRES} FROM ({files.SCAN_CSV_TOLERANT_SQL})) GROUP BY genre"""


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct genre in the raw title list exports.

    Names are not normalized, so misspelt lists appear as separate genres. A missing list counts as
    'NONE'.
    """
    return genres.count_genre_mentions(files.scan_csv_tolerant(spark, data_dir))


GENRE_RATING_STATS_SQL = f"""
SELECT coalesce(genre, 'NONE') AS genre, count(DISTINCT anime_id) AS n_titles,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(score) AS mean_score
FROM stored_ratings LEFT JOIN {_TITLE_GENRES} USING (anime_id) GROUP BY 1"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct title and user counts, and mean score per genre.

    A rating counts once for each genre of its title. Titles with no genre are grouped as 'NONE'.
    """
    ratings = read_dataset(spark, data_dir, "stored_ratings")
    return genres.rating_stats(ratings, read_dataset(spark, data_dir, "anime_genres"))


USER_TOP_GENRES_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS place,
       genre, count(*) AS n_ratings, avg(score) AS mean_score
FROM known JOIN {_TITLE_GENRES} USING (anime_id)
WHERE genre NOT IN ('NONE', '') GROUP BY user_id, genre QUALIFY place <= 3"""


def user_top_genres(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each user's `n` most-rated genres.

    Each row has the user's `n_ratings` and `mean_score` for the genre. Ties are broken by name.
    """
    titles = read_dataset(spark, data_dir, "anime_genres")
    return genres.favourite_genres(read_known_user_ratings(spark, data_dir), titles, n)
