"""Top-N recommendations for users and titles, and item-item similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.models import recommend
from tastemill.models.factorization import fit_model
from tastemill.models.popular import popular_unseen
from tastemill.operators.overlap import top_similar_items
from tastemill.plans.etl import Crawl
from tastemill.plans.publishing import publish_recommendations
from tastemill.queries._shared import KNOWN_RATINGS_CTE, read_known_user_ratings
from tastemill.settings import TableNames
from tastemill.sources.datasets import read_dataset
from tastemill.sources.warehouse import Warehouse

RECOMMEND_POPULAR_UNSEEN_SQL = f"""WITH {KNOWN_RATINGS_CTE},
ranking AS (
    SELECT anime_id, count(*) AS popularity,
           row_number() OVER (ORDER BY count(*) DESC, anime_id) AS position
    FROM known GROUP BY anime_id),
reach AS (
    SELECT user_id, count(anime_id) + 10 AS depth
    FROM stored_users LEFT JOIN known USING (user_id) GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INT AS place,
       anime_id, popularity
FROM reach JOIN ranking ON position <= depth ANTI JOIN known USING (user_id, anime_id)
QUALIFY place <= 10"""


def recommend_popular_unseen(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Recommend the `n` most-rated titles that each stored user has not rated.

    Users with no ratings are included. No model is needed, so this is the cold-start fallback for
    users without factors.
    """
    users = read_dataset(spark, data_dir, "stored_users")
    return popular_unseen(users, read_known_user_ratings(spark, data_dir), n)


CO_RATED_TITLES_SQL = f"""WITH {KNOWN_RATINGS_CTE},
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY anime_id) AS audience
    FROM (SELECT DISTINCT user_id, anime_id FROM known)),
shared AS (
    SELECT a.anime_id, b.anime_id AS other_id, count(*) AS n_shared,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id
    GROUP BY a.anime_id, b.anime_id, a.audience, b.audience)
SELECT anime_id,
       row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, other_id)::INT AS place,
       other_id, n_shared, similarity
FROM shared QUALIFY place <= 10"""


def co_rated_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Find each title's `n` most similar titles by the Jaccard similarity of their raters.

    `similarity` is the number of users who rated both titles (`n_shared`) divided by the number who
    rated either. Scores are ignored.
    """
    return top_similar_items(read_known_user_ratings(spark, data_dir), n)


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Recommend the top `n` unrated catalog titles, with names, for each user who has ratings.

    Titles are ranked by the unclamped `raw_prediction`, since clamping would cause ties at 10.
    """
    ratings = read_known_user_ratings(spark, data_dir)
    catalog = read_dataset(spark, data_dir, "anime_dump")
    return recommend.recommend_named_titles_for_users(
        fit_model(ratings), ratings, catalog, n
    )


def recommend_audience(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each catalog title's top `n` users by predicted score, excluding those who rated it."""
    ratings = read_known_user_ratings(spark, data_dir)
    catalog = read_dataset(spark, data_dir, "anime_dump")
    model = recommend.restrict_to_catalog(fit_model(ratings), catalog)
    return recommend.recommend_users_for_titles(model, ratings, n)


def similar_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Find each catalog title's `n` nearest neighbours in the latent factor space.

    `similarity` is the cosine similarity of the factor vectors, so it reflects which users like a
    title rather than how highly it is rated.
    """
    ratings = read_known_user_ratings(spark, data_dir)
    catalog = read_dataset(spark, data_dir, "anime_dump")
    return recommend.find_nearest_titles(
        recommend.restrict_to_catalog(fit_model(ratings), catalog), n
    )


def crawl_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new crawl into copies of the stored tables and recommend ten titles per user.

    New users are included. Users with no ratings get the most-rated catalog titles, with a null
    `raw_prediction`.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(TableNames.users, read_dataset(spark, data_dir, "stored_users"))
    warehouse.replace(
        TableNames.ratings, read_dataset(spark, data_dir, "stored_ratings")
    )
    catalog = read_dataset(spark, data_dir, "anime_dump")
    publish_recommendations(Crawl.for_merging(spark, data_dir), catalog, warehouse)
    return warehouse.read(TableNames.recommendations)
