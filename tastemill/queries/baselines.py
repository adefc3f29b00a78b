"""Deterministic models: mean baselines, user and item biases, and rank-one ALS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions import scores
from tastemill.models import alternating, baselines
from tastemill.operators.ingest import extract_valid_ratings
from tastemill.operators.joins import lookup
from tastemill.operators.splits import split_train_test
from tastemill.queries._shared import (
    KNOWN_RATINGS_CTE,
    USABLE_ENTRIES_CTE,
    holdout_ctes,
    read_known_user_ratings,
)
from tastemill.schemas import ITEM, SCORE
from tastemill.sources.datasets import read_dataset

_TEST_WITH_MEANS_CTES = f"""{KNOWN_RATINGS_CTE}, {holdout_ctes("known")},
with_means AS (
    SELECT user_id, anime_id, score, user_mean, item_mean, (SELECT avg(score) FROM train) AS overall
    FROM test
    LEFT JOIN (SELECT user_id, avg(score) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT anime_id, avg(score) AS item_mean FROM train GROUP BY ALL) USING (anime_id)
)"""

BASELINE_PREDICTIONS_SQL = f"""WITH {_TEST_WITH_MEANS_CTES}
SELECT user_id, anime_id, score,
       coalesce(user_mean, overall) + coalesce(item_mean, overall) - overall AS raw_prediction,
       CASE WHEN overall IS NOT NULL THEN least(greatest(raw_prediction, 1), 10) END AS prediction
FROM with_means"""


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test scores from user and title means, as a fallback that handles unseen IDs.

    `raw_prediction` is user mean + title mean - global mean, all computed on the training set.
    `prediction` is that value clamped to the rating scale.
    """
    return baselines.predict_from_means(
        split_train_test(read_known_user_ratings(spark, data_dir)).stored()
    )


BASELINE_RMSE_SQL = f"WITH {_TEST_WITH_MEANS_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{predictor}' AS predictor, (SELECT count(*) FROM test) AS n_test, count(*) AS n_scored,
           sqrt(avg(pow(least(greatest({prediction}, 1), 10) - score, 2))) AS rmse
    FROM with_means WHERE user_mean IS NOT NULL AND item_mean IS NOT NULL"""
    for predictor, prediction in {
        "global_mean": "overall",
        "user_mean": "user_mean",
        "item_mean": "item_mean",
        "user_item": "user_mean + item_mean - overall",
    }.items()
)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of four mean-based baselines for comparison with a factor model.

    The baselines predict the global mean, the user mean, the title mean, or the user and title
    means combined. They are evaluated on the same test rows as the model.
    """
    return baselines.evaluate_mean_predictors(
        split_train_test(read_known_user_ratings(spark, data_dir)).stored()
    )


CLAMP_PREDICTION_SQL = """
SELECT anime_id, avg(score) AS raw_prediction, least(greatest(avg(score), 1), 10) AS prediction
FROM stored_ratings GROUP BY anime_id"""


def clamp_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's mean stored score as a prediction, raw and clamped to the rating scale."""
    ratings = read_dataset(spark, data_dir, "stored_ratings")
    item_means = baselines.mean_scores(ratings, ITEM, "raw_prediction")
    return item_means.withColumn("prediction", scores.clamp(F.col("raw_prediction")))


RMSE_SQL = f"""WITH {USABLE_ENTRIES_CTE}
SELECT count(*) AS n_usable, count(prediction) AS n_scored,
       sqrt(avg(pow(prediction - score, 2))) AS rmse
FROM usable LEFT JOIN ({CLAMP_PREDICTION_SQL}) USING (anime_id)"""


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and coverage of stored title means as predictions for a full new crawl."""
    crawled_ratings = extract_valid_ratings(
        read_dataset(spark, data_dir, "rating_dump")
    )
    return lookup(
        crawled_ratings, clamp_prediction(spark, data_dir), [ITEM], "left"
    ).agg(
        F.count("*").alias("n_usable"),
        F.count("prediction").alias("n_scored"),
        scores.rmse(F.col(SCORE), F.col("prediction")).alias("rmse"),
    )


def _alternating_updates_sql(start: int, update: str, result: str) -> str:
    ctes = [f"users_0 AS (SELECT DISTINCT user_id, {start}::DOUBLE AS v FROM known)"]
    for i in range(1, 11):
        for cte_name, group_key, previous_cte, join_key in (
            (f"items_{i}", "anime_id", f"users_{i - 1}", "user_id"),
            (f"users_{i}", "user_id", f"items_{i}", "anime_id"),
        ):
            ctes.append(
                f"""{cte_name} AS MATERIALIZED (
                SELECT {group_key}, count(*) AS n_rows, {update} AS v
                FROM known JOIN {previous_cte} other USING ({join_key}) GROUP BY {group_key})"""
            )
    return f"""WITH {KNOWN_RATINGS_CTE}, overall AS (SELECT avg(score) FROM known), {", ".join(ctes)}
    SELECT 'user' AS kind, user_id AS id, n_rows, {result} FROM users_10
    UNION ALL SELECT 'item', anime_id, n_rows, {result} FROM items_10"""


BIAS_MODEL_SQL = _alternating_updates_sql(
    start=0,
    update="sum(score - (FROM overall) - other.v) / (1.1 * count(*))",
    result="(FROM overall) + v AS adjusted_mean",
)


def bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and title biases, each adjusted for the other.

    `adjusted_mean` is the score that a user would give an average title, or that a title would get
    from an average user.
    """
    return alternating.fit_biases(read_known_user_ratings(spark, data_dir))


ALS_RANK_ONE_SQL = _alternating_updates_sql(
    start=1,
    update="greatest(0, sum(score * other.v) / (sum(other.v * other.v) + 0.05 * count(*)))",
    result="v AS factor",
)


def als_rank_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one non-negative factor per user and title. Fixed initialization makes it deterministic."""
    return alternating.fit_rank_one(read_known_user_ratings(spark, data_dir))
