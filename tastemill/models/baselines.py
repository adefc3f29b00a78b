"""Mean-score predictors, used as a cold-start fallback and as baselines for factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scores import clamp, rmse
from tastemill.operators.joins import lookup_each
from tastemill.operators.splits import Holdout
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import checkpointed


def mean_scores(ratings: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the mean score per user or title, checkpointed to avoid recomputation."""
    return checkpointed(ratings.groupBy(key).agg(F.avg(SCORE).alias(output_col)))


def predict_from_means(holdout: Holdout) -> DataFrame:
    """Predict each test row as user mean plus title mean minus global mean, using training means.

    Users and titles without training rows fall back to the global mean.
    """
    global_mean = F.col("global_mean")
    raw = (
        F.coalesce("user_mean", global_mean)
        + F.coalesce("item_mean", global_mean)
        - global_mean
    )
    return _test_rows_with_means(holdout).select(
        USER, ITEM, SCORE, raw.alias("raw_prediction"), clamp(raw).alias("prediction")
    )


def evaluate_mean_predictors(holdout: Holdout) -> DataFrame:
    """Return the `rmse` of four clamped predictors on the test rows a factor model can score."""
    user_mean = F.col("user_mean")
    item_mean = F.col("item_mean")
    global_mean = F.col("global_mean")
    predictors = {
        "global_mean": global_mean,
        "user_mean": user_mean,
        "item_mean": item_mean,
        "user_item": user_mean + item_mean - global_mean,
    }
    is_scorable = user_mean.isNotNull() & item_mean.isNotNull()
    metrics = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_test"),
            F.count_if(is_scorable).alias("n_scored"),
            rmse(F.col(SCORE), F.when(is_scorable, clamp(prediction))).alias("rmse"),
        )
        for name, prediction in predictors.items()
    ]
    return _test_rows_with_means(holdout).agg(F.inline(F.array(*metrics)))


def _test_rows_with_means(holdout: Holdout) -> DataFrame:
    train = holdout.train
    global_mean = train.agg(F.avg(SCORE)).first()[0]
    test = holdout.test.withColumn("global_mean", F.lit(global_mean).cast("double"))
    mean_cols = {USER: "user_mean", ITEM: "item_mean"}
    lookups = [
        (mean_scores(train, key, name), [key]) for key, name in mean_cols.items()
    ]
    return lookup_each(test, lookups, "left")
