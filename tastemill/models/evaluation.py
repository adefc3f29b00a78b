"""Evaluate factor models on held-out ratings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scores import power_of_two_floor, rmse
from tastemill.models.factorization import PREDICTION, FactorModel
from tastemill.models.recommend import recommend_titles_for_users
from tastemill.operators.cohort import NUM_ITEMS
from tastemill.operators.splits import Holdout
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import checkpointed


def evaluate_holdout(model: FactorModel, holdout: Holdout) -> DataFrame:
    """Return one row with the train, test and scored row counts and the errors on scored rows.

    `rmse` uses the clamped predictions, while `baseline_rmse` always predicts the training mean.
    Compare `n_scored` with `n_test` to see how many rows were excluded because of unseen ids.
    """
    n_train, train_mean = holdout.train.agg(F.count("*"), F.avg(SCORE)).first()
    return model.predict(holdout.test, keep_unseen=True).agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        *_error_metrics(train_mean),
    )


def evaluate_by_activity(model: FactorModel, holdout: Holdout) -> DataFrame:
    """Return the error metrics of `evaluate_holdout` per power-of-two bucket of user activity."""
    train_mean = holdout.train.agg(F.avg(SCORE)).first()[0]
    return (
        model.predict(holdout.test)
        .groupBy(power_of_two_floor(F.col(NUM_ITEMS)).alias("activity_floor"))
        .agg(F.count_distinct(USER).alias("n_users"), *_error_metrics(train_mean))
    )


def evaluate_ranking(model: FactorModel, holdout: Holdout, n: int = 10) -> DataFrame:
    """Return the top `n` titles with their test precision and recall for each user in both splits."""
    relevant = checkpointed(
        holdout.test.select(USER, ITEM, F.lit(True).alias("hit")).distinct()
    )
    relevant_counts = relevant.groupBy(USER).agg(F.count("*").alias("n_relevant"))
    eval_users = checkpointed(model.users.join(relevant_counts, USER))
    recommendations = recommend_titles_for_users(
        replace(model, users=eval_users), holdout.train, n
    )
    user_results = (
        recommendations.join(relevant, [USER, ITEM], "left")
        .groupBy(USER)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", ITEM)))[ITEM].alias(
                "recommended"
            ),
            F.count("hit").cast("int").alias("n_hits"),
        )
    )
    n_hits = F.coalesce("n_hits", F.lit(0))
    return eval_users.join(user_results, USER, "left").select(
        USER,
        "n_relevant",
        F.coalesce("recommended", F.array().cast("array<long>")).alias("recommended"),
        n_hits.alias("n_hits"),
        (n_hits / n).alias(f"precision_at_{n}"),
        (n_hits / F.col("n_relevant")).alias(f"recall_at_{n}"),
    )


def _error_metrics(train_mean: float | None) -> list[Column]:
    prediction = F.col(PREDICTION)
    baseline = F.when(prediction.isNotNull(), F.lit(train_mean))
    return [
        F.count(prediction).alias("n_scored"),
        rmse(F.col(SCORE), prediction).alias("rmse"),
        rmse(F.col(SCORE), baseline).alias("baseline_rmse"),
    ]
