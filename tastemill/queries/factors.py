"""Training, tuning, evaluation and inference for factor models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.models import evaluation
from tastemill.models.factorization import PREDICTION, FactorModel, fit_model
from tastemill.models.fold_in import fold_in
from tastemill.operators import ingest
from tastemill.operators.cohort import drop_null_users, select_cohort
from tastemill.operators.indexing import MatrixIndex, union_by_kind
from tastemill.operators.splits import Holdout, split_train_test
from tastemill.plans import training
from tastemill.plans.etl import Crawl
from tastemill.plans.publishing import promote_better_model
from tastemill.queries._shared import read_known_user_ratings
from tastemill.schemas import ITEM, SCORE, STATUS, USER, USER_NAME
from tastemill.settings import COMPACT_COHORT, AlsParams, Settings
from tastemill.sources.datasets import read_dataset
from tastemill.sources.warehouse import Warehouse


def als_fit(
    spark: SparkSession, data_dir: str, params: AlsParams = AlsParams()
) -> DataFrame:
    """Fit non-negative user and title factors on all stored ratings, keyed by the original IDs.

    Returns one row per `kind` and `id`, with its rating count (`n_rows`) and its `features`.
    """
    model = fit_model(read_known_user_ratings(spark, data_dir), params)
    return union_by_kind(model.users, model.items)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training set and return the test ratings with its predictions.

    Cold-start rows, whose user or title is not in the training set, are dropped.
    """
    model, holdout = _fit_on_train_split(spark, data_dir)
    return model.predict(holdout.test.select(USER, ITEM, SCORE))


def als_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test error by user rating count, to help assess the activity band.

    Users are bucketed by powers of two in `activity_floor`. If `rmse` is not clearly below
    `baseline_rmse`, the error of the training mean, the model has too little data on those users.
    """
    return evaluation.evaluate_by_activity(*_fit_on_train_split(spark, data_dir))


def als_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 and recall@10 against each user's held-out titles.

    Candidates are the titles in the model for which the user has no training row. Held-out titles
    count as relevant regardless of their score.
    """
    return evaluation.evaluate_ranking(*_fit_on_train_split(spark, data_dir))


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all six hyperparameter combinations and flag the best one.

    Uses all stored ratings with a non-null user. `fold_rmse` holds the unclamped error of each of
    the three folds, which shows whether a difference between combinations is more than noise.
    """
    return training.search_grid(read_dataset(spark, data_dir, "stored_ratings")).report(
        spark
    )


def als_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hyperparameters on the compact cohort's training set and refit on all of it.

    The result includes the validation errors and the refitted model's `n_users`, `n_items` and
    unclamped `train_rmse`. A `train_rmse` far below `mean_rmse` indicates overfitting.
    """
    return _train_on_compact_cohort(spark, data_dir).winner()


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the compact cohort, tune hyperparameters, refit the best model and report test error.

    Returns one row with the selected hyperparameters, the split sizes, `rmse` and `baseline_rmse`,
    the error of always predicting the training mean. Both errors cover the `n_scored` test rows.
    """
    return _train_on_compact_cohort(spark, data_dir).report


def dumps_to_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(cohort=COMPACT_COHORT),
) -> DataFrame:
    """Run the pipeline from raw dumps to a tuned model and report hyperparameters and test error.

    Overwrites the four tables and trains on the stored cohort. The report matches that of
    `train_evaluate`.
    """
    crawl = Crawl.from_parquet(spark, data_dir, settings)
    trained_model = training.load_and_train(crawl, Warehouse.scratch(spark), settings)
    return trained_model.report.drop("max_iter")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model, then score the titles that users plan to watch.

    Each distinct planned (user, title) pair is scored once, if the model has factors for both.
    """
    warehouse = Warehouse.scratch(spark)
    ratings = read_known_user_ratings(spark, data_dir)
    fit_model(ratings).with_dictionaries(MatrixIndex.fit(ratings)).save(warehouse)
    entries = read_dataset(spark, data_dir, "rating_dump")
    planned_entries = ingest.rename_user_id_to_name(
        entries.filter(F.col(STATUS) == ingest.PLANNED)
    )
    resolved_entries = ingest.with_min_user_id(
        planned_entries, read_dataset(spark, data_dir, "stored_users")
    )
    user_item_pairs = drop_null_users(resolved_entries).select(USER, ITEM).distinct()
    return (
        FactorModel.load(warehouse)
        .predict(user_item_pairs)
        .select(USER, ITEM, PREDICTION)
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for a crawl's new users from title factors fitted on the stored ratings.

    New users have no ID yet, so they are keyed by `user_name`. The model is not retrained for them;
    `fit_rmse` shows how well the title factors explain their ratings.
    """
    crawled_ratings = ingest.extract_valid_ratings(
        read_dataset(spark, data_dir, "rating_dump")
    )
    resolved_ratings = ingest.with_min_user_id(
        crawled_ratings, read_dataset(spark, data_dir, "stored_users")
    )
    model = fit_model(read_known_user_ratings(spark, data_dir))
    return fold_in(model, resolved_ratings.filter(F.col(USER).isNull()), USER_NAME)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 4, 15)
) -> DataFrame:
    """Compare a model trained on stored ratings with one also trained on the crawl before `cut_off`.

    Both are evaluated on the ratings fetched on or after that date, and the one with the lower
    `rmse` is `published`.
    """
    dataset_names = "stored_ratings", "stored_users", "rating_dump"
    inputs = [read_dataset(spark, data_dir, name) for name in dataset_names]
    return promote_better_model(*inputs, cut_off, Warehouse.scratch(spark))


def _train_on_compact_cohort(
    spark: SparkSession, data_dir: str
) -> training.TrainedModel:
    cohort = select_cohort(read_known_user_ratings(spark, data_dir), COMPACT_COHORT)
    return training.train_and_evaluate(cohort, max_items=COMPACT_COHORT.max_items)


def _fit_on_train_split(
    spark: SparkSession, data_dir: str
) -> tuple[FactorModel, Holdout]:
    holdout = split_train_test(read_known_user_ratings(spark, data_dir)).stored()
    return fit_model(holdout.train), holdout
