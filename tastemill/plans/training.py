"""Model tuning, training and holdout evaluation, starting from a cohort or a raw crawl."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scores import rmse
from tastemill.models.evaluation import evaluate_holdout
from tastemill.models.factorization import (
    RAW_PREDICTION,
    FactorModel,
    fit_indexed,
    replace_ids_with_indexes,
)
from tastemill.models.tuning import GridResult, cross_validate
from tastemill.operators.cohort import drop_null_users, get_cohort_rows, select_cohort
from tastemill.operators.indexing import MatrixIndex
from tastemill.operators.splits import SPLIT, Holdout, split_train_test
from tastemill.plans.etl import Crawl, read_table, run_etl
from tastemill.schemas import (
    ITEM,
    ITEM_INDEX,
    SCORE,
    USER,
    USER_INDEX,
    named,
    require_columns,
)
from tastemill.scratch import staged
from tastemill.settings import CohortRule, ColumnRoles, Settings, Training
from tastemill.sources.store import TableStore

_LOG = logging.getLogger(__name__)


class StaleCohortError(ValueError):
    """Raised when the enabled stages would train on a cohort older than its upstream tables."""


@dataclass(frozen=True)
class TrainedModel:
    """The best `model` refitted on `train`, with the `grid` search results and a test `report`."""

    model: FactorModel
    grid: GridResult
    train: DataFrame
    report: DataFrame

    def winner(self) -> DataFrame:
        """Return the best grid search row with the refitted model's size and training RMSE."""
        rmse_expr = rmse(F.col(SCORE), F.col(RAW_PREDICTION))
        train_rmse = self.model.predict(self.train).agg(rmse_expr).first()[0]
        metrics = {
            "n_users": F.lit(self.model.users.count()).cast("long"),
            "n_items": F.lit(self.model.items.count()).cast("long"),
            "train_rmse": F.lit(train_rmse).cast("double"),
        }
        best_result = (
            self.grid.report(self.train.sparkSession).filter("is_best").drop("is_best")
        )
        return best_result.withColumns(metrics)


def with_indexes(holdout: Holdout) -> tuple[Holdout, MatrixIndex]:
    """Add user and item indexes, fitted on all rows so the train and test sets share them."""
    labelled = staged(holdout.rows.select(USER, ITEM, SCORE, SPLIT))
    index = MatrixIndex.fit(labelled)
    indexed = index.apply(labelled).select(
        USER, ITEM, SCORE, USER_INDEX, ITEM_INDEX, SPLIT
    )
    return Holdout(indexed), index


def prepare_interactions(
    interactions: DataFrame,
    roles: ColumnRoles,
    rule: CohortRule = CohortRule(),
    test_ratio: float = Training.test_ratio,
) -> Holdout:
    """Filter, split and index any interactions table, using the column names in `roles`.

    Rows with a missing user, item or rating are dropped, as are all other columns.
    """
    required_cols = [roles.user, roles.item, roles.score]
    require_columns(interactions, required_cols, "the table of interactions")
    ratings = (
        interactions.select(*map(named, required_cols)).toDF(USER, ITEM, SCORE).dropna()
    )
    holdout, _ = with_indexes(
        split_train_test(select_cohort(ratings, rule), test_ratio, rule.max_items)
    )
    return Holdout(roles.to_stored(holdout.rows))


def search_grid(ratings: DataFrame, training: Training = Training()) -> GridResult:
    """Cross-validate the parameter grid on all ratings with a non-null user, with no test set."""
    return cross_validate(drop_null_users(ratings), training)


def train_and_evaluate(
    cohort: DataFrame, training: Training = Training(), max_items: float = math.inf
) -> TrainedModel:
    """Tune and refit the best parameters on the training set, then evaluate once on the test set.

    See `split_train_test` for `max_items`.
    """
    holdout, index = with_indexes(
        split_train_test(cohort, training.test_ratio, max_items)
    )
    holdout = holdout.stored()
    grid = cross_validate(replace_ids_with_indexes(holdout.train), training)
    best_params = grid.best
    _LOG.info(
        "chose %s with a validation RMSE of %s",
        best_params,
        grid.mean_error(best_params),
    )
    model = fit_indexed(holdout.train, index, best_params)
    report = evaluate_holdout(model, holdout).select(
        F.lit(best_params.rank).alias("model_rank"),
        F.lit(float(best_params.reg_param)).alias("reg_param"),
        F.lit(best_params.max_iter).alias("max_iter"),
        "*",
    )
    return TrainedModel(model, grid, holdout.train, report)


def load_and_train(
    crawl: Crawl, store: TableStore, settings: Settings
) -> TrainedModel | None:
    """Run the ETL job, then train on the stored cohort table. This is the main entry point.

    If only the training stage is enabled, resumes from training without reloading. Returns None if
    training is disabled. If training is enabled and a reload skips a downstream stage, raises
    `StaleCohortError` before writing anything, because the cohort would still contain the old
    ratings and user ids.
    """
    stages = settings.stages
    if stages.training and not stages.users <= stages.ratings <= stages.cohort:
        raise StaleCohortError(
            "training needs every stage from the first reloaded one to 'cohort'"
        )
    run_etl(crawl, store, settings)
    if not stages.training:
        return None
    cohort = read_table(store, settings.tables.cohort, settings.columns)
    return train_and_evaluate(get_cohort_rows(cohort), settings.training)
