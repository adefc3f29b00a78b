"""Hyperparameter tuning by cross-validation.

MLlib's `CrossValidator` reports only mean errors, runs its folds sequentially and always refits.
Here one ALS run over a single copy of the ratings fits all folds of several parameter settings,
and per-fold errors are retained.
"""

from __future__ import annotations

import itertools
import statistics
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scores import rmse
from tastemill.functions.vectors import dot
from tastemill.models.als import FEATURES, factorize
from tastemill.models.factorization import ITEM_VECTOR, USER_VECTOR, with_vectors
from tastemill.operators.joins import fits_broadcast, lookup_each
from tastemill.operators.splits import FOLD, with_fold
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import stored
from tastemill.settings import AlsParams, Training
from tastemill.sources.reports import create_report_df

_REPORT = (
    "model_rank int, reg_param double, max_iter int, n_rows bigint,"
    " fold_rmse array<double>, mean_rmse double, is_best boolean"
)
_MAX_FREQUENT_VECTORS = 2**17


@dataclass(frozen=True)
class GridResult:
    """Validation errors per setting and fold. The error is None if a fold has no rows to score."""

    fold_errors: dict[AlsParams, list[float | None]]
    n_rows: int

    def mean_error(self, setting: AlsParams) -> float | None:
        """Return the mean error over the folds that could be scored."""
        errors = [error for error in self.fold_errors[setting] if error is not None]
        return statistics.fmean(errors) if errors else None

    @property
    def best(self) -> AlsParams:
        """The setting with the lowest mean error. Ties go to the simpler model."""
        errors = {setting: self.mean_error(setting) for setting in self.fold_errors}
        return min(
            errors, key=lambda setting: (errors[setting] is None, errors[setting] or 0)
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Build a report with one row per setting."""
        best = self.best
        rows = [
            (
                s.rank,
                s.reg_param,
                s.max_iter,
                self.n_rows,
                errors,
                self.mean_error(s),
                s == best,
            )
            for s, errors in self.fold_errors.items()
        ]
        return create_report_df(spark, rows, _REPORT)


def cross_validate(ratings: DataFrame, training: Training) -> GridResult:
    """Run k-fold cross-validation over the grid, measuring unclamped RMSE on each held-out fold.

    All settings use the same folds. Rows whose user or title was unseen in training are not scored.
    """
    df = stored(
        with_fold(ratings.select(USER, ITEM, SCORE), training.folds, training.seed)
    )
    errors = dict.fromkeys(training.grid)
    for max_iter in set(training.max_iters):
        settings = [
            setting for setting in training.grid if setting.max_iter == max_iter
        ]
        for start in range(0, len(settings), training.fits_at_once):
            batch = settings[start : start + training.fits_at_once]
            errors |= _compute_fold_errors(df, batch, training.folds)
    return GridResult(errors, df.count())


def _compute_fold_errors(
    ratings: DataFrame, settings: Sequence[AlsParams], n_folds: int
) -> dict[AlsParams, list[float | None]]:
    offsets = itertools.accumulate((setting.rank for setting in settings), initial=0)
    rmse_exprs = [
        rmse(F.col(SCORE), dot(USER_VECTOR, ITEM_VECTOR, setting.rank, offset))
        for setting, offset in zip(settings, offsets)
    ]
    validation_df = _with_fold_vectors(ratings, *factorize(ratings, settings, n_folds))
    by_fold = dict(validation_df.groupBy(FOLD).agg(F.array(*rmse_exprs)).collect())
    return {
        setting: [
            by_fold[fold][index] if fold in by_fold else None for fold in range(n_folds)
        ]
        for index, setting in enumerate(settings)
    }


def _with_fold_vectors(
    ratings: DataFrame, users: DataFrame, items: DataFrame
) -> DataFrame:
    """Join ratings to their out-of-fold user and title vectors, dropping rows that lack either.

    Rows with the vectors of all settings are too wide to shuffle. If there are too many titles to
    broadcast, the rare ones are joined first and only the frequent ones are broadcast.
    """
    if fits_broadcast(items.drop("n_rows")):
        return with_vectors(ratings, users, items, also_on=[FOLD])
    total_rows = items.agg(F.sum("n_rows")).first()[0] or 0
    is_frequent = F.col("n_rows") > total_rows / _MAX_FREQUENT_VECTORS
    lookups = [
        (factors.select(key, FOLD, F.col(FEATURES).alias(name)), [key, FOLD])
        for factors, key, name in (
            (items.filter(~is_frequent), ITEM, "rare"),
            (users, USER, USER_VECTOR),
            (items.filter(is_frequent), ITEM, "frequent"),
        )
    ]
    joined = lookup_each(ratings, lookups, "left")
    joined = joined.withColumn(ITEM_VECTOR, F.coalesce("frequent", "rare")).drop(
        "frequent", "rare"
    )
    return joined.dropna(subset=[USER_VECTOR, ITEM_VECTOR])
