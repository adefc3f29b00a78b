"""Train/test splitting and cross-validation fold assignment for ratings."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import draw
from tastemill.functions.scores import holdout_count
from tastemill.operators.cohort import NUM_ITEMS, drop_null_users
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import with_descending_rank
from tastemill.schemas import ITEM, USER
from tastemill.scratch import checkpointed, staged
from tastemill.settings import DEFAULT_SEED, Training

SPLIT = "split"
FOLD = "fold"


def is_train() -> Column:
    """Return a predicate that matches training rows."""
    return F.col(SPLIT) == "train"


def is_test() -> Column:
    """Return a predicate that matches test rows."""
    return F.col(SPLIT) == "test"


@dataclass(frozen=True)
class Holdout:
    """Ratings labelled by `split`. Every row belongs to exactly one of `train` and `test`."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(is_train()).drop(SPLIT)

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.filter(is_test()).drop(SPLIT)

    def stored(self) -> Holdout:
        """Materialize the split so that repeated reads of either set do not recompute it."""
        return Holdout(staged(self.rows))


def with_item_rank(ratings: DataFrame, max_items: float = math.inf) -> DataFrame:
    """Add each user's `num_items` and each row's per-user `item_rank` by descending item id."""
    without_counts = ratings.drop(NUM_ITEMS)
    return with_descending_rank(
        without_counts, USER, ITEM, "item_rank", NUM_ITEMS, max_items
    )


def split_train_test(
    ratings: DataFrame,
    test_ratio: float = Training.test_ratio,
    max_items: float = math.inf,
) -> Holdout:
    """Hold out `test_ratio` of each user's ratings, taking those with the highest item ids.

    Duplicates of a (user, item) pair share a rank, so a pair never appears in both sets and the
    test set may exceed `test_ratio`. Ratings with a null user are dropped. For a cohort, pass its
    rule's `max_items` to skip the scan for skewed user keys.
    """
    is_held_out = F.col("item_rank") <= holdout_count(F.col(NUM_ITEMS), test_ratio)
    ranked = with_item_rank(drop_null_users(ratings), max_items)
    return Holdout(
        ranked.withColumn(SPLIT, F.when(is_held_out, "test").otherwise("train"))
    )


def with_fold(
    ratings: DataFrame, n_folds: int = Training.folds, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a random `fold` per (user, item) pair, so duplicates cannot leak across folds."""
    return ratings.withColumn(
        FOLD, draw([USER, ITEM], n_folds, seed, "fold").cast("int")
    )


def cold_start_report(holdout: Holdout) -> DataFrame:
    """Count, per test item, the rows a model can score and the rows dropped due to cold start."""
    # Cold-start users (no training rows) are rare, so they are far cheaper to join than the rest.
    user_flags = holdout.rows.groupBy(USER).agg(
        F.bool_and(is_test()).alias("untrained")
    )
    item_counts = (
        lookup(
            holdout.rows, checkpointed(user_flags.filter("untrained")), [USER], "left"
        )
        .groupBy(ITEM)
        .agg(
            F.count_if(is_train()).alias("n_train"),
            F.count_if(is_test()).alias("n_test"),
            F.count_if(is_test() & F.col("untrained").isNull()).alias("n_scored"),
        )
    )
    return (
        item_counts.filter(F.col("n_test") > 0)
        .withColumn(
            "n_scored", F.when(F.col("n_train") > 0, F.col("n_scored")).otherwise(0)
        )
        .withColumn("n_dropped", F.col("n_test") - F.col("n_scored"))
    )
