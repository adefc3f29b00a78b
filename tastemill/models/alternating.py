"""Models with one scalar per user and title, fitted deterministically by joins and aggregations."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.indexing import union_by_kind
from tastemill.operators.joins import PrepartitionedFrame, fits_broadcast
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import checkpointed, staged


def fit_biases(
    ratings: DataFrame, reg_param: float = 0.1, iterations: int = 10
) -> DataFrame:
    """Fit user and title biases relative to the global mean.

    Each side's bias is alternately set to the regularized mean residual given the other side's.
    Returns `kind`, `id`, `n_rows` and the global mean plus the bias as `adjusted_mean`.
    """
    global_mean = F.lit(ratings.agg(F.avg(SCORE)).first()[0]).cast("double")
    residual_sum = F.sum(
        F.col("score_sum") - F.col("copies") * (global_mean + F.col("value"))
    )
    bias = residual_sum / ((1 + reg_param) * F.sum("copies"))
    fitted = _run_alternating_updates(ratings, 0.0, bias, iterations)
    return fitted.select(
        "kind", "id", "n_rows", (global_mean + F.col("value")).alias("adjusted_mean")
    )


def fit_rank_one(
    ratings: DataFrame, reg_param: float = 0.05, iterations: int = 10
) -> DataFrame:
    """Fit rank-one non-negative ALS, with every user factor initialized to 1.

    The fit is deterministic, so every run returns the same `factor` per `kind` and `id`.
    """
    partner_factor = F.col("value")
    denominator = F.sum(F.col("copies") * (partner_factor * partner_factor + reg_param))
    factor = F.greatest(
        F.try_divide(F.sum(F.col("score_sum") * partner_factor), denominator),
        F.lit(0.0),
    )
    return _run_alternating_updates(ratings, 1.0, factor, iterations).withColumnRenamed(
        "value", "factor"
    )


def _run_alternating_updates(
    ratings: DataFrame, initial_value: float, update: Column, iterations: int
) -> DataFrame:
    """Alternately update title values from user values and user values from title values.

    `update` aggregates an id's pairs, each with its `copies`, its `score_sum` and the partner's
    `value`. The pairs are partitioned by user once, so a user's value is computed in the task that
    uses it next, and an iteration shuffles only per-title sums. If there are too many titles to
    broadcast, a second copy of the pairs is partitioned by title.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    pair_aggs = F.count("*").alias("copies"), F.sum(SCORE).alias("score_sum")
    pairs = staged(ratings.groupBy(USER, ITEM).agg(*pair_aggs))
    update_aggs = F.sum("copies").alias("n_rows"), update.alias("value")

    with ExitStack() as stack:
        by_user = stack.enter_context(PrepartitionedFrame(pairs, [USER]))
        items = checkpointed(
            pairs.withColumn("value", F.lit(initial_value))
            .groupBy(ITEM)
            .agg(*update_aggs)
        )
        by_item = (
            None
            if fits_broadcast(items)
            else stack.enter_context(PrepartitionedFrame(pairs, [ITEM]))
        )

        def update_users(item_values: DataFrame) -> DataFrame:
            if by_item is None:
                joined = by_user.rows.join(F.broadcast(item_values), ITEM)
            else:
                joined = by_item.join(item_values)
            return joined.groupBy(USER).agg(*update_aggs)

        for _ in range(iterations - 1):
            items = checkpointed(
                by_user.join(update_users(items)).groupBy(ITEM).agg(*update_aggs)
            )
        return union_by_kind(checkpointed(update_users(items)), items)
