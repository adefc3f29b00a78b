"""Streaming aggregations for monitoring the crawl.

No watermarks are set, because rows can arrive weeks late and must all be counted. State is one
small row per item, user or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.scores import activity_band, clamp
from tastemill.models.baselines import mean_scores
from tastemill.operators.cohort import POPULARITY, popularity_order
from tastemill.operators.ingest import is_valid_rating, extract_valid_ratings
from tastemill.operators.ordering import max_row_per_key, top_n_rows
from tastemill.schemas import FETCHED_AT, ITEM, SCORE, SHARD, USER_NAME
from tastemill.settings import COMPACT_COHORT, CohortRule
from tastemill.streaming.runner import MicroBatch, StreamTarget, union_with_existing


def track_top_items(
    entries: DataFrame, target: StreamTarget, k: int = 100
) -> StreamingQuery:
    """Publish the `k` most-rated items with their mean scores after each batch.

    Counts never decrease, so the only candidates are the previous top `k` and the batch's items.
    """
    totals = (
        extract_valid_ratings(entries)
        .groupBy(ITEM)
        .agg(F.count("*").alias(POPULARITY), F.avg(SCORE).alias("mean_score"))
    )

    def write_batch(batch: MicroBatch) -> None:
        combined = union_with_existing(batch.rows, target.warehouse, target.table)
        candidates = max_row_per_key(combined, [ITEM])
        top_items = top_n_rows(candidates, popularity_order(), k).select(
            "place", *totals.columns
        )
        target.warehouse.replace(target.table, top_items, batch.receipt)

    return target.start(totals, write_batch, "update")


def track_user_activity(
    entries: DataFrame, target: StreamTarget, rule: CohortRule = COMPACT_COHORT
) -> StreamingQuery:
    """Track each user's rating count, activity band under `rule` and latest fetch time."""
    n_completed = F.count("*")
    totals = (
        extract_valid_ratings(entries, FETCHED_AT)
        .groupBy(USER_NAME)
        .agg(
            n_completed.alias("n_completed"),
            activity_band(n_completed, rule.min_items, rule.max_items).alias("band"),
            F.max(FETCHED_AT).alias("last_fetched_at"),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        target.warehouse.upsert(target.table, batch.rows, [USER_NAME], batch.receipt)

    return target.start(totals, write_batch, "update")


def track_daily_intake(entries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Track the row count, valid rating count and mean valid score per fetch date."""
    totals = (
        entries.filter(F.col(FETCHED_AT).isNotNull())
        .groupBy(F.col(FETCHED_AT).cast("date").alias("fetch_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_valid_rating()).alias("n_usable"),
            F.avg(F.when(is_valid_rating(), F.col(SCORE).try_cast("int"))).alias(
                "mean_score"
            ),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        target.warehouse.replace(target.table, batch.rows, batch.receipt)

    return target.start(totals, write_batch, "complete")


def track_prediction_error(
    entries: DataFrame, ratings: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Track the per-shard RMSE of an item-mean baseline computed from `ratings`.

    Rising error across shards indicates that retraining is due. The table also stores the
    summed `squared_error`, so a shard may span any number of batches.
    """
    item_means = mean_scores(ratings, ITEM, "title_mean")
    error = clamp(F.col("title_mean")) - F.col(SCORE)
    metrics = {
        "n_usable": F.col("copies"),
        "n_scored": F.when(error.isNotNull(), F.col("copies")).otherwise(0),
        "squared_error": F.col("copies") * error * error,
    }

    def write_batch(batch: MicroBatch) -> None:
        counts = batch.rows.groupBy(SHARD, ITEM, SCORE).agg(
            F.count("*").alias("copies")
        )
        batch_metrics = (
            counts.join(item_means, ITEM, "left")
            .withColumns(metrics)
            .select(SHARD, *metrics)
        )
        totals = (
            union_with_existing(batch_metrics, target.warehouse, target.table)
            .groupBy(SHARD)
            .agg(*[F.sum(name).alias(name) for name in metrics])
            .withColumn("rmse", F.sqrt(F.try_divide("squared_error", "n_scored")))
        )
        target.warehouse.replace(target.table, totals, batch.receipt)

    return target.start(
        extract_valid_ratings(entries, SHARD).drop(USER_NAME), write_batch
    )
