"""Streaming job that incrementally updates a published factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.models.factorization import MODEL_KEYS, FactorModel, fit_model
from tastemill.models.fold_in import MOMENTS, fold_in_ratings, with_moments
from tastemill.operators.cohort import drop_null_users
from tastemill.operators.indexing import union_by_kind
from tastemill.operators.ingest import extract_valid_ratings, with_min_user_id
from tastemill.operators.joins import prefilter_lookup
from tastemill.schemas import ITEM, SCORE, USER, USER_NAME
from tastemill.scratch import staged
from tastemill.settings import AlsParams
from tastemill.streaming.runner import MicroBatch, StreamTarget, union_with_existing


def refresh_model(
    entries: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    target: StreamTarget,
    als_params: AlsParams | None = None,
    refit: bool = False,
) -> StreamingQuery:
    """Publish a model trained on the stored `ratings`, then fold in each micro-batch.

    A batch re-solves only the factors of its own users and items, including new ones, without
    reading earlier ratings. Each rating updates both its user and its item. Names missing from
    `users` have no id and are skipped.

    Incremental updates slowly drift from a full fit, so streamed ratings are stored in
    `<table>_history`, and `refit` retrains on all ratings at startup. A model saved without moments
    is also refitted. `als_params` configures that fit and defaults to the saved model's parameters.

    Batches are committed atomically, so `FactorModel.load` can read the table at any time.
    """
    warehouse, table = target.warehouse, target.table
    history_table = f"{table}_history"

    saved_model = (
        FactorModel.load(warehouse, table) if warehouse.exists(table) else None
    )
    if refit or saved_model is None or MOMENTS not in saved_model.users.columns:
        train_df = union_with_existing(
            drop_null_users(ratings).select(USER, ITEM, SCORE), warehouse, history_table
        )
        model = fit_model(
            train_df,
            als_params or (saved_model.setting if saved_model else AlsParams()),
        )
        # Copy the history table's commit metadata, since the model now covers the same batches.
        with_moments(model, train_df).save(
            warehouse, table, warehouse.notes(history_table)
        )

    def write_batch(batch: MicroBatch) -> None:
        batch_users = prefilter_lookup(
            users.select(USER_NAME, USER), batch.rows, [USER_NAME]
        )
        new_ratings = staged(
            drop_null_users(with_min_user_id(batch.rows, batch_users)).select(
                USER, ITEM, SCORE
            )
        )
        if not batch.is_in(warehouse, history_table):
            warehouse.append(history_table, new_ratings, batch.receipt)
        updates = union_by_kind(
            *fold_in_ratings(FactorModel.load(warehouse, table), new_ratings)
        )
        warehouse.upsert(table, updates, MODEL_KEYS, batch.receipt)

    return target.start(extract_valid_ratings(entries), write_batch)
