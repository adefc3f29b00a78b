"""Streaming jobs that maintain the ratings and list entries tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.ingest import (
    rename_user_id_to_name,
    resolve_users,
    extract_valid_ratings,
)
from tastemill.operators.joins import prefilter_lookup
from tastemill.operators.ordering import max_row_per_key
from tastemill.operators.storage import normalize_missing_values
from tastemill.schemas import FETCHED_AT, ITEM, SCORE, SHARD, STATUS, USER, USER_NAME
from tastemill.settings import ColumnRoles
from tastemill.streaming.runner import MicroBatch, StreamTarget


def append_ratings(
    entries: DataFrame,
    users: DataFrame,
    target: StreamTarget,
    roles: ColumnRoles = ColumnRoles(),
) -> StreamingQuery:
    """Clean incoming entries, resolve user names to ids from `users`, and append the ratings.

    Each rating records its `shard`, unless the table came from a full load and has no such column.
    """
    warehouse, table = target.warehouse, target.table
    columns = [SHARD, USER, ITEM, SCORE]
    if warehouse.exists(table) and SHARD not in warehouse.read(table).columns:
        columns.remove(SHARD)

    def write_batch(batch: MicroBatch) -> None:
        batch_users = prefilter_lookup(
            users.select(USER_NAME, USER), batch.rows, [USER_NAME]
        )
        ratings = resolve_users(batch.rows, batch_users).select(*columns)
        warehouse.append(table, roles.to_stored(ratings), batch.receipt)

    return target.start(extract_valid_ratings(entries, SHARD), write_batch)


def track_latest_entries(entries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert the latest score and status per (user name, item), including late-arriving rows.

    Keeps the latest fetch, breaking ties by higher score and then greater status. The result is
    independent of arrival order, so the table is the only state and no watermark drops late rows.
    """
    keys = [USER_NAME, ITEM]
    versions = normalize_missing_values(
        rename_user_id_to_name(entries).select(*keys, FETCHED_AT, SCORE, STATUS)
    )

    def write_batch(batch: MicroBatch) -> None:
        latest = max_row_per_key(batch.rows, keys)
        target.warehouse.upsert(target.table, latest, keys, batch.receipt)

    return target.start(versions.dropna(subset=keys), write_batch)
