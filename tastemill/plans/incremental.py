"""Incremental loads that append to or upsert into existing tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.cohort import drop_null_users
from tastemill.operators.ingest import (
    resolve_users,
    extract_valid_ratings,
    with_min_user_id,
)
from tastemill.operators.joins import lookup
from tastemill.operators.merging import upsert_ratings, upsert_users
from tastemill.operators.ordering import with_row_index
from tastemill.operators.storage import normalize_missing_values
from tastemill.plans.etl import Crawl, read_table
from tastemill.schemas import (
    FETCHED_AT,
    LIST_ENTRY,
    RATINGS,
    SCORE,
    SHARD,
    USER,
    named,
    require_columns,
)
from tastemill.scratch import staged
from tastemill.settings import Settings, TableNames
from tastemill.sources.reports import create_report_df
from tastemill.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)
_STEP = "step"
_LAST_STEP = "last_shard_step"
_STEPS_SUFFIX = "_shard_steps"


def finished_shards(warehouse: Warehouse, table: str) -> DataFrame:
    """Return each `shard` loaded into the table, with the `step` that committed it."""
    metadata = warehouse.notes(table)
    if _LAST_STEP in metadata:
        return warehouse.read(table + _STEPS_SUFFIX).filter(
            F.col(_STEP) <= metadata[_LAST_STEP]
        )
    # Tables written by earlier releases list their shards in the table metadata.
    legacy_shards = [(shard, 0) for shard in metadata.get("finished_shards", [])]
    return create_report_df(
        warehouse.spark, legacy_shards, f"{SHARD} string, {_STEP} long"
    )


def append_shards(
    entries: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
    steps: int,
    stop_after: int | None = None,
) -> DataFrame:
    """Append new shards in at most `steps` commits, and return them with their step numbers.

    The control table `<table>_shard_steps` assigns shards to numbered steps in name order, and each
    step's rows are committed atomically with its number. A run that fails or ends after
    `stop_after` steps can therefore resume without losing or duplicating rows. Only one row per
    step is collected to the driver. Raises `ValueError` if an entry has a null shard.
    """
    last_step = warehouse.notes(table).get(_LAST_STEP, 0)
    committed = finished_shards(warehouse, table)
    pending = _assign_steps(
        entries.select(SHARD).distinct().join(committed, SHARD, "anti"),
        steps,
        last_step,
    )
    shard_ranges = sorted(
        pending.groupBy(_STEP).agg(F.min(SHARD), F.max(SHARD)).collect()
    )
    if shard_ranges:
        warehouse.replace(table + _STEPS_SUFFIX, committed.unionByName(pending))
    for step, first, last in shard_ranges[:stop_after]:
        batch, overlap = (
            df.filter(df[SHARD].between(first, last)) for df in (entries, committed)
        )
        # A shard name range only overlaps committed shards when a shard arrives late.
        if not overlap.isEmpty():
            batch = lookup(batch, overlap.select(SHARD), [SHARD], "anti")
        output_df = transform(batch.select(*map(named, entries.columns)))
        warehouse.append(table, output_df, {_LAST_STEP: step})
        _LOG.info(
            "appended step %d of %d to %s", step - last_step, len(shard_ranges), table
        )
    if not warehouse.exists(table):
        warehouse.append(table, transform(entries.filter(F.lit(False))))
    return finished_shards(warehouse, table).filter(F.col(_STEP) > last_step)


def _assign_steps(shards: DataFrame, steps: int, last_step: int) -> DataFrame:
    """Split the shards into at most `steps` contiguous batches, numbered from `last_step + 1`."""
    ordered = with_row_index(shards, [SHARD], "position")
    n_shards, n_non_null = ordered.agg(F.count("*"), F.count(SHARD)).first()
    if n_non_null < n_shards:
        raise ValueError("every entry must name its shard")
    batch_index = F.floor(F.col("position") / max(1, math.ceil(n_shards / steps)))
    return ordered.select(SHARD, (last_step + 1 + batch_index).alias(_STEP))


def build_load_report(
    warehouse: Warehouse, table: str = TableNames.ratings
) -> DataFrame:
    """Return the row count, null-user count and score sum for each committed shard."""
    shard_stats = (
        warehouse.read(table)
        .groupBy(SHARD)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(USER).isNull()).alias("n_unknown"),
            F.sum(SCORE).alias("score_sum"),
        )
    )
    shards = finished_shards(warehouse, table).select(SHARD)
    return shards.join(shard_stats, SHARD, "left").fillna(0)


def load_rating_shards(
    entries: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    table: str = TableNames.ratings,
    steps: int = 4,
    stop_after: int | None = None,
) -> list[str]:
    """Load ratings with one commit per step, recording the source `shard` on every row."""

    def transform_batch(batch: DataFrame) -> DataFrame:
        return resolve_users(extract_valid_ratings(batch, SHARD), users)

    return append_shards(entries, transform_batch, warehouse, table, steps, stop_after)


def archive_shards(
    entries: DataFrame,
    columns: Sequence[str],
    warehouse: Warehouse,
    table: str,
    steps: int = 4,
) -> list[str]:
    """Append the given columns of all entries, unfiltered, with empty strings and NaN as null."""
    return append_shards(
        entries,
        lambda batch: normalize_missing_values(batch.select(*columns)),
        warehouse,
        table,
        steps,
    )


def merge_user_file(
    incoming_users: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> None:
    """Upsert a user file into the user table, preserving existing ids."""
    table = settings.tables.users
    roles = settings.columns
    merged = upsert_users(read_table(warehouse, table, roles), incoming_users)
    warehouse.replace(table, roles.to_stored(merged))


def merge_crawl(
    entries: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
) -> None:
    """Upsert a crawl into the rating table, keeping the latest score per (user, item) pair.

    Valid entries whose user name matches no user overwrite the `<table>_unmatched` table.
    """
    table = settings.tables.ratings
    roles = settings.columns
    existing = read_table(warehouse, table, roles)
    incoming = staged(
        with_min_user_id(extract_valid_ratings(entries, FETCHED_AT, SHARD), users)
    )
    unmatched = incoming.filter(F.col(USER).isNull()).drop(USER)
    warehouse.replace(f"{table}_unmatched", roles.to_stored(unmatched))
    merged = upsert_ratings(existing, drop_null_users(incoming))
    warehouse.replace(table, roles.to_stored(merged), warehouse.notes(table))


def merge_users_and_ratings(
    crawl: Crawl, warehouse: Warehouse, settings: Settings = Settings()
) -> None:
    """Upsert a crawl's users and then its ratings. Both must use the standard column names.

    The rating table and the entries are validated before the user table is modified.
    """
    tables, roles = settings.tables, settings.columns
    require_columns(
        read_table(warehouse, tables.ratings, roles), RATINGS.names, tables.ratings
    )
    require_columns(
        crawl.entries, [*LIST_ENTRY.names, FETCHED_AT, SHARD], "the rating input"
    )
    merge_user_file(crawl.users, warehouse, settings)
    merge_crawl(
        crawl.entries, read_table(warehouse, tables.users, roles), warehouse, settings
    )
