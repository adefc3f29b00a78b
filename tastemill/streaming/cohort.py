"""Streaming job that incrementally updates the filtered training table."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.draws import in_sample
from tastemill.operators.cohort import (
    NUM_ITEMS,
    POPULARITY,
    item_counts,
    explode_member_ratings,
    build_members_table,
    popularity_order,
    user_counts,
)
from tastemill.operators.ingest import resolve_users, extract_valid_ratings
from tastemill.operators.joins import lookup, prefilter_lookup
from tastemill.schemas import ITEM, USER, USER_NAME
from tastemill.scratch import checkpointed, staged
from tastemill.settings import COMPACT_COHORT, CohortRule
from tastemill.streaming.runner import MicroBatch, StreamTarget, union_with_existing

_MEMBERS_BASIS_KEY = "members_basis"


def refresh_cohort(
    entries: DataFrame,
    users: DataFrame,
    target: StreamTarget,
    rule: CohortRule = COMPACT_COHORT,
) -> StreamingQuery:
    """Maintain the cohort over all ratings received, as item and user membership changes.

    The table has one row per user; `get_cohort_rows` expands it into ratings. While the rule and
    the popular items are unchanged, a batch upserts only its own users without reading history.
    A newly popular item needs its earlier ratings backfilled, so all ratings are stored in
    `<table>_history` for rebuilding the table. Running counts are stored in `<table>_popularity`.
    """
    warehouse, table = target.warehouse, target.table
    history_table = f"{table}_history"
    popularity_table = f"{table}_popularity"

    def update_state_tables(batch: MicroBatch, ratings: DataFrame) -> None:
        if not batch.is_in(warehouse, history_table):
            warehouse.append(history_table, ratings, batch.receipt)
        if not batch.is_in(warehouse, popularity_table):
            counts = union_with_existing(
                item_counts(ratings), warehouse, popularity_table
            )
            totals = counts.groupBy(ITEM).agg(F.sum(POPULARITY).alias(POPULARITY))
            warehouse.replace(popularity_table, totals, batch.receipt)

    def write_batch(batch: MicroBatch) -> None:
        batch_users = prefilter_lookup(
            users.select(USER_NAME, USER), batch.rows, [USER_NAME]
        )
        ratings = staged(resolve_users(batch.rows, batch_users, on_unknown="drop"))
        update_state_tables(batch, ratings)
        by_popularity = warehouse.read(popularity_table).orderBy(popularity_order())
        top_items = checkpointed(by_popularity.limit(rule.top_popular))
        fingerprint = {
            **asdict(rule),
            "titles": top_items.agg(F.bit_xor(F.xxhash64(ITEM))).first()[0],
        }
        if warehouse.notes(table).get(_MEMBERS_BASIS_KEY) == fingerprint:
            updates = _build_member_updates(
                warehouse.read(table),
                _candidate_ratings(ratings, top_items, rule),
                rule,
            )
            warehouse.upsert(table, updates, [USER], batch.receipt)
        else:
            candidates = _candidate_ratings(
                warehouse.read(history_table), top_items, rule
            )
            members = build_members_table(
                candidates, checkpointed(user_counts(candidates)), rule
            )
            warehouse.replace(
                table,
                members,
                {**batch.receipt, _MEMBERS_BASIS_KEY: fingerprint},
                [USER],
            )

    return target.start(extract_valid_ratings(entries), write_batch)


def _candidate_ratings(
    ratings: DataFrame, top_items: DataFrame, rule: CohortRule
) -> DataFrame:
    """Filter ratings to sampled users and, if the rule sets a limit, the most popular items."""
    sampled = ratings.filter(in_sample([USER], rule.sample_percent, rule.seed))
    return (
        lookup(sampled, top_items, [ITEM], "semi", rule.top_popular)
        if rule.top_popular
        else sampled
    )


def _build_member_updates(
    members: DataFrame, new_ratings: DataFrame, rule: CohortRule
) -> DataFrame:
    """Build updated rows for users with new ratings. The upsert keeps the higher-count row."""
    new_counts = checkpointed(user_counts(new_ratings))
    existing = checkpointed(lookup(members, new_counts.select(USER), [USER], "semi"))
    counts = new_counts.union(existing.select(USER, NUM_ITEMS))
    totals = checkpointed(counts.groupBy(USER).agg(F.sum(NUM_ITEMS).alias(NUM_ITEMS)))
    return build_members_table(
        new_ratings.unionByName(explode_member_ratings(existing).drop(NUM_ITEMS)),
        totals,
        rule,
    )
