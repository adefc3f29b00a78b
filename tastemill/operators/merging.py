"""Idempotent upserts of a new crawl into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import empty_as_null
from tastemill.operators.ingest import rename_user_id_to_name
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import max_row_per_key, with_row_index
from tastemill.schemas import FETCHED_AT, FILE_POS, ITEM, SCORE, USER, USER_NAME
from tastemill.scratch import checkpointed, staged

_URL = "user_url"


def upsert_users(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert a new user file into the user table, using the last row for each user name.

    Existing users keep their ids and have their URL updated. New users get sequential ids in file
    order, starting after the highest existing id. Users absent from the file are unchanged.
    """
    incoming_users = (
        rename_user_id_to_name(source_df)
        .filter(F.col(USER_NAME) != "")
        .select(USER_NAME, FILE_POS, empty_as_null(F.col(_URL)).alias("new_url"))
    )
    latest_users = checkpointed(max_row_per_key(incoming_users, [USER_NAME]))
    url = F.when(F.col(FILE_POS).isNotNull(), F.col("new_url")).otherwise(F.col(_URL))
    updated = lookup(target_df, latest_users, [USER_NAME], "left").withColumn(_URL, url)

    next_id = target_df.agg(F.coalesce(F.max(USER) + 1, F.lit(0))).first()[0]
    new_users = latest_users.join(
        target_df.select(USER_NAME).distinct(), USER_NAME, "anti"
    )
    inserted = with_row_index(new_users, [FILE_POS], "position").select(
        (F.col("position") + next_id).alias(USER),
        USER_NAME,
        F.col("new_url").alias(_URL),
    )
    return updated.select(*target_df.columns).unionByName(
        inserted, allowMissingColumns=True
    )


def upsert_ratings(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert crawled ratings, which must have user ids and `fetched_at`, into the rating table.

    The latest source row for each user-item pair replaces all target rows for that pair, with ties
    broken by highest score. All other target rows are kept, including duplicates.
    """
    incoming_ratings = source_df.select(USER, ITEM, FETCHED_AT, SCORE)
    latest_ratings = staged(
        max_row_per_key(incoming_ratings, [USER, ITEM]).drop(FETCHED_AT)
    )
    unchanged = lookup(
        target_df, latest_ratings.select(USER, ITEM), [USER, ITEM], "anti"
    )
    return unchanged.select(*target_df.columns).unionByName(
        latest_ratings, allowMissingColumns=True
    )
