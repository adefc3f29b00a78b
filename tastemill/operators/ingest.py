"""Ingestion of crawled data: cleaning list entries and resolving user names to ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scores import fits_int
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import with_row_index
from tastemill.schemas import FILE_POS, ITEM, SCORE, STATUS, USER, USER_NAME
from tastemill.scratch import checkpointed
from tastemill.settings import UNKNOWN_USER_POLICIES

COMPLETED = "completed"
PLANNED = "plan_to_watch"


def is_completed() -> Column:
    """Check whether a list entry's status is exactly 'completed'."""
    return F.col(STATUS) == COMPLETED


def has_values() -> Column:
    """Check whether a list entry has a user, a title and a score that fits in an int."""
    return (F.col(USER) != "") & F.col(ITEM).isNotNull() & fits_int(F.col(SCORE))


def is_valid_rating() -> Column:
    """Check whether an entry is a valid rating. Like its operands, may be null instead of false."""
    return is_completed() & has_values()


def rename_user_id_to_name(raw_df: DataFrame) -> DataFrame:
    """Rename the raw `user_id` (really a name) to `user_name`, freeing it for the surrogate id."""
    return raw_df.withColumnRenamed(USER, USER_NAME)


def extract_valid_ratings(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `user_name`, title, truncated score and `extra_cols` from the valid entries."""
    return rename_user_id_to_name(entries.filter(is_valid_rating())).select(
        USER_NAME, ITEM, F.col(SCORE).try_cast("int").alias(SCORE), *extra_cols
    )


def assign_user_ids(raw_users: DataFrame) -> DataFrame:
    """Assign each row of the user file a sequential surrogate id from 0, in `file_pos` order.

    Rows with a missing or duplicate name get their own ids too.
    """
    users = rename_user_id_to_name(raw_users)
    columns = [column for column in users.columns if column != FILE_POS]
    return with_row_index(users, [FILE_POS], USER).select(USER, *columns)


def get_min_user_ids(users: DataFrame) -> DataFrame:
    """Return the minimum user id for each non-empty `user_name`."""
    return (
        users.filter(F.col(USER_NAME) != "")
        .groupBy(USER_NAME)
        .agg(F.min(USER).alias(USER))
    )


def with_min_user_id(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the minimum user id matching each row's `user_name`, or null. Preserves the row count."""
    return lookup(df, checkpointed(get_min_user_ids(users)), [USER_NAME], "left")


def resolve_users(
    ratings: DataFrame, users: DataFrame, on_unknown: str = "keep"
) -> DataFrame:
    """Replace `user_name` with `user_id`, emitting one row per user with that exact name.

    Depending on `on_unknown`, unmatched ratings are kept with a null id, dropped, or fail the job.
    """
    if on_unknown not in UNKNOWN_USER_POLICIES:
        raise ValueError(
            f"on_unknown must be one of {UNKNOWN_USER_POLICIES}, got {on_unknown!r}"
        )
    how = "inner" if on_unknown == "drop" else "left"
    user_id = F.col(USER)
    if on_unknown == "error":
        user_id = F.coalesce(
            user_id, F.raise_error(F.concat(F.lit("unknown user "), USER_NAME))
        )
    return lookup(ratings, users.select(USER_NAME, USER), [USER_NAME], how).select(
        *[
            user_id.alias(USER) if column == USER_NAME else column
            for column in ratings.columns
        ]
    )
