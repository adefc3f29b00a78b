"""Individual ETL steps, for inspecting how each one transforms a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import ingest
from tastemill.operators.ordering import with_row_index
from tastemill.operators.storage import normalize_missing_values
from tastemill.queries._shared import NUMBERED_USERS_CTE, USABLE_ENTRIES_CTE
from tastemill.schemas import FILE_POS, LIST_ENTRY, USER, conform_to_schema
from tastemill.sources.datasets import read_dataset

PROJECT_COLUMNS_SQL = "SELECT user_id, anime_id, score, status FROM rating_dump"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four list entry columns that the load uses, pruning the rest from the scan."""
    return conform_to_schema(
        read_dataset(spark, data_dir, "rating_dump"), LIST_ENTRY, "the rating dump"
    )


FILTER_STATUS_SQL = f"{PROJECT_COLUMNS_SQL} WHERE status = 'completed'"


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries whose status is exactly 'completed'."""
    return project_columns(spark, data_dir).filter(ingest.is_completed())


DROP_MISSING_SQL = f"""{PROJECT_COLUMNS_SQL}
WHERE user_id <> '' AND anime_id IS NOT NULL AND NOT isnan(score) AND status <> ''"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop list entries with a null, empty or NaN value in any of the four loaded columns."""
    return normalize_missing_values(project_columns(spark, data_dir)).dropna()


CAST_SCORE_SQL = (
    f"WITH {USABLE_ENTRIES_CTE} SELECT user_name, anime_id, score FROM usable"
)


def cast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed, scored entries with their scores truncated to integers."""
    return ingest.extract_valid_ratings(read_dataset(spark, data_dir, "rating_dump"))


RENAME_KEY_SQL = "SELECT * RENAME (user_id AS user_name) FROM user_dump"


def rename_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the user file's natural key to `user_name`, freeing `user_id` for the surrogate key."""
    return ingest.rename_user_id_to_name(read_dataset(spark, data_dir, "user_dump"))


SURROGATE_IDS_SQL = f"WITH {NUMBERED_USERS_CTE} SELECT file_pos, user_id FROM numbered"


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate ID to each row position in the user file."""
    positions = read_dataset(spark, data_dir, "user_dump").select(FILE_POS)
    return with_row_index(positions, [FILE_POS], USER)


JOIN_USER_LOOKUP_SQL = f"""WITH {USABLE_ENTRIES_CTE}
SELECT user_id, anime_id, score FROM usable LEFT JOIN stored_users USING (user_name)"""


def join_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the crawled ratings to stored user IDs on user name.

    Unmatched names get a null ID, and duplicate names produce one row per match.
    """
    users = read_dataset(spark, data_dir, "stored_users")
    return ingest.resolve_users(cast_score(spark, data_dir), users)
