"""Data quality reports on a crawl and on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import audits
from tastemill.queries._shared import (
    HAS_VALUES_PREDICATE,
    KNOWN_RATINGS_CTE,
    NUMBERED_USERS_CTE,
    USABLE_ENTRIES_CTE,
    read_known_user_ratings,
)
from tastemill.sources.datasets import read_dataset

RATING_LOAD_AUDIT_SQL = f"""WITH judged AS (
    SELECT shard, n_matches,
           CASE WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
                WHEN ({HAS_VALUES_PREDICATE}) IS NOT true THEN 'missing_value'
                WHEN n_matches IS NULL THEN 'unknown_user'
                WHEN n_matches > 1 THEN 'ambiguous_user' ELSE 'matched' END AS outcome
    FROM rating_dump
    LEFT JOIN (SELECT user_id, count(*) AS n_matches FROM user_dump GROUP BY ALL) USING (user_id))
SELECT shard, outcome, count(*) AS n_rows,
       sum(CASE WHEN outcome IN ('not_completed', 'missing_value') THEN 0
                ELSE coalesce(n_matches, 1) END)::BIGINT AS n_loaded
FROM judged GROUP BY shard, outcome"""


def rating_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every shard row by its drop reason or by how its user name resolves.

    Per shard and `outcome`, `n_rows` counts input entries and `n_loaded` counts the resulting
    ratings. This reconciles the crawl's row count with the rating table's.
    """
    entries = read_dataset(spark, data_dir, "rating_dump")
    return audits.summarize_load_outcomes(
        entries, read_dataset(spark, data_dir, "user_dump")
    )


UNRESOLVED_NAMES_SQL = f"""WITH {USABLE_ENTRIES_CTE},
raters AS (
    SELECT user_name, count(*) AS n_ratings, count(DISTINCT shard) AS n_shards
    FROM usable GROUP BY user_name)
SELECT user_name, count(file_pos) AS n_matches, n_ratings, n_shards
FROM raters LEFT JOIN user_dump ON user_name = user_id GROUP BY ALL HAVING n_matches <> 1"""


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names matching zero or multiple users, whose ratings are orphaned or duplicated on load.

    `n_matches` is the number of users with the name. `n_ratings` and `n_shards` count the affected
    ratings and shards.
    """
    entries = read_dataset(spark, data_dir, "rating_dump")
    return audits.find_unresolved_names(
        entries, read_dataset(spark, data_dir, "user_dump")
    )


CATALOG_COVERAGE_SQL = """
SELECT anime_id, count(*) FILTER (listed) AS n_catalog_rows,
       count(*) FILTER (NOT listed) AS n_ratings,
       CASE WHEN n_catalog_rows = 0 THEN 'not_in_catalog'
            WHEN n_catalog_rows > 1 THEN 'listed_twice'
            WHEN n_ratings = 0 THEN 'unrated' ELSE 'ok' END AS state
FROM (SELECT anime_id, true AS listed FROM anime_dump
      UNION ALL SELECT anime_id, false FROM stored_ratings)
WHERE anime_id IS NOT NULL GROUP BY anime_id"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog with the ratings and flag missing, duplicate and unrated items."""
    catalog = read_dataset(spark, data_dir, "anime_dump")
    return audits.audit_catalog_coverage(
        catalog, read_dataset(spark, data_dir, "stored_ratings")
    )


REPEATED_RATINGS_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT user_id, anime_id, count(*) AS n_rows, count(DISTINCT score) AS n_scores,
       min(score) AS min_score, max(score) AS max_score
FROM known GROUP BY user_id, anime_id HAVING n_rows > 1"""


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (user, item) pairs, which inflate item popularity and user activity counts.

    `n_scores`, `min_score` and `max_score` distinguish exact duplicates from changed scores.
    """
    return audits.find_duplicate_pairs(read_known_user_ratings(spark, data_dir))


PROFILE_COUNT_GAPS_SQL = """WITH found AS (
    SELECT user_id, count(DISTINCT anime_id) AS n FROM rating_dump
    WHERE status = 'completed' GROUP BY user_id)
SELECT file_pos, user_id AS user_name, num_completed, coalesce(n, 0) AS n_found,
       num_completed - n_found AS gap
FROM user_dump LEFT JOIN found USING (user_id) WHERE user_id <> '' AND num_completed IS NOT NULL"""


def profile_count_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check crawl completeness by comparing each profile's completed count with its entries.

    Completed entries are counted by distinct item, with or without a score. A positive `gap` means
    that the crawl missed some items.
    """
    users = read_dataset(spark, data_dir, "user_dump")
    return audits.reconcile_completed_counts(
        users, read_dataset(spark, data_dir, "rating_dump")
    )


USER_ID_DRIFT_SQL = f"""WITH {NUMBERED_USERS_CTE}
SELECT user_name, min(stored_id) AS old_id, min(reloaded_id) AS new_id,
       CASE WHEN old_id IS NULL THEN 'new' WHEN new_id IS NULL THEN 'gone'
            WHEN old_id = new_id THEN 'same' ELSE 'moved' END AS state
FROM (SELECT user_name, user_id AS stored_id FROM stored_users
      UNION ALL BY NAME SELECT user_name, user_id AS reloaded_id FROM numbered)
WHERE user_name <> '' GROUP BY user_name"""


def user_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which surrogate ids a full reload would change.

    Stored ratings and models depend on these ids. Each name is labelled 'same', 'moved', 'new' or
    'gone'. When several users share a name, the lowest id is compared.
    """
    stored_users = read_dataset(spark, data_dir, "stored_users")
    return audits.detect_id_drift(
        stored_users, read_dataset(spark, data_dir, "user_dump")
    )
