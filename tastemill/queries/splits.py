"""Model input preparation: per-user holdout splits, cross-validation folds and dense indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions import scores
from tastemill.operators import splits
from tastemill.operators.cohort import NUM_ITEMS, user_counts
from tastemill.operators.indexing import IdDictionary, MatrixIndex, union_by_kind
from tastemill.operators.ingest import rename_user_id_to_name
from tastemill.plans.training import prepare_interactions, with_indexes
from tastemill.queries._shared import (
    KNOWN_RATINGS_CTE,
    cohort_cte,
    holdout_ctes,
    read_known_user_ratings,
    split_cohort,
)
from tastemill.schemas import ITEM, ITEM_INDEX, SCORE, USER, USER_NAME
from tastemill.settings import COMPACT_COHORT, CohortRule, ColumnRoles, Training
from tastemill.sources.datasets import read_dataset


def _index_mapping_sql(source: str, column: str) -> str:
    return f"""(
    SELECT {column}, count(*) AS n_rows,
           (row_number() OVER (ORDER BY count(*) DESC, {column}::VARCHAR) - 1)::INT AS dense_index
    FROM {source} GROUP BY {column})"""


HOLDOUT_SPLIT_SQL = (
    f"WITH {KNOWN_RATINGS_CTE}, {holdout_ctes('known')} SELECT * FROM labelled"
)


def holdout_split(
    spark: SparkSession, data_dir: str, test_ratio: float = Training.test_ratio
) -> DataFrame:
    """Label each rating as train or test, holding out each user's highest item ids (default 20%).

    The output includes `item_rank` and `num_items`, which determine the label. Duplicate
    (user, item) pairs stay in the same split. At the default ratio, users with fewer than five
    ratings have no test rows. Use `Holdout` to get the train and test sets separately.
    """
    return splits.split_train_test(
        read_dataset(spark, data_dir, "stored_ratings"), test_ratio
    ).rows


HOLDOUT_LABEL_SQL = f"""WITH {KNOWN_RATINGS_CTE}, {cohort_cte("known", 100, 5, 100)}, {holdout_ctes("cohort")}
SELECT user_id, anime_id, score, split FROM labelled"""


def holdout_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact cohort with the train/test labels used for tuning."""
    labelled_df = split_cohort(spark, data_dir, COMPACT_COHORT).rows
    return labelled_df.select(USER, ITEM, SCORE, splits.SPLIT)


HOLDOUT_QUOTA_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT user_id, count(*) AS num_items, count(*) // 5 AS quota FROM known GROUP BY user_id"""


def holdout_quota(
    spark: SparkSession, data_dir: str, test_ratio: float = Training.test_ratio
) -> DataFrame:
    """Return each user's rating count and target number of holdout ratings."""
    counts_df = user_counts(read_known_user_ratings(spark, data_dir))
    return counts_df.withColumn(
        "quota", scores.holdout_count(F.col(NUM_ITEMS), test_ratio)
    )


WINDOW_ITEM_RANK_SQL = (
    f"SELECT user_id, anime_id, score, item_rank FROM ({HOLDOUT_SPLIT_SQL})"
)


def window_item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's ratings by item id in descending order."""
    return splits.with_item_rank(read_known_user_ratings(spark, data_dir)).drop(
        NUM_ITEMS
    )


HOLDOUT_SPLIT_INDEXED_SQL = f"""
WITH {KNOWN_RATINGS_CTE}, {cohort_cte("known", 500, 5, 10000)}, {holdout_ctes("cohort")}
SELECT user_id, anime_id, score,
       users.dense_index AS user_index, items.dense_index AS item_index, split
FROM labelled
JOIN {_index_mapping_sql("cohort", "user_id")} users USING (user_id)
JOIN {_index_mapping_sql("cohort", "anime_id")} items USING (anime_id)"""


def holdout_split_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the default cohort per user and add dense indexes shared by train and test.

    Index 0 is the most frequent user or item in the full cohort.
    """
    holdout, _ = with_indexes(split_cohort(spark, data_dir, CohortRule()))
    return holdout.rows


PREPARE_ANY_RATINGS_SQL = f"""WITH stored_ratings AS (
    SELECT l_orderkey AS user_id, l_partkey AS anime_id, l_quantity AS score FROM lineitem
    WHERE l_partkey IS NOT NULL AND NOT isnan(l_quantity)),
{KNOWN_RATINGS_CTE}, {cohort_cte("known", 0, 5, 10000)}, {holdout_ctes("cohort")}
SELECT user_id AS l_orderkey, anime_id AS l_partkey, score AS l_quantity,
       users.dense_index AS basket_index, items.dense_index AS part_index, split
FROM labelled
JOIN {_index_mapping_sql("cohort", "user_id")} users USING (user_id)
JOIN {_index_mapping_sql("cohort", "anime_id")} items USING (anime_id)"""


def prepare_any_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, index and split order lines into train and test, treating each order as a user.

    Demonstrates `prepare_interactions` on a table unrelated to the crawled data.
    """
    roles = ColumnRoles(
        "l_orderkey", "l_partkey", "l_quantity", "basket_index", "part_index"
    )
    order_lines_df = read_dataset(spark, data_dir, "lineitem")
    return prepare_interactions(order_lines_df, roles, CohortRule(top_popular=0)).rows


HOLDOUT_COLD_START_SQL = f"""WITH {KNOWN_RATINGS_CTE}, {holdout_ctes("known")}
SELECT anime_id, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       count(*) FILTER (split = 'test' AND warm) AS n_scored,
       count(*) FILTER (split = 'test' AND NOT warm) AS n_dropped
FROM (SELECT *, user_id IN (SELECT user_id FROM train)
                AND anime_id IN (SELECT anime_id FROM train) AS warm FROM labelled)
GROUP BY anime_id HAVING n_test > 0"""


def holdout_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per item, the cold-start test ratings that are excluded from model evaluation.

    A test row is dropped if its user or item is missing from the training set. No model is fitted.
    """
    holdout = splits.split_train_test(read_dataset(spark, data_dir, "stored_ratings"))
    return splits.cold_start_report(holdout.stored())


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to one of three reproducible random folds.

    Folds are assigned per (user, item) pair, so duplicate rows cannot leak between the training
    and validation sets.
    """
    return splits.with_fold(read_known_user_ratings(spark, data_dir))


INDEX_IDS_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT 'user' AS kind, user_id AS id, n_rows, dense_index FROM {_index_mapping_sql("known", "user_id")}
UNION ALL SELECT 'item', * FROM {_index_mapping_sql("known", "anime_id")}"""


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings from user and item ids to dense indexes, most frequent id first.

    Ties are broken by comparing ids as strings (10 before 9), as in MLlib's `StringIndexer`.
    """
    index = MatrixIndex.fit(read_known_user_ratings(spark, data_dir))
    return union_by_kind(index.users.table, index.items.table)


INDEX_UNSEEN_IDS_SQL = f"""WITH {KNOWN_RATINGS_CTE}, titles AS {_index_mapping_sql("known", "anime_id")}
SELECT user_id AS user_name, anime_id,
       coalesce(dense_index, (SELECT count(*) FROM titles))::INT AS item_index
FROM rating_dump LEFT JOIN titles USING (anime_id)"""


def index_unseen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a new crawl using the item mapping fitted on the stored ratings.

    Unseen items share one index, equal to the mapping size. Entries are kept regardless of status.
    """
    item_mapping = IdDictionary.fit(read_known_user_ratings(spark, data_dir), ITEM)
    entries_df = rename_user_id_to_name(
        read_dataset(spark, data_dir, "rating_dump")
    ).select(USER_NAME, ITEM)
    return item_mapping.apply(entries_df, ITEM_INDEX)
