"""Title popularity, user activity and cohort selection."""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions import scores
from tastemill.functions.draws import in_sample
from tastemill.operators import cohort
from tastemill.operators.catalog import with_title
from tastemill.operators.k_core import k_core
from tastemill.operators.ordering import with_row_index
from tastemill.queries._shared import (
    KNOWN_RATINGS_CTE,
    cohort_cte,
    read_known_user_ratings,
)
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.settings import COMPACT_COHORT, DEFAULT_SEED, CohortRule, TableNames
from tastemill.sources.datasets import read_dataset
from tastemill.sources.warehouse import Warehouse

SAMPLED_COHORT = replace(COMPACT_COHORT, sample_percent=1.0)
# Threshold grid to compare: popularity cutoff, minimum and maximum ratings per user.
SWEEP_RULES = tuple(
    CohortRule(*values)
    for values in itertools.product((0, 100, 500), (5, 20), (100, 10_000))
)

COHORT_FILTER_SQL = f"WITH {KNOWN_RATINGS_CTE}, {cohort_cte('known', 500, 5, 10000)} SELECT * FROM cohort"


def cohort_filter(
    spark: SparkSession, data_dir: str, rule: CohortRule = CohortRule()
) -> DataFrame:
    """Select ratings of the 500 most-rated titles from users with 5 to 10,000 such ratings.

    This submatrix is dense enough to train on. Each row includes `popularity`, counted over all
    users, and `num_items`, counted over the selected titles. Neither is recomputed afterwards.
    """
    return cohort.select_cohort(read_dataset(spark, data_dir, "stored_ratings"), rule)


COHORT_COUNT_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT anime_id) AS n_items
FROM ({COHORT_FILTER_SQL})"""


def cohort_count(
    spark: SparkSession, data_dir: str, rule: CohortRule = CohortRule()
) -> DataFrame:
    """Count the rows, distinct users and distinct titles in the cohort."""
    return cohort.matrix_size(cohort_filter(spark, data_dir, rule))


def cohort_sampled(
    spark: SparkSession, data_dir: str, rule: CohortRule = SAMPLED_COHORT
) -> DataFrame:
    """Write and return the compact cohort for a deterministic 1% sample of users.

    Sampled users keep all their rows, and titles are ranked before sampling. The result is
    therefore an exact subset of the full cohort, suitable for experiments.
    """
    ratings = read_dataset(spark, data_dir, "stored_ratings")
    warehouse = Warehouse.scratch(spark)
    table = TableNames().cohort
    warehouse.replace(table, cohort.build_cohort_table(ratings, rule))
    return warehouse.read(table)


COHORT_THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""(WITH {KNOWN_RATINGS_CTE}, {cohort_cte("known", rule.top_popular, rule.min_items, rule.max_items)}
    SELECT {rule.top_popular} AS top_popular, {rule.min_items} AS min_items,
           {rule.max_items} AS max_items, count(*) AS n_rows,
           count(DISTINCT user_id) AS n_users, count(DISTINCT anime_id) AS n_items,
           count(DISTINCT (user_id, anime_id)) / nullif(n_users * n_items, 0) AS density
    FROM cohort)"""
    for rule in SWEEP_RULES
)


def cohort_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort size and matrix density over a grid of popularity cutoffs and activity bands.

    `density` is the fraction of (user, title) cells that have a rating. It shows how a stricter
    rule trades row count for density.
    """
    return cohort.compare_rules(
        read_dataset(spark, data_dir, "stored_ratings"), SWEEP_RULES
    )


_DEGREES = "count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY anime_id)"
COHORT_K_CORE_SQL = f"""WITH RECURSIVE {KNOWN_RATINGS_CTE},
pruned(step, user_id, anime_id, user_degree, item_degree) AS (
    SELECT 0, user_id, anime_id, {_DEGREES} FROM (SELECT DISTINCT user_id, anime_id FROM known)
    UNION ALL
    SELECT step + 1, user_id, anime_id, {_DEGREES}
    FROM (SELECT *, min(least(user_degree, item_degree)) OVER () AS lowest FROM pruned)
    WHERE lowest < 5 AND least(user_degree, item_degree) >= 5),
core AS (
    SELECT * FROM pruned QUALIFY min(least(user_degree, item_degree)) OVER (PARTITION BY step) >= 5)
SELECT user_id, anime_id, score, user_degree, item_degree
FROM known JOIN core USING (user_id, anime_id)"""


def cohort_k_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Filter ratings to the k-core, where every user and title has at least `k` distinct neighbours.

    A single filter pass cannot guarantee this, since dropping users lowers title degrees.
    `user_degree` and `item_degree` are the degrees after pruning.
    """
    return k_core(read_known_user_ratings(spark, data_dir), k)


ITEM_POPULARITY_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT anime_id, popularity, row_number() OVER ranking AS place,
       sum(popularity) OVER ranking / sum(popularity) OVER () AS cumulative_share
FROM (SELECT anime_id, count(*) AS popularity FROM known GROUP BY anime_id)
WINDOW ranking AS (ORDER BY popularity DESC, anime_id)"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts per title and the share of all ratings that each top-K cutoff retains.

    Use `cumulative_share` at `place` K to choose a cohort's `top_popular`.
    """
    return cohort.popularity_curve(read_known_user_ratings(spark, data_dir))


TOP_K_ITEMS_SQL = f"""
SELECT place::INT AS place, anime_id, popularity, min(nullif(title, '')) AS title
FROM ({ITEM_POPULARITY_SQL}) LEFT JOIN anime_dump USING (anime_id)
WHERE place <= 100 GROUP BY ALL"""


def top_k_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` most-rated titles with their catalog names."""
    ratings = read_known_user_ratings(spark, data_dir)
    top_items = cohort.top_items(ratings, k).select("place", ITEM, cohort.POPULARITY)
    return with_title(top_items, read_dataset(spark, data_dir, "anime_dump"))


JOIN_TOP_ITEMS_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT user_id, anime_id, score, popularity
FROM known JOIN ({ITEM_POPULARITY_SQL}) USING (anime_id) WHERE place <= 500"""


def join_top_items(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Filter ratings to the `k` most-rated titles and add each title's popularity."""
    return cohort.filter_popular_items(read_known_user_ratings(spark, data_dir), k)


SEMI_JOIN_TOP_ITEMS_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT * FROM known
WHERE anime_id IN (SELECT anime_id FROM ({ITEM_POPULARITY_SQL}) WHERE place <= 100)"""


def semi_join_top_items(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Filter ratings to the `k` most-rated titles without adding columns."""
    return cohort.filter_popular_items(
        read_known_user_ratings(spark, data_dir), k, with_count=False
    )


USER_ACTIVITY_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT user_id, count(*) AS n_completed,
       CASE WHEN count(*) < 5 THEN 'below' WHEN count(*) > 100 THEN 'above'
            ELSE 'inside' END AS band
FROM known GROUP BY user_id"""


def user_activity(
    spark: SparkSession, data_dir: str, rule: CohortRule = COMPACT_COHORT
) -> DataFrame:
    """Count each user's ratings and label the count as below, inside or above the activity band."""
    rating_count = F.col(cohort.NUM_ITEMS)
    return cohort.user_counts(read_known_user_ratings(spark, data_dir)).select(
        USER,
        rating_count.alias("n_completed"),
        scores.activity_band(rating_count, rule.min_items, rule.max_items).alias(
            "band"
        ),
    )


WINDOW_USER_COUNT_SQL = f"""WITH {KNOWN_RATINGS_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id) AS num_items FROM known"""


def window_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the per-user rating count to every rating."""
    return cohort.filter_active_users(read_known_user_ratings(spark, data_dir))


ACTIVITY_BAND_SQL = f"{WINDOW_USER_COUNT_SQL} QUALIFY num_items BETWEEN 5 AND 100"


def activity_band(
    spark: SparkSession, data_dir: str, rule: CohortRule = COMPACT_COHORT
) -> DataFrame:
    """Filter ratings to users with 5 to 100 ratings across all titles."""
    return cohort.filter_active_users(
        read_known_user_ratings(spark, data_dir), rule.min_items, rule.max_items
    )


def sample_percent(
    spark: SparkSession, data_dir: str, percent: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for a deterministic sample of (user, title) pairs, 1% by default.

    The same seed selects the same pairs from any copy of the table, and a larger percentage yields
    a superset of a smaller one.
    """
    ratings = read_dataset(spark, data_dir, "stored_ratings")
    return ratings.filter(in_sample([USER, ITEM], percent, seed))


SORT_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, anime_id, score) - 1 AS row_no, *
FROM stored_ratings ORDER BY row_no"""


def sort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full ratings table by user, title and score, and add a row index."""
    sort_keys = [USER, ITEM, SCORE]
    ratings = read_dataset(spark, data_dir, "stored_ratings")
    return with_row_index(ratings, sort_keys, "row_no").select("row_no", *sort_keys)
