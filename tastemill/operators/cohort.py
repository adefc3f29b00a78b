"""Training cohort selection by title popularity and user activity.

Counts are aggregated and joined back rather than computed over a window, so no task has to hold
all rows of a very active user or a very popular title.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import in_sample
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import top_n_rows, with_running_totals
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import checkpointed, staged
from tastemill.settings import CohortRule

POPULARITY = "popularity"
NUM_ITEMS = "num_items"

_IN_BAND = "in_band"
_RATINGS = "ratings"


def drop_null_users(ratings: DataFrame) -> DataFrame:
    """Drop ratings with a null user id, whose user name was unmatched at load time."""
    return ratings.filter(F.col(USER).isNotNull())


def popularity_order() -> list[Column]:
    """Return the standard title sort order. The id breaks ties to keep cutoffs deterministic."""
    return [F.desc(POPULARITY), F.asc(ITEM)]


def item_counts(ratings: DataFrame) -> DataFrame:
    """Count rows (not distinct users) per title as `popularity`."""
    return ratings.groupBy(ITEM).agg(F.count("*").alias(POPULARITY))


def user_counts(ratings: DataFrame) -> DataFrame:
    """Count rows (not distinct titles) per user as `num_items`."""
    return ratings.groupBy(USER).agg(F.count("*").alias(NUM_ITEMS))


def top_items(ratings: DataFrame, k: int) -> DataFrame:
    """Return the `k` most-rated titles with `popularity` and `place`."""
    return top_n_rows(item_counts(ratings), popularity_order(), k)


def popularity_curve(ratings: DataFrame) -> DataFrame:
    """Return each title's rank (`place`) and the `cumulative_share` of rows up to that rank."""
    weights = {"place": F.lit(1), "covered": F.col(POPULARITY)}
    running_totals = with_running_totals(
        item_counts(ratings), popularity_order(), weights
    )
    share = F.col("covered") / F.col("covered_total")
    return running_totals.select(
        ITEM, POPULARITY, "place", share.alias("cumulative_share")
    )


def filter_popular_items(
    ratings: DataFrame, k: int, with_count: bool = True
) -> DataFrame:
    """Filter to the `k` most-rated titles, optionally adding `popularity`. No-op if `k` is 0."""
    if not k:
        return ratings
    top_df = checkpointed(top_items(ratings, k).drop("place"))
    if not with_count:
        return lookup(ratings, top_df, [ITEM], "semi", max_rows=k).select(
            *ratings.columns
        )
    return lookup(ratings, top_df, [ITEM], max_rows=k).select(
        *ratings.columns, POPULARITY
    )


def filter_active_users(
    ratings: DataFrame, min_items: int = 1, max_items: int | None = None
) -> DataFrame:
    """Filter to users with `min_items` to `max_items` rows, adding the count as `num_items`.

    Users outside the range are dropped, not truncated. Without bounds this only adds the count.
    """
    users = user_counts(ratings).filter(F.col(NUM_ITEMS) >= min_items)
    if max_items is not None:
        users = users.filter(F.col(NUM_ITEMS) <= max_items)
    return lookup(ratings, checkpointed(users), [USER]).select(
        *ratings.columns, NUM_ITEMS
    )


def select_cohort(ratings: DataFrame, rule: CohortRule = CohortRule()) -> DataFrame:
    """Apply the rule once, adding `num_items` and, unless all titles are kept, `popularity`.

    Popularity is counted before sampling, and activity after the popularity filter. Sampling is by
    user, because row-level sampling would push most users below `min_items`.
    """
    popular = filter_popular_items(drop_null_users(ratings), rule.top_popular)
    sampled = popular.filter(in_sample([USER], rule.sample_percent, rule.seed))
    return filter_active_users(sampled, rule.min_items, rule.max_items)


def build_cohort_table(ratings: DataFrame, rule: CohortRule) -> DataFrame:
    """Select the cohort and project it to the filtered rating table's schema."""
    return select_cohort(ratings, rule).select(USER, ITEM, SCORE, NUM_ITEMS)


def build_members_table(
    ratings: DataFrame, counts: DataFrame, rule: CohortRule
) -> DataFrame:
    """Group candidate ratings into one row per user, so a stream can upsert individual users.

    `counts` holds every user's `num_items`. Users above `max_items` never re-enter the cohort, so
    their `ratings` are omitted, which bounds the row size.
    """
    eligible_users = counts.filter(F.col(NUM_ITEMS) <= rule.max_items)
    ratings_array = F.collect_list(F.struct(ITEM, SCORE)).alias(_RATINGS)
    user_ratings = (
        lookup(ratings, eligible_users, [USER], "semi").groupBy(USER).agg(ratings_array)
    )
    in_range = F.col(NUM_ITEMS).between(rule.min_items, rule.max_items)
    return counts.withColumn(_IN_BAND, in_range).join(user_ratings, USER, "left")


def explode_member_ratings(members: DataFrame) -> DataFrame:
    """Explode `build_members_table` output to one row per rating, with the user's `num_items`."""
    return members.select(USER, F.inline(_RATINGS), NUM_ITEMS)


def get_cohort_rows(table: DataFrame) -> DataFrame:
    """Return cohort ratings from a batch-loaded table or streamed `build_members_table` output."""
    return (
        explode_member_ratings(table.filter(_IN_BAND))
        if _IN_BAND in table.columns
        else table
    )


def matrix_size(ratings: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, distinct users and distinct titles."""
    return ratings.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(ITEM).alias("n_items"),
    )


def compare_rules(ratings: DataFrame, rules: Sequence[CohortRule]) -> DataFrame:
    """Compute the cohort size and matrix `density` for each rule.

    All rules share one table of (user, title) pairs and two passes over it, so a larger grid adds
    columns to the aggregations but no extra scans or rows.
    """
    cutoffs = sorted({rule.top_popular for rule in rules})
    ratings = drop_null_users(ratings)
    item_ranks = checkpointed(top_items(ratings, cutoffs[-1]).select(ITEM, "place"))
    pair_counts = ratings.groupBy(USER, ITEM).agg(F.count("*").alias("copies"))
    pairs = staged(
        lookup(pair_counts, item_ranks, [ITEM], "left", max_rows=cutoffs[-1])
    )

    def in_top_k(k: int) -> Column:
        return F.col("place") <= k if k else F.lit(True)

    users = checkpointed(
        pairs.groupBy(USER).agg(
            *[
                F.sum(F.when(in_top_k(k), F.col("copies"))).alias(f"rows_{k}")
                for k in cutoffs
            ],
            *[F.count_if(in_top_k(k)).alias(f"pairs_{k}") for k in cutoffs],
        )
    )
    user_totals = []
    title_flags = []
    title_totals = []
    for index, rule in enumerate(rules):
        n_rows = F.col(f"rows_{rule.top_popular}")
        n_pairs = F.col(f"pairs_{rule.top_popular}")
        in_cohort = n_rows.between(rule.min_items, rule.max_items)
        in_cohort &= in_sample([USER], rule.sample_percent, rule.seed)
        user_totals.append(
            F.struct(
                F.lit(rule.top_popular).alias("top_popular"),
                F.lit(rule.min_items).alias("min_items"),
                F.lit(rule.max_items).alias("max_items"),
                F.coalesce(F.sum(F.when(in_cohort, n_rows)), F.lit(0)).alias("n_rows"),
                F.count_if(in_cohort).alias("n_users"),
                F.sum(F.when(in_cohort, n_pairs)).alias("n_pairs"),
            )
        )
        title_flags.append(
            F.bool_or(in_cohort & in_top_k(rule.top_popular)).alias(f"kept_{index}")
        )
        title_totals.append(F.count_if(f"kept_{index}"))

    titles = lookup(pairs, users, [USER]).groupBy(ITEM).agg(*title_flags)
    user_stats = _aggregate_per_rule(users, user_totals, "totals")
    title_stats = _aggregate_per_rule(titles, title_totals, "n_items")
    density = F.try_divide(
        "n_pairs", F.col("n_users").cast("double") * F.col("n_items")
    )
    return (
        user_stats.join(title_stats, "rule")
        .select("totals.*", "n_items")
        .withColumn("density", density)
        .drop("n_pairs")
    )


def _aggregate_per_rule(
    df: DataFrame, aggregates: Sequence[Column], output_col: str
) -> DataFrame:
    return df.agg(F.posexplode(F.array(*aggregates))).toDF("rule", output_col)
