"""Tests for cohort selection, sampling and k-core filtering."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest

from tastemill.functions.draws import in_sample
from tastemill.operators import cohort
from tastemill.operators.k_core import k_core
from tastemill.queries import cohorts
from tastemill.settings import COMPACT_COHORT, CohortRule
from tastemill.sources.datasets import read_dataset
from tests.support import bag, get_physical_plan, create_ratings_df

TITLES_BY_USER = {1: [1, 2, 3], 2: [1, 2], 3: [1, 4], None: [4, 4, 4, 4]}
RATINGS = [(user, item, 5) for user, items in TITLES_BY_USER.items() for item in items]


def test_user_activity_is_counted_after_top_items_filter(spark):
    cohort_df = cohort.select_cohort(
        create_ratings_df(spark, RATINGS), CohortRule(2, 2, 2)
    )
    assert bag(cohort_df) == bag(
        [(1, 1, 5, 3, 2), (1, 2, 5, 2, 2), (2, 1, 5, 3, 2), (2, 2, 5, 2, 2)]
    )


def test_top_items_breaks_ties_by_lowest_id(spark):
    top_items_df = cohort.top_items(
        cohort.drop_null_users(create_ratings_df(spark, RATINGS)), 3
    )
    assert bag(top_items_df) == bag([(1, 3, 1), (2, 2, 2), (3, 1, 3)])


def test_zero_item_limit_keeps_all_items_but_drops_users_above_max_activity(spark):
    cohort_df = cohort.select_cohort(
        create_ratings_df(spark, RATINGS), CohortRule(0, 1, 2)
    )
    assert bag(cohort_df) == bag(
        [(2, 1, 5, 2), (2, 2, 5, 2), (3, 1, 5, 2), (3, 4, 5, 2)]
    )


def test_cohort_filter_does_not_shuffle_or_sort_ratings(spark, small_dir):
    plan = get_physical_plan(cohorts.cohort_filter(spark, small_dir))
    assert "IsNotNull(user_id)" in plan
    assert not any(
        f") {operator}" in plan for operator in ("Exchange", "Sort", "Window")
    )


def test_sampled_cohort_keeps_all_rows_of_sampled_users(spark, odd_dir):
    def sample_cohort(percent):
        rule = replace(COMPACT_COHORT, sample_percent=percent)
        return bag(cohorts.cohort_sampled(spark, odd_dir, rule))

    small = sample_cohort(20)
    large = sample_cohort(60)
    full = sample_cohort(100)
    sampled_users = {row[0] for row in small}
    assert small and small < large < full
    assert small == {row: n for row, n in full.items() if row[0] in sampled_users}
    assert full == bag(
        cohorts.cohort_filter(spark, odd_dir, COMPACT_COHORT).drop("popularity")
    )


def test_samples_are_nested_and_keep_all_rows_of_sampled_pairs(spark, odd_dir):
    all_ratings = bag(read_dataset(spark, odd_dir, "stored_ratings"))
    samples = [
        cohorts.sample_percent(spark, odd_dir, percent) for percent in (0, 30, 70, 100)
    ]
    empty, small, large, full = map(bag, samples)
    sampled_pairs = {row[:2] for row in small}
    assert not empty and small < large < full == all_ratings
    assert small == {
        row: n for row, n in all_ratings.items() if row[:2] in sampled_pairs
    }
    assert any(user is None for user, _ in sampled_pairs)


def test_sampling_is_unbiased_and_depends_on_seed_not_partitioning(spark):
    def sample_ids(seed, n_partitions):
        return bag(
            spark.range(200_000, numPartitions=n_partitions).filter(
                in_sample(["id"], 1, seed)
            )
        )

    sample = sample_ids(1, 3)
    assert abs(len(sample) - 2000) < 4 * math.sqrt(2000)
    assert sample == sample_ids(1, 11)
    assert len(sample & sample_ids(2, 3)) < 60


def reference_k_core(ratings, k):
    pairs = {row[:2] for row in ratings}
    while True:
        user_degrees, item_degrees = Counter(u for u, _ in pairs), Counter(
            i for _, i in pairs
        )
        remaining_pairs = {
            (u, i) for u, i in pairs if user_degrees[u] >= k and item_degrees[i] >= k
        }
        if remaining_pairs == pairs:
            return [
                (u, i, s, user_degrees[u], item_degrees[i])
                for u, i, s in ratings
                if (u, i) in pairs
            ]
        pairs = remaining_pairs


@pytest.mark.parametrize(("chain_length", "margin"), [(20, 30), (2, 0)])
def test_k_core_prunes_chains_of_any_length(spark, chain_length, margin):
    core_ratings = [(user, item, 5) for user in (-1, 0) for item in (-1, 0)]
    chain = [
        (user, item, 5)
        for user in range(1, chain_length + 1)
        for item in (user - 1, user)
    ]
    ratings = [*core_ratings, core_ratings[0], *chain, chain[-1]]
    core_df = k_core(create_ratings_df(spark, ratings), k=2, margin=margin)
    assert bag(core_df) == bag(reference_k_core(ratings, 2))
    assert core_df.count() == 5


def test_k_core_can_be_empty(spark):
    assert k_core(create_ratings_df(spark, [(1, 1, 5)] * 9)).isEmpty()
