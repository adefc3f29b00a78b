"""Compare vector search, item similarity and popularity rankings with brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastemill.models.popular import popular_unseen
from tastemill.models.search import find_top_matches
from tastemill.operators.overlap import top_similar_items
from tests.support import (
    bag,
    create_df,
    get_physical_plan,
    create_ratings_df,
    count_shuffled_rows,
)


@pytest.mark.parametrize(("n", "block_size"), [(4, 1000), (4, 16), (300, 64)])
def test_vector_search_matches_brute_force(spark, either_plan, n, block_size):
    rng = np.random.default_rng(6)
    # Small integers produce many exact ties, with vector norms varied enough to trigger pruning.
    queries = dict(zip(range(-20, 20), rng.integers(-1, 4, (40, 3)).tolist())) | {
        2**40: [0, 0, 0]
    }
    vectors = rng.integers(0, 3, (200, 3)) * rng.integers(1, 9, (200, 1))
    candidates = dict(zip(rng.permutation(200).tolist(), vectors.tolist()))
    excluded_pairs = [
        (q, c) for q in queries for c in candidates if q == 3 or rng.random() < 0.2
    ]
    excluded_pairs += [excluded_pairs[0]] * 50 + [(999, 1), (1, 999)]

    actual = find_top_matches(
        create_df(spark, queries.items(), "id long, v array<float>"),
        create_df(spark, candidates.items(), "id long, v array<float>"),
        create_df(spark, excluded_pairs, "q long, c long"),
        rank=3,
        n=n,
        block_size=block_size,
    )
    expected, excluded_set = [], set(excluded_pairs)
    for query, vector in queries.items():
        allowed = [c for c in candidates if (query, c) not in excluded_set]
        ranked = sorted((-np.dot(vector, candidates[c]), c) for c in allowed)
        expected += [
            (query, rank, c, -dot) for rank, (dot, c) in enumerate(ranked[:n], 1)
        ]
    assert bag(actual) == bag(expected)


@pytest.mark.parametrize("list_size", [1000, 20, 3])
def test_similar_items_match_brute_force_regardless_of_heavy_user_count(
    spark, list_size
):
    rng = random.Random(7)
    items = [*range(-5, 55), 2**40]
    user_items = {
        n * 2**33: rng.choices(items[:40], k=rng.randint(1, 12)) for n in range(1, 120)
    }
    user_items |= {1: items * 2, 2: items[::2], 3: items[30:], 4: [777]}
    item_users = defaultdict(set)
    for user, rated_items in user_items.items():
        for item in rated_items:
            item_users[item].add(user)

    expected = []
    for item, users in item_users.items():
        candidates = [
            (-len(users & u) / len(users | u), i, len(users & u))
            for i, u in item_users.items()
        ]
        ranked = sorted(other for other in candidates if other[1] != item and other[2])
        expected += [
            (item, rank, i, n, -s) for rank, (s, i, n) in enumerate(ranked[:5], 1)
        ]
    ratings = create_ratings_df(
        spark, [(user, item, 5) for user in user_items for item in user_items[user]]
    )
    assert bag(top_similar_items(ratings, 5, list_size)) == bag(expected)


def test_similar_items_are_exact_when_heavy_users_rate_half_the_catalog(spark):
    rng = np.random.default_rng(3)
    is_rated = rng.random((5000, 220)) < np.repeat([0.5, 0.002], [20, 200])
    ratings = create_ratings_df(
        spark, [(*pair, 5) for pair in np.argwhere(is_rated.T).tolist()]
    )
    expected = []
    matrix = is_rated.astype(np.float32)
    user_counts = is_rated.sum(axis=1)
    for item, overlap in enumerate((matrix @ matrix.T).astype(np.int16)):
        overlap[item] = 0
        similarity = overlap / (user_counts[item] + user_counts - overlap)
        candidates = np.flatnonzero(similarity >= np.partition(similarity, -10)[-10])
        top_items = sorted(candidates, key=lambda other: -similarity[other])[:10]
        expected += [
            (item, rank, i, overlap[i], similarity[i])
            for rank, i in enumerate(top_items, 1)
        ]
    assert bag(top_similar_items(ratings)) == bag(expected)


def test_similar_items_avoid_shuffling_one_row_per_item_pair(spark):
    ratings = spark.range(150 * 400).selectExpr(
        "id div 400 AS user_id", "id % 400 AS anime_id"
    )
    n_pairs = 400 * 399 / 2
    assert (
        0
        < count_shuffled_rows(spark, lambda: top_similar_items(ratings, 3))
        < n_pairs / 5
    )


def test_similar_items_exclude_nulls_and_duplicates_from_overlap(spark, either_plan):
    rows = [
        (1, 10, 5),
        (1, -20, None),
        (1, None, 5),
        (2, 10, 5),
        (2, 10, 6),
        (2, None, 5),
    ]
    rows += [
        (3, None, 5),
        (None, 10, 5),
        (None, 10, 5),
        (None, 30, 5),
        (None, None, None),
    ]
    rows += [(4, 10, 5), (4, -20, 5), (4, 2**40, 5)] * 50
    assert bag(top_similar_items(create_ratings_df(spark, rows))) == bag(
        [
            (10, 1, -20, 2, 2 / 4),
            (10, 2, 2**40, 1, 1 / 4),
            (-20, 1, 10, 2, 2 / 4),
            (-20, 2, 2**40, 1, 1 / 2),
            (2**40, 1, -20, 1, 1 / 2),
            (2**40, 2, 10, 1, 1 / 4),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, 10, 5), (2, 20, 5)]])
def test_similar_items_are_empty_without_shared_users(spark, rows):
    assert not bag(top_similar_items(create_ratings_df(spark, rows)))


@pytest.mark.parametrize("n", [10, 70])
def test_popular_unseen_is_exact_regardless_of_user_history_size(spark, n):
    items = list(range(300))
    user_items = {
        1: items,
        2: items[:-3],
        3: items[:128],
        4: [item for item in items if item % 50 != 49],
        5: items[:60] + items[64:200],
        6: [299, 299],
        99: items[:9],
    }
    counts = Counter(
        item for rated_items in user_items.values() for item in rated_items
    )
    ranking = sorted(counts, key=lambda item: (-counts[item], item))
    expected = [
        (user, rank, item, counts[item])
        for user in range(1, 8)
        for rank, item in enumerate(
            [i for i in ranking if i not in user_items.get(user, ())][:n], 1
        )
    ]
    ratings = create_ratings_df(
        spark, [(user, item, 5) for user in user_items for item in user_items[user]]
    )
    assert bag(popular_unseen(spark.range(1, 8).toDF("user_id"), ratings, n)) == bag(
        expected
    )


def test_vector_search_applies_exclusions_without_aggregation(spark):
    vectors = create_df(spark, [(1, [1.0]), (2, [2.0])], "id long, v array<float>")
    excluded_pairs = create_df(spark, [(1, 2), (1, 2)], "q long, c long")
    actual = find_top_matches(vectors, vectors, excluded_pairs, rank=1, n=1)
    assert "Aggregate" not in get_physical_plan(actual)
    assert bag(actual) == bag([(1, 1, 1, 1.0), (2, 1, 2, 4.0)])
