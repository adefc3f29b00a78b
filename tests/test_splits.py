"""Tests for train/test splits, cross-validation folds and ID indexing."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import StringIndexer

from tastemill.operators.indexing import IdDictionary
from tastemill.operators.splits import split_train_test, with_fold
from tastemill.queries import splits
from tests.support import bag, create_df, create_ratings_df, fetch_sql_rows

RATING = st.tuples(
    st.none() | st.integers(0, 2), st.integers(-3, 8), st.integers(0, 11)
)


def test_duplicate_pairs_are_held_out_together(spark):
    holdout = split_train_test(
        create_ratings_df(spark, [(1, item, 5) for item in (9, 9, 7, 5, 3)])
    )
    assert bag(holdout.test.select("anime_id")) == {(9,): 2}
    assert bag(holdout.train.select("anime_id", "item_rank")) == bag(
        [(7, 3), (5, 4), (3, 5)]
    )


def test_split_recomputes_stale_count_column(spark):
    stale_df = create_df(
        spark, [(1, 2, 500)], "user_id long, anime_id long, num_items long"
    )
    assert split_train_test(stale_df).test.isEmpty()


@given(st.lists(RATING, min_size=25))
def test_train_and_test_cover_input_with_disjoint_pairs(spark, ratings):
    holdout = split_train_test(create_ratings_df(spark, ratings))
    train, test = (
        bag(row[:3] for row in df.collect()) for df in (holdout.train, holdout.test)
    )
    assert train + test == bag(row for row in ratings if row[0] is not None)
    assert not {row[:2] for row in train} & {row[:2] for row in test}
    test_counts = Counter(row[0] for row in test.elements())
    for user, n in Counter(row[0] for row in (train + test).elements()).items():
        assert test_counts[user] >= n // 5 and (n >= 5 or not test_counts[user])


def test_folds_are_balanced_deterministic_and_keep_pairs_together(spark, odd_dir):
    folds_df = splits.cv_folds(spark, odd_dir)
    rows = folds_df.collect()
    expected = fetch_sql_rows("FROM stored_ratings WHERE user_id IS NOT NULL", odd_dir)
    assert bag(row[:3] for row in rows) == bag(expected)
    assert bag(rows) == bag(with_fold(folds_df.drop("fold").repartition(5)))

    pairs = {(row.user_id, row.anime_id, row.fold) for row in rows}
    assert len(pairs) == len({pair[:2] for pair in pairs})
    sizes = Counter(fold for *_, fold in pairs)
    assert all(
        abs(sizes[fold] - len(pairs) / 3) < 2 * math.sqrt(len(pairs))
        for fold in range(3)
    )


def test_ties_are_indexed_lexicographically_and_unseen_ids_share_index(
    spark, either_plan
):
    def create_ids_df(*values):
        return create_df(spark, [(value,) for value in values], "id long")

    dictionary = IdDictionary.fit(create_ids_df(9, 10, 2, 7, 7, None), "id")
    indexed_df = dictionary.apply(create_ids_df(7, 10, 2, 9, 99, None), "index")
    assert dict(indexed_df.collect()) == {7: 0, 10: 1, 2: 2, 9: 3, 99: 4, None: 4}
    assert sorted(row.n_rows for row in dictionary.table.collect()) == [1, 1, 1, 2]


def test_id_dictionary_matches_string_indexer(spark, odd_dir):
    ratings = splits.cv_folds(spark, odd_dir)
    expected = (
        StringIndexer(inputCol="user_id", outputCol="index")
        .fit(ratings)
        .transform(ratings)
    )
    assert bag(IdDictionary.fit(ratings, "user_id").apply(ratings, "index")) == bag(
        expected
    )
