"""Tests for fitting, tuning, saving and incrementally updating factor models."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.functions.scores import rmse
from tastemill.models import als
from tastemill.models.als_blocks import default_factor, init_vectors
from tastemill.models.alternating import fit_biases
from tastemill.models.factorization import FactorModel, fit_model
from tastemill.models.fold_in import fold_in, fold_in_ratings, with_moments
from tastemill.models.tuning import GridResult
from tastemill.operators.skew import HOT_KEY_ROWS_CONF
from tastemill.operators.splits import split_train_test, with_fold
from tastemill.plans.training import search_grid, train_and_evaluate
from tastemill.settings import AlsParams, Training
from tests.support import (
    bag,
    configured,
    create_df,
    get_physical_plan,
    create_ratings_df,
)

SMALL_GRID = Training(ranks=(1,), reg_params=(0.01, 3.0), max_iters=(5,))


def create_rank_one_ratings(spark, n_rows=3000):
    """Create ratings equal to user factor times item factor. User 0 has a third of the rows."""
    user = F.when(F.col("id") % 3 == 0, 0).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(60))
    )
    item = F.when(F.col("id") % 10 < 4, 0).otherwise(F.pmod(F.hash("id"), F.lit(40)))
    return spark.range(n_rows, numPartitions=4).select(
        (user * 2**40).alias("user_id"),
        (item - 5).cast("long").alias("anime_id"),
        ((1 + user % 3) * (3 - item % 3)).cast("int").alias("score"),
    )


def create_factor_model(spark, users, items, reg_param=0.1):
    return FactorModel(
        create_df(spark, users.items(), "user_id long, features array<float>"),
        create_df(spark, items.items(), "anime_id long, features array<float>"),
        AlsParams(rank=len(next(iter(items.values()))), reg_param=reg_param),
    )


def raw_prediction_rmse(model, ratings):
    return (
        model.predict(ratings)
        .agg(rmse(F.col("score"), F.col("raw_prediction")))
        .first()[0]
    )


def brute_force_non_negative_ridge(vectors, scores, reg_param):
    """Solve non-negative ridge regression by trying every subset of weights fixed at zero."""
    features = np.array(vectors, dtype=np.float32).astype(float)
    penalty = reg_param * len(scores)
    feasible = []
    for mask in itertools.product((0, 1), repeat=features.shape[1]):
        masked = features * mask
        weights = np.linalg.solve(
            masked.T @ masked + penalty * np.eye(len(mask)), masked.T @ scores
        )
        if (weights >= 0).all():
            feasible.append(weights)
    return min(
        feasible, key=lambda w: ((features @ w - scores) ** 2).sum() + penalty * w @ w
    )


def reference_als(rows, params):
    """Compute user and item factors with naive ALS, solving for one ID at a time."""
    ids = sorted({user for user, *_ in rows})
    factors = [
        dict(zip(ids, init_vectors(np.array(ids), params.rank, params.seed))),
        {},
    ]
    for side in [1, 0] * params.max_iter:
        for key in {row[side] for row in rows}:
            samples = [
                (factors[1 - side][row[1 - side]], row[2])
                for row in rows
                if row[side] == key
            ]
            factors[side][key] = brute_force_non_negative_ridge(
                *zip(*samples), params.reg_param
            )
    return factors


def test_predict_clamps_dot_products_and_drops_unseen_ids(spark, either_plan):
    model = create_factor_model(
        spark, {1: [2, 1], 2: [0, 0.25]}, {7: [5, 2], 8: [1, 1]}
    )
    pairs = create_df(
        spark,
        [(1, 7), (1, 8), (2, 7), (1, 9), (None, 7)],
        "user_id long, anime_id long",
    )
    expected_scored = bag([(1, 7, 12.0, 10.0), (1, 8, 3.0, 3.0), (2, 7, 0.5, 1.0)])
    assert bag(model.predict(pairs)) == expected_scored
    expected_unseen = bag([(1, 9, None, None), (None, 7, None, None)])
    assert (
        bag(model.predict(pairs, keep_unseen=True)) == expected_scored + expected_unseen
    )


def test_save_and_load_preserves_predictions(spark, warehouse):
    ratings = create_rank_one_ratings(spark)
    params = AlsParams(rank=2, reg_param=0.01, max_iter=5)
    model = fit_model(ratings, params)
    model.save(warehouse)
    loaded_model = FactorModel.load(warehouse)
    assert loaded_model.setting == params
    assert bag(loaded_model.predict(ratings)) == bag(model.predict(ratings))
    assert raw_prediction_rmse(loaded_model, ratings) < 0.1


@pytest.mark.parametrize(
    ("hot_key_rows", "partitions", "cells_per_block"),
    [(10**5, 1, 10**9), (99, 3, 2000), (9, 7, 900)],
)
def test_factors_match_reference_als_regardless_of_partitioning(
    spark, monkeypatch, hot_key_rows, partitions, cells_per_block
):
    noise = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(9)) - 4
    rows = (
        create_rank_one_ratings(spark, 900)
        .withColumn("score", F.col("score") + noise)
        .collect()
    )
    rows += [(0, 2**50, 3), (-1, 7, 0)]
    params = AlsParams(rank=3, reg_param=0.05, max_iter=3)
    ratings = create_ratings_df(
        spark, random.Random(partitions).sample(rows, len(rows))
    )
    monkeypatch.setattr(als, "_MAX_CELLS_PER_BLOCK", cells_per_block)
    conf = {HOT_KEY_ROWS_CONF: hot_key_rows, "spark.sql.shuffle.partitions": partitions}
    with configured(spark, conf):
        model = fit_model(ratings.repartition(partitions), params)

    for side, actual, expected in zip(
        (0, 1), (model.users, model.items), reference_als(rows, params)
    ):
        counts = Counter(row[side] for row in rows)
        assert any(vector.min() == 0 < vector.max() for vector in expected.values())
        assert sorted(actual.collect()) == [
            (key, counts[key], pytest.approx(expected[key], abs=1e-4))
            for key in sorted(expected)
        ]


@pytest.mark.parametrize(
    "hot_key_rows", [10**5, 500], ids=["no_hot_user", "one_hot_user"]
)
def test_fit_does_not_reshuffle_rating_blocks(spark, monkeypatch, hot_key_rows):
    plans, checkpoint = [], als.checkpointed
    monkeypatch.setattr(als, "_MAX_CELLS_PER_BLOCK", 20_000)
    monkeypatch.setattr(
        als,
        "checkpointed",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    with configured(spark, {HOT_KEY_ROWS_CONF: hot_key_rows}):
        fit_model(create_rank_one_ratings(spark), AlsParams(max_iter=2))
    assert plans and not re.search(
        r"hashpartitioning\(block.*ENSURE_REQUIREMENTS", "".join(plans)
    )


def test_factors_do_not_collapse_to_zero_across_seeds(spark):
    param_grid = [
        AlsParams(rank=1, reg_param=0.001, max_iter=1, seed=seed) for seed in range(20)
    ]
    users, items = als.factorize(
        create_ratings_df(spark, [(1, 7, 8), (1, 9, 4)]), param_grid
    )
    for item, score in zip(sorted(items.collect()), (8, 4), strict=True):
        assert np.multiply(users.first().features, item.features) == pytest.approx(
            score, abs=0.01
        )


def test_cross_validation_excludes_validation_fold_from_training(spark):
    noise = F.pmod(F.hash("user_id", "anime_id"), F.lit(5))
    ratings = (
        create_rank_one_ratings(spark)
        .distinct()
        .withColumn("score", F.col("score") + noise)
    )
    grid = search_grid(ratings, SMALL_GRID)
    assert grid.n_rows == ratings.count() and grid.best.reg_param == 0.01

    folds_df = with_fold(ratings)
    for fold, error in enumerate(grid.fold_errors[grid.best]):
        model = fit_model(folds_df.filter(F.col("fold") != fold), grid.best)
        assert error == pytest.approx(
            raw_prediction_rmse(model, folds_df.filter(f"fold = {fold}")), rel=1e-5
        )


def test_holdout_scores_do_not_leak_into_tuning_or_training(spark):
    holdout = split_train_test(create_rank_one_ratings(spark)).stored()
    modified_df = holdout.rows.withColumn(
        "score", F.expr("if(split = 'test', 10, score)")
    )
    baseline, modified = (
        train_and_evaluate(df, SMALL_GRID) for df in (holdout.rows, modified_df)
    )
    for params, errors in baseline.grid.fold_errors.items():
        assert modified.grid.fold_errors[params] == pytest.approx(errors, abs=1e-4)
    assert raw_prediction_rmse(modified.model, holdout.test) < 0.2
    assert baseline.report.first().rmse < 0.2 < 3 < modified.report.first().rmse


def test_grid_prefers_simpler_params_on_tie_and_ignores_unscored_folds(spark):
    unscored = AlsParams(rank=1)
    simple = AlsParams(rank=2)
    complex_ = AlsParams(rank=3)
    grid = GridResult(
        {unscored: [None, None], simple: [1.0, None], complex_: [0.5, 1.5]}, 4
    )
    assert grid.best == simple
    assert [row.is_best for row in grid.report(spark).collect()] == [False, True, False]


def test_fold_in_finds_optimal_non_negative_vector(spark, either_plan):
    rng = np.random.default_rng(4)
    items = dict(enumerate([[0.0] * 4, *(rng.random((12, 4)) ** 2).tolist()]))
    user_ids, item_ids, scores = (
        rng.integers(*bounds, 200) for bounds in ((1, 30), (0, 14), (-2, 11))
    )
    ratings = [
        *zip(user_ids.tolist(), item_ids.tolist(), scores.tolist()),
        (50, 0, 7),
        (51, 99, 7),
    ]
    model = create_factor_model(spark, {}, items)
    actual = fold_in(model, create_ratings_df(spark, ratings), "user_id").collect()

    matched = [row for row in ratings if row[1] in items]
    assert {row.user_id: row.n_ratings for row in actual} == Counter(
        user for user, *_ in matched
    )
    assert any(0 in row.features for row in actual if any(row.features))
    for row in actual:
        vectors, user_scores = zip(
            *[(items[i], score) for user, i, score in matched if user == row.user_id]
        )
        assert row.features == pytest.approx(
            brute_force_non_negative_ridge(vectors, user_scores, 0.1), abs=1e-4
        )
        errors = np.array(vectors) @ row.features - user_scores
        assert row.fit_rmse == pytest.approx(np.sqrt(np.mean(errors**2)), abs=1e-4)


def test_incremental_update_combines_new_ratings_with_stored_moments(
    spark, either_plan
):
    users = {1: [2.0, 1.0], 2: [1.0, 3.0], 3: [1.0, 1.0]}
    items = {7: [3.0, 1.0], 8: [0.5, 2.0]}
    old_df = create_ratings_df(spark, [(1, 7, 7), (2, 7, 6), (2, 8, 7), (3, 8, 3)])
    new_df = create_ratings_df(spark, [(1, 8, 9), (4, 8, 5), (3, 9, 6), (5, 10, 6)])
    updated_users, updated_items = (
        {row[0]: row.features for row in factors.collect()}
        for factors in fold_in_ratings(
            with_moments(create_factor_model(spark, users, items), old_df), new_df
        )
    )
    assert updated_users.keys() == {1, 3, 4, 5} and updated_items.keys() == {8, 9, 10}

    def solve(vectors, scores):
        return brute_force_non_negative_ridge(vectors, scores, 0.1)

    initial_users = (
        solve([items[7], items[8]], [7, 9]),
        solve([items[8]], [5]),
        solve([items[8]], [3]),
    )
    assert updated_items[8] == pytest.approx(
        solve([users[2], users[3], *initial_users[:2]], [7, 3, 9, 5])
    )
    assert updated_items[9] == pytest.approx(solve([initial_users[2]], [6]))
    assert updated_items[10] == pytest.approx(solve([[default_factor(2)] * 2], [6]))
    assert updated_users[1] == pytest.approx(
        solve([items[7], updated_items[8]], [7, 9])
    )
    assert updated_users[3] == pytest.approx(
        solve([items[8], updated_items[9]], [3, 6])
    )
    assert updated_users[5] == pytest.approx(solve([updated_items[10]], [6]))


def test_incremental_update_shuffles_moments_once_per_solve(spark, monkeypatch):
    plans, checkpoint = [], als.checkpointed
    ratings = create_ratings_df(spark, [(1, 7, 7), (2, 7, 6)])
    model = with_moments(
        create_factor_model(spark, {1: [2.0], 2: [1.0]}, {7: [3.0]}), ratings
    )
    monkeypatch.setattr(
        "tastemill.models.fold_in.checkpointed",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    fold_in_ratings(model, ratings)
    solve_plans = [plan for plan in plans if "ArrowEvalPython" in plan]
    assert [
        len(re.findall(r"Functions .*partial_sum", plan)) for plan in solve_plans
    ] == [1, 1, 1]


def test_fit_biases_rejects_zero_iterations(spark):
    with pytest.raises(ValueError, match="iterations"):
        fit_biases(create_rank_one_ratings(spark), iterations=0)
