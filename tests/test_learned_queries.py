"""Tests comparing factor model queries with brute-force results from the same model's factors."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import date
from functools import cached_property, partial

import numpy as np
import pytest

from tastemill.models.factorization import fit_model, replace_ids_with_indexes
from tastemill.operators.splits import Holdout
from tastemill.plans.training import search_grid, with_indexes
from tastemill.queries import available_queries, cleaning, splits
from tastemill.queries._shared import USABLE_ENTRIES_CTE
from tastemill.schemas import RATINGS
from tastemill.settings import AlsParams
from tests.support import (
    AT_SCALE_CONF,
    bag,
    configured,
    create_df,
    create_ratings_df,
    refusing_slow_plans,
    run_selected_queries,
    fetch_sql_rows,
)

CUT_OFF = date(2024, 3, 11)
SETUPS = {
    "odd": ("odd_dir", {}),
    "odd_at_scale": ("odd_dir", AT_SCALE_CONF),
    "empty": ("empty_dir", {}),
}


class ReferenceData:
    """A dataset as Python objects, with factors fitted on all ratings and on the train split."""

    def __init__(self, spark, data_dir):
        self.spark, self.data_dir = spark, data_dir
        labelled = self.sql(splits.HOLDOUT_SPLIT_SQL)
        self.ratings = [row[:3] for row in labelled]
        self.train = [row[:3] for row in labelled if row[-1] == "train"]
        self.test = [row[:3] for row in labelled if row[-1] == "test"]
        self.titles = dict(
            self.sql(
                "SELECT anime_id, min(nullif(title, '')) FROM anime_dump GROUP BY ALL"
            )
        )

    def sql(self, statement):
        return fetch_sql_rows(statement, self.data_dir)

    def fitted(self, ratings, setting=AlsParams()):
        model = fit_model(create_ratings_df(self.spark, ratings), setting)
        factor_rows = model.users.collect(), model.items.collect()
        return [
            {row[0]: np.array(row.features) for row in rows} for rows in factor_rows
        ]

    @cached_property
    def factors(self):
        return self.fitted(self.ratings)

    @cached_property
    def train_factors(self):
        return self.fitted(self.train)

    @property
    def listed_items(self):
        return {
            item: vector
            for item, vector in self.factors[1].items()
            if item in self.titles
        }

    @property
    def scored(self):
        users, items = self.train_factors
        scorable = [row for row in self.test if row[0] in users and row[1] in items]
        return [
            (user, item, score, users[user] @ items[item])
            for user, item, score in scorable
        ]


def close(value):
    return pytest.approx(value, abs=1e-3)


def approx_rmse(errors):
    return close(np.sqrt(np.mean(np.square(errors)))) if errors else None


def assert_top_matches(rows, queries, candidates, excluded_pairs):
    """Assert that (query, rank, candidate, score) rows are each query's top 10, up to rounding."""
    matches = defaultdict(list)
    for query, *match in sorted(rows):
        matches[query].append(match)
    assert matches.keys() <= queries.keys()
    for query, vector in queries.items():
        scores = {
            c: vector @ v
            for c, v in candidates.items()
            if (query, c) not in excluded_pairs
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, *_ in matches[query]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [scores.pop(candidate) for _, candidate, _ in matches[query]] == close(
            top_scores
        )
        assert [score for *_, score in matches[query]] == close(top_scores)


def check_als_fit(rows, reference):
    counts = Counter(
        pair for u, i, _ in reference.ratings for pair in (("user", u), ("item", i))
    )
    assert bag(row[:3] for row in rows) == bag((*key, n) for key, n in counts.items())
    for kind, key, _, features in rows:
        assert len(features) == 5 and min(features) >= 0
        assert features == close(reference.factors[kind == "item"][key])


def check_als_predict(rows, reference):
    scored = sorted(reference.scored)
    expected = [
        (*row, close(prediction), close(np.clip(prediction, 1, 10)))
        for *row, prediction in scored
    ]
    assert sorted(rows) == expected


def check_als_error_by_activity(rows, reference):
    activity = Counter(user for user, *_ in reference.ratings)
    groups = defaultdict(list)
    for user, _, score, prediction in reference.scored:
        train_mean = statistics.fmean(row[2] for row in reference.train)
        bucket = 1 << activity[user].bit_length() - 1
        groups[bucket].append(
            (user, np.clip(prediction, 1, 10) - score, train_mean - score)
        )
    assert sorted(rows) == [
        (
            bucket,
            len(set(users)),
            len(users),
            approx_rmse(errors),
            approx_rmse(baseline_errors),
        )
        for bucket in sorted(groups)
        for users, errors, baseline_errors in [zip(*groups[bucket])]
    ]


def check_als_ranking_metrics(rows, reference):
    users, items = reference.train_factors
    test_users = {user: users[user] for user, *_ in reference.test if user in users}
    assert sorted(row.user_id for row in rows) == sorted(test_users)
    recommendations = []
    for user, n_relevant, recommended, *metrics in rows:
        relevant = {item for rater, item, _ in reference.test if rater == user}
        hits = len(relevant.intersection(recommended))
        assert [n_relevant, *metrics] == [
            len(relevant),
            hits,
            hits / 10,
            hits / len(relevant),
        ]
        for rank, item in enumerate(recommended, 1):
            recommendations.append((user, rank, item, users[user] @ items[item]))
    assert_top_matches(
        recommendations, test_users, items, {row[:2] for row in reference.train}
    )


def check_als_grid_search(rows, reference):
    grid = [
        (rank, reg, 10, len(reference.ratings))
        for rank in (1, 5, 10)
        for reg in (0.05, 0.1)
    ]
    assert [row[:4] for row in rows] == grid
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.mean_rmse or 0)
    ]
    for row in rows if reference.ratings else ():
        assert len(row.fold_rmse) == 3 and row.mean_rmse == close(
            np.mean(row.fold_rmse)
        )


def check_als_best_params(rows, reference):
    schema = f"{RATINGS.toDDL()}, split string"
    labelled = create_df(
        reference.spark, reference.sql(splits.HOLDOUT_LABEL_SQL), schema
    )
    holdout, _ = with_indexes(Holdout(labelled))
    train = create_ratings_df(
        reference.spark, replace_ids_with_indexes(holdout.train).collect()
    )
    grid = search_grid(train)
    best = min(grid.fold_errors, key=lambda setting: grid.mean_error(setting) or 0)
    users, items = reference.fitted(train.collect(), best)
    errors = [
        users[user] @ items[item] - score for user, item, score in train.collect()
    ]
    cv_results = (
        best.rank,
        best.reg_param,
        best.max_iter,
        len(errors),
        close(grid.fold_errors[best]),
    )
    refit_results = len(users), len(items), approx_rmse(errors)
    assert rows == [(*cv_results, close(grid.mean_error(best)), *refit_results)]


def check_train_evaluate(rows, reference, ratings="FROM stored_ratings"):
    labelled = reference.sql(
        f"WITH stored_ratings AS ({ratings}) FROM ({splits.HOLDOUT_LABEL_SQL})"
    )
    train, test = (
        [row for row in labelled if row[-1] == split] for split in ("train", "test")
    )
    users = {row[0] for row in train}
    items = {row[1] for row in train}
    scores = [score for user, item, score, _ in test if user in users and item in items]
    (report,) = rows
    assert (report.n_train, report.n_test, report.n_scored) == (
        len(train),
        len(test),
        len(scores),
    )
    errors = [statistics.fmean(row[2] for row in train) - score for score in scores]
    assert report.baseline_rmse == approx_rmse(errors)
    assert (report.rmse is None) == (not scores)


def check_score_with_saved_model(rows, reference):
    planned = reference.sql("""SELECT min(users.user_id), anime_id
        FROM rating_dump entries JOIN stored_users users ON entries.user_id = user_name
        WHERE status = 'plan_to_watch' AND user_name <> ''
        GROUP BY user_name, anime_id ORDER BY ALL""")
    users, items = reference.factors
    scorable = [
        (user, item) for user, item in planned if user in users and item in items
    ]
    assert sorted(rows) == [
        (u, i, close(np.clip(users[u] @ items[i], 1, 10))) for u, i in scorable
    ]


def check_fold_in_new_users(rows, reference):
    items = reference.factors[1]
    new_user_ratings = reference.sql(
        f"FROM ({cleaning.CAST_SCORE_SQL}) ANTI JOIN stored_users USING (user_name)"
    )
    scorable = [
        (name, items[item], score)
        for name, item, score in new_user_ratings
        if item in items
    ]
    assert bag(row[:2] for row in rows) == bag(
        Counter(name for name, *_ in scorable).items()
    )
    for row in rows:
        errors = [
            vector @ row.features - score
            for name, vector, score in scorable
            if name == row[0]
        ]
        assert min(row.features) >= 0 and row.fit_rmse == approx_rmse(errors)


def check_recommend_top_n(rows, reference):
    assert all(row.title == reference.titles[row.anime_id] for row in rows)
    matches = [(*row[:3], row.raw_prediction) for row in rows]
    rated_pairs = {row[:2] for row in reference.ratings}
    assert_top_matches(
        matches, reference.factors[0], reference.listed_items, rated_pairs
    )


def check_recommend_audience(rows, reference):
    rated_pairs = {(item, user) for user, item, _ in reference.ratings}
    assert_top_matches(rows, reference.listed_items, reference.factors[0], rated_pairs)


def check_similar_titles(rows, reference):
    unit_vectors = {
        item: v / (np.linalg.norm(v) or 1) for item, v in reference.listed_items.items()
    }
    assert_top_matches(
        rows, unit_vectors, unit_vectors, {(item, item) for item in unit_vectors}
    )


def check_retrain_and_promote(rows, reference):
    new_ratings_sql = f"""WITH {USABLE_ENTRIES_CTE} SELECT user_id, anime_id, score
        FROM usable JOIN stored_users USING (user_name)"""
    candidate_train = reference.ratings + reference.sql(
        f"{new_ratings_sql} WHERE fetched_at < '{CUT_OFF}'"
    )
    train_pairs = {row[:2] for row in candidate_train}
    recent_ratings = reference.sql(f"{new_ratings_sql} WHERE fetched_at >= '{CUT_OFF}'")
    test = [row for row in recent_ratings if row[:2] not in train_pairs]
    common_test = [
        row
        for row in test
        if row[0] in reference.factors[0] and row[1] in reference.factors[1]
    ]
    models = {
        "current": (reference.ratings, reference.factors),
        "candidate": (candidate_train, reference.fitted(candidate_train)),
    }
    for row, (name, (train, (users, items))) in zip(rows, models.items(), strict=True):
        n_scored = sum(user in users and item in items for user, item, _ in test)
        errors = [
            np.clip(users[u] @ items[i], 1, 10) - score for u, i, score in common_test
        ]
        assert row[:5] == (name, len(train), len(test), n_scored, len(common_test))
        assert row.rmse == approx_rmse(errors)
    is_better = bool(common_test) and rows[1].rmse < rows[0].rmse
    assert [row.published for row in rows] == [not is_better, is_better]
    assert bool(common_test) == bool(reference.ratings)


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in list(globals().items())
    if name.startswith("check_")
}


@pytest.fixture(scope="module", params=SETUPS)
def finished(request, spark):
    fixture_name, conf = SETUPS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    queries = available_queries()
    queries["retrain_and_promote"] = partial(
        queries["retrain_and_promote"], cut_off=CUT_OFF
    )
    with configured(spark, conf), refusing_slow_plans(spark):
        return ReferenceData(spark, data_dir), run_selected_queries(
            request, queries, data_dir
        )


@pytest.mark.parametrize("name", CHECKS)
def test_query_matches_brute_force(finished, name):
    reference, results = finished
    CHECKS[name](results[name].result().rows, reference)
