"""Model accuracy tests on synthetic ratings driven by item quality and user preferences."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tastemill.queries import available_queries, genres
from tests.support import get_data_folder, run_selected_queries, fetch_sql_rows

KNOWN_USER_RATINGS = "stored_ratings WHERE user_id IS NOT NULL"


def run_sql(statement):
    return fetch_sql_rows(statement, get_data_folder("sf0.1"))


def mean_scores_by(key):
    return dict(
        run_sql(f"SELECT {key}, avg(score) FROM {KNOWN_USER_RATINGS} GROUP BY {key}")
    )


def overall(aggregate):
    return run_sql(f"SELECT {aggregate}(score) FROM {KNOWN_USER_RATINGS}")[0][0]


def gain_over_the_mean(rows):
    return 1 - rows[0].rmse / rows[0].baseline_rmse


def pooled_gain(rows):
    squared_errors = np.sum(
        [[r.n_scored * r.rmse**2, r.n_scored * r.baseline_rmse**2] for r in rows], 0
    )
    return 1 - np.sqrt(squared_errors[0] / squared_errors[1])


def best_validation_gain(rows):
    return 1 - min(row.mean_rmse for row in rows) / overall("stddev")


def fold_in_gain(rows):
    mse = np.average([r.fit_rmse**2 for r in rows], weights=[r.n_ratings for r in rows])
    return 1 - np.sqrt(mse) / overall("stddev")


def make_lift_metric(key):
    def lift(rows):
        means = mean_scores_by(key)
        return np.mean([means[row[key]] for row in rows]) - overall("avg")

    return lift


def weaker_correlation_with_means(rows):
    predictions = [row.prediction for row in rows]
    means = {key: mean_scores_by(key) for key in ("user_id", "anime_id")}
    return min(
        np.corrcoef(predictions, [means[k][row[k]] for row in rows])[0, 1]
        for k in means
    )


def genre_agreement_above_chance(rows):
    genres_by_item = defaultdict(set)
    for item, genre in run_sql(
        f"FROM ({genres.SPLIT_TOKENS_SQL}) WHERE genre NOT IN ('NONE', '')"
    ):
        genres_by_item[item].add(genre)
    popular = dict(
        run_sql(
            f"SELECT anime_id, count(*) AS n FROM {KNOWN_USER_RATINGS} GROUP BY ALL HAVING n >= 100"
        )
    )

    def genre_overlap_rate(pairs):
        return np.mean(
            [
                bool(genres_by_item[left] & genres_by_item[right])
                for left, right in pairs
            ]
        )

    items = {row.anime_id for row in rows}
    neighbours = [
        (row.anime_id, row.other_id) for row in rows if row.anime_id in popular
    ]
    return genre_overlap_rate(neighbours) - genre_overlap_rate(
        (left, right) for left in popular for right in items
    )


ACCURACY_METRICS = [
    ("train_evaluate", gain_over_the_mean, 0.2),
    ("dumps_to_model", gain_over_the_mean, 0.2),
    ("als_error_by_activity", pooled_gain, 0.2),
    ("als_grid_search", best_validation_gain, 0.2),
    ("fold_in_new_users", fold_in_gain, 0.2),
    ("recommend_top_n", make_lift_metric("anime_id"), 0.5),
    ("recommend_audience", make_lift_metric("user_id"), 0.5),
    ("score_with_saved_model", weaker_correlation_with_means, 0.3),
    ("similar_titles", genre_agreement_above_chance, 0.0),
]


@pytest.fixture(scope="module")
def finished(request):
    return run_selected_queries(request, available_queries(), get_data_folder("sf0.1"))


@pytest.mark.parametrize(("name", "measure", "floor"), ACCURACY_METRICS)
def test_model_outperforms_baseline(finished, name, measure, floor):
    assert measure(finished[name].result().rows) > floor
