"""Exact top-N recommendations from a factor model, with ties broken by ascending id."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import l2_normalize
from tastemill.models.als import FEATURES
from tastemill.models.factorization import RAW_PREDICTION, FactorModel
from tastemill.models.search import find_top_matches
from tastemill.operators.catalog import filter_to_catalog, with_title
from tastemill.operators.cohort import drop_null_users
from tastemill.schemas import ITEM, USER


def restrict_to_catalog(model: FactorModel, catalog: DataFrame) -> FactorModel:
    """Return the model without titles missing from the catalog, as they cannot be recommended."""
    return replace(model, items=filter_to_catalog(model.items, catalog))


def recommend_titles_for_users(
    model: FactorModel, ratings: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top `n` titles by predicted score, excluding pairs in `ratings`."""
    return find_top_matches(
        model.users.select(USER, FEATURES),
        model.items.select(ITEM, FEATURES),
        drop_null_users(ratings).select(USER, ITEM),
        model.setting.rank,
        n,
    ).toDF(USER, "place", ITEM, RAW_PREDICTION)


def recommend_named_titles_for_users(
    model: FactorModel, ratings: DataFrame, catalog: DataFrame, n: int = 10
) -> DataFrame:
    """Run `recommend_titles_for_users` on catalog titles only and add the `title` column."""
    recommendations = recommend_titles_for_users(
        restrict_to_catalog(model, catalog), ratings, n
    )
    return with_title(recommendations, catalog).select(
        USER, "place", ITEM, "title", RAW_PREDICTION
    )


def recommend_users_for_titles(
    model: FactorModel, ratings: DataFrame, n: int = 10
) -> DataFrame:
    """Return each title's top `n` users by predicted score, excluding pairs in `ratings`."""
    return find_top_matches(
        model.items.select(ITEM, FEATURES),
        model.users.select(USER, FEATURES),
        drop_null_users(ratings).select(ITEM, USER),
        model.setting.rank,
        n,
    ).toDF(ITEM, "place", USER, RAW_PREDICTION)


def find_nearest_titles(model: FactorModel, n: int = 10) -> DataFrame:
    """Return each title's `n` nearest neighbors by cosine similarity, excluding the title itself."""
    rank = model.setting.rank
    unit_vectors = model.items.select(ITEM, l2_normalize(FEATURES, rank))
    self_pairs = model.items.select(ITEM, F.col(ITEM).alias("other_id"))
    return find_top_matches(unit_vectors, unit_vectors, self_pairs, rank, n).toDF(
        ITEM, "place", "other_id", "similarity"
    )
