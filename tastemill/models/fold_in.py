"""ALS fold-in: solve for one side's vectors while holding the other side's fixed.

Least squares only needs a small upper-triangular matrix of sums from an id's ratings, its
`moments`. Spark sums these like any other aggregate, so even the most active user reaches the
solver as one row, and the moments of new ratings can be added incrementally to existing ones.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill import kernels
from tastemill.functions.vectors import aggregate_elementwise
from tastemill.models.als import FEATURES
from tastemill.models.als_blocks import default_factor
from tastemill.models.factorization import FactorModel
from tastemill.operators.joins import lookup
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import checkpointed
from tastemill.settings import AlsParams

MOMENTS = "moments"


def fold_in(model: FactorModel, ratings: DataFrame, key: str) -> DataFrame:
    """Compute a vector for each user, identified by `key`, from their ratings of fitted titles.

    Returns `n_ratings`, `features` and the unclamped `fit_rmse` on those ratings.
    """
    rank = model.setting.rank
    solved = _solve(
        _aggregate_moments(ratings, key, model.items, ITEM, rank), model.setting
    )
    # With v = (features, -1), the squared error is the quadratic form of the moments in v.
    v = _moment_terms(rank, "-1")
    squared_error = " + ".join(
        f"{MOMENTS}[{moment_index}] * {v[i]} * {v[j]} * {1 if i == j else 2}"
        for moment_index, (i, j) in enumerate(_upper_triangle_indices(rank))
    )
    fit_rmse = F.sqrt(F.greatest(F.expr(squared_error), F.lit(0.0)) / F.col("n_rows"))
    return solved.select(
        key, F.col("n_rows").alias("n_ratings"), FEATURES, fit_rmse.alias("fit_rmse")
    )


def with_moments(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return the model with the moments of its ratings, so that `fold_in_ratings` can update it."""
    rank = model.setting.rank

    def attach_moments(
        factors: DataFrame, key: str, partners: DataFrame, partner_key: str
    ) -> DataFrame:
        moments = _aggregate_moments(ratings, key, partners, partner_key, rank)
        return moments.join(factors.select(key, FEATURES), key)

    return FactorModel(
        attach_moments(model.users, USER, model.items, ITEM),
        attach_moments(model.items, ITEM, model.users, USER),
        model.setting,
    )


def fold_in_ratings(
    model: FactorModel, ratings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return updated rows for the users and titles in new ratings. The model must have moments.

    User vectors are initialized from the existing title vectors, or to a default if none apply.
    Titles are solved against those initial vectors, then users against the updated titles, so every
    rating contributes to both sides. Previous ratings are not read again: until the next full fit,
    their moments reflect the partner vectors they were originally computed with.
    """
    rank = model.setting.rank
    user_ids, item_ids = (
        checkpointed(ratings.select(key).distinct()) for key in (USER, ITEM)
    )
    previous_moments = {
        key: checkpointed(
            lookup(factors, affected_ids, [key], "semi").select(key, "n_rows", MOMENTS)
        )
        for key, factors, affected_ids in (
            (USER, model.users, user_ids),
            (ITEM, model.items, item_ids),
        )
    }

    def update_factors(key: str, partners: DataFrame, partner_key: str) -> DataFrame:
        moments = _aggregate_moments(
            ratings, key, partners, partner_key, rank, previous_moments[key]
        )
        return _solve(moments, model.setting)

    default_vector = F.lit([default_factor(rank)] * rank).cast("array<float>")
    initial_users = user_ids.join(update_factors(USER, model.items, ITEM), USER, "left")
    initial_users = checkpointed(
        initial_users.select(USER, F.coalesce(FEATURES, default_vector).alias(FEATURES))
    )
    items = checkpointed(update_factors(ITEM, initial_users, USER))
    return checkpointed(update_factors(USER, items, ITEM)), items


def _upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(rank + 1), 2))


def _moment_terms(rank: int, last_term: str) -> list[str]:
    return [*[f"double({FEATURES}[{i}])" for i in range(rank)], f"double({last_term})"]


def _aggregate_moments(
    ratings: DataFrame,
    key: str,
    partners: DataFrame,
    partner_key: str,
    rank: int,
    previous_moments: DataFrame | None = None,
) -> DataFrame:
    """Per key, count the rows with a partner vector and sum their (vector, score) outer products.

    `previous_moments`, if given, has the output schema and is merged in the same shuffle.
    """
    terms = _moment_terms(rank, f"if({FEATURES} IS NULL, NULL, {SCORE})")
    products = ", ".join(
        f"{terms[i]} * {terms[j]}" for i, j in _upper_triangle_indices(rank)
    )
    joined = lookup(
        ratings, partners.select(partner_key, FEATURES), [partner_key], "left"
    )
    has_vector = F.col(FEATURES).isNotNull().cast("long").alias("n_rows")
    partial_moments = joined.select(
        key, has_vector, F.expr(f"array({products})").alias(MOMENTS)
    )
    if previous_moments is not None:
        partial_moments = partial_moments.unionByName(previous_moments)
    moment_sums = aggregate_elementwise(
        "sum", MOMENTS, len(_upper_triangle_indices(rank))
    ).alias(MOMENTS)
    return partial_moments.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"), moment_sums
    )


def _solve(moments: DataFrame, params: AlsParams) -> DataFrame:
    rank = params.rank
    solver = F.arrow_udf(
        lambda sums, penalties: kernels.solve_non_negative_ridge_arrow(
            sums, penalties, rank
        ),
        "array<float>",
    )
    penalty = F.col("n_rows") * float(params.reg_param)
    return moments.filter(F.col("n_rows") > 0).withColumn(
        FEATURES, solver(MOMENTS, penalty)
    )
