"""Jobs that refresh the published model and its recommendations from new crawls."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.concurrency import map_jobs
from tastemill.functions.scores import rmse
from tastemill.models.factorization import (
    PREDICTION,
    RAW_PREDICTION,
    FactorModel,
    fit_model,
)
from tastemill.models.recommend import recommend_titles_for_users, restrict_to_catalog
from tastemill.operators.cohort import drop_null_users
from tastemill.operators.ingest import resolve_users, extract_valid_ratings
from tastemill.operators.joins import lookup
from tastemill.operators.skew import deduplicate_hot_key_rows
from tastemill.plans.etl import Crawl, read_table
from tastemill.plans.incremental import merge_users_and_ratings
from tastemill.schemas import FETCHED_AT, ITEM, SCORE, USER
from tastemill.scratch import checkpointed, staged
from tastemill.settings import AlsParams, Settings, TableNames
from tastemill.sources.reports import create_report_df
from tastemill.sources.warehouse import Warehouse

_COMPARISON = (
    "model string, n_train bigint, n_test bigint, n_scored bigint, n_common bigint, rmse double,"
    " published boolean"
)


def publish_recommendations(
    crawl: Crawl,
    catalog: DataFrame,
    warehouse: Warehouse,
    settings: Settings = Settings(),
    setting: AlsParams = AlsParams(),
    n: int = 10,
) -> None:
    """Merge a crawl, retrain and save the model, and overwrite each user's top `n` recommendations.

    Each table is replaced atomically and the recommendations are written last, so the previous ones
    remain readable after a failure. Rerunning with the same crawl adds no users or ratings.
    """
    tables, roles = settings.tables, settings.columns
    merge_users_and_ratings(crawl, warehouse, settings)
    ratings = drop_null_users(read_table(warehouse, tables.ratings, roles))
    model = fit_model(ratings, setting)
    model.save(warehouse, tables.model)
    users = read_table(warehouse, tables.users, roles).select(USER)
    recs = _recommend_with_fallback(
        restrict_to_catalog(model, catalog), users, ratings, n
    )
    warehouse.replace(tables.recommendations, roles.to_stored(recs))


def promote_better_model(
    ratings: DataFrame,
    users: DataFrame,
    entries: DataFrame,
    cut_off: date,
    warehouse: Warehouse,
    table: str = TableNames.model,
    setting: AlsParams = AlsParams(),
) -> DataFrame:
    """Publish a model trained on `ratings`, then promote a candidate model if its RMSE is lower.

    The candidate also trains on the entries fetched before `cut_off`. Both models are tested on the
    remaining entries whose (user, item) pair is in neither training set, and compared on the
    `n_common` rows that both can score. If there are no such rows, the current model is kept.
    Returns a report with one row per model.
    """
    timestamped = extract_valid_ratings(entries, FETCHED_AT).filter(
        F.col(FETCHED_AT).isNotNull()
    )
    incoming = staged(resolve_users(timestamped, users, on_unknown="drop"))
    before_cutoff = F.col(FETCHED_AT).cast("date") < cut_off
    base = drop_null_users(ratings).select(USER, ITEM, SCORE)
    train_sets = {
        "current": base,
        "candidate": base.union(incoming.filter(before_cutoff).select(base.columns)),
    }
    fitted = map_jobs(
        warehouse.spark, lambda df: fit_model(df, setting), train_sets.values()
    )
    models = dict(zip(train_sets, fitted))
    models["current"].save(warehouse, table)

    train_pairs = staged(
        deduplicate_hot_key_rows(train_sets["candidate"].select(USER, ITEM), USER)
    )
    test_df = lookup(incoming.filter(~before_cutoff), train_pairs, [USER, ITEM], "anti")
    for name, model in models.items():
        predictions = model.predict(test_df, keep_unseen=True)
        test_df = predictions.drop(RAW_PREDICTION).withColumnRenamed(PREDICTION, name)
    is_common = F.col("current").isNotNull() & F.col("candidate").isNotNull()
    n_test, n_common, n_scored, rmses = test_df.agg(
        F.count("*"),
        F.count_if(is_common),
        F.struct([F.count(name).alias(name) for name in models]),
        F.struct(
            [rmse(F.col(SCORE), F.when(is_common, F.col(m))).alias(m) for m in models]
        ),
    ).first()

    best_name = (
        "candidate" if n_common and rmses.candidate < rmses.current else "current"
    )
    if best_name == "candidate":
        models[best_name].save(warehouse, table)
    report_rows = [
        (
            name,
            train_df.count(),
            n_test,
            n_scored[name],
            n_common,
            rmses[name],
            name == best_name,
        )
        for name, train_df in train_sets.items()
    ]
    return create_report_df(warehouse.spark, report_rows, _COMPARISON)


def _recommend_with_fallback(
    model: FactorModel, users: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Recommend the top `n` items per user, using the most-rated items for cold-start users."""
    known_users = checkpointed(model.users.join(users, USER, "semi"))
    counts = known_users.select(USER, F.col("n_rows").alias("n_ratings"))
    personalized = lookup(
        recommend_titles_for_users(replace(model, users=known_users), ratings, n),
        counts,
        [USER],
    )

    popular_ids = [
        row[ITEM] for row in model.items.orderBy(F.desc("n_rows"), ITEM).take(n)
    ]
    fallback = (
        users.join(known_users, USER, "anti")
        .select(
            USER,
            F.posexplode(F.lit(popular_ids).cast("array<long>")).alias("place", ITEM),
        )
        .withColumns({"place": F.col("place") + 1, "n_ratings": F.lit(0)})
    )
    recs = personalized.unionByName(fallback, allowMissingColumns=True)
    return recs.select(USER, "place", ITEM, "n_ratings", RAW_PREDICTION)
