"""Tests for the query cost of comparing a retrained model with the published model."""

from __future__ import annotations

from datetime import date, datetime

from tastemill.plans import publishing
from tastemill.settings import AlsParams
from tests.support import (
    bag,
    create_entries_df,
    entry,
    create_df,
    get_physical_plan,
    create_ratings_df,
)


def test_excludes_training_pairs_from_test_set_without_aggregation(
    spark, warehouse, monkeypatch
):
    plans, stage = [], publishing.staged
    monkeypatch.setattr(
        publishing,
        "staged",
        lambda df: plans.append(get_physical_plan(df)) or stage(df),
    )
    ratings = create_ratings_df(spark, [(1, 7, 8), (1, 7, 8), (2, 9, 4)])
    users = create_df(spark, [(1, "a"), (2, "b")], "user_id long, user_name string")
    new_entries = [
        entry("a", item, 5.0, fetched_at=datetime(2024, 5, 1)) for item in (7, 9, 9)
    ]
    inputs = (
        ratings,
        users,
        create_entries_df(spark, new_entries),
        date(2024, 4, 1),
        warehouse,
    )
    report = publishing.promote_better_model(*inputs, setting=AlsParams(max_iter=1))
    assert bag(report.select("n_train", "n_test")) == {(3, 2): 2}
    assert plans and "Aggregate" not in "".join(plans)
