"""Tests for data quality audits, covering edge cases and shuffle volume."""

from __future__ import annotations

from tastemill.operators.audits import reconcile_completed_counts
from tests.support import bag, create_entries_df, entry, create_df, count_shuffled_rows

PROFILES_SCHEMA = "file_pos long, user_id string, num_completed int"


def test_reconciliation_shuffles_each_entry_at_most_once(spark):
    profiles = create_df(spark, [(0, "7", 300)], PROFILES_SCHEMA)
    entries = spark.range(20_000, numPartitions=4).selectExpr(
        "string(id % 4000) AS user_id",
        "id div 4000 AS anime_id",
        "'completed' AS status",
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: reconcile_completed_counts(profiles, entries)
        )
        <= 20_000
    )


def test_reconciliation_counts_distinct_items_with_dirty_or_skewed_input(
    spark, either_plan
):
    # These usernames are fictional.
    reported_counts = [("amy", 5), ("amy", 1), ("Amy", 2), ("bob", 1), ("bot", 900)]
    reported_counts += [("", 1), (None, 1), ("eve", None)]
    profiles = create_df(
        spark, [(pos, *row) for pos, row in enumerate(reported_counts)], PROFILES_SCHEMA
    )
    completed = [
        ("amy", 1),
        ("amy", 1),
        ("amy", 2**40),
        ("amy", None),
        ("amy ", 3),
        ("bob", None),
    ]
    completed += [("", 1), (None, 1), ("eve", 1), ("bot", None)]
    completed += [("bot", item % 800) for item in range(1600)]
    rows = [entry(name, item, None) for name, item in completed]
    rows += [entry("amy", 4, 7.0, "dropped"), entry("amy", 5, 7.0, None)]
    expected = [
        (0, "amy", 5, 2, 3),
        (1, "amy", 1, 2, -1),
        (2, "Amy", 2, 0, 2),
        (3, "bob", 1, 0, 1),
    ]
    expected += [(4, "bot", 900, 800, 100)]
    assert bag(
        reconcile_completed_counts(profiles, create_entries_df(spark, rows))
    ) == bag(expected)
    expected_without_entries = [(pos, name, n, 0, n) for pos, name, n, *_ in expected]
    assert bag(
        reconcile_completed_counts(profiles, create_entries_df(spark, []))
    ) == bag(expected_without_entries)
