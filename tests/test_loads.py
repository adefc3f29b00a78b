"""Tests for full loads, resumable loads and merges."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from tastemill.plans import incremental
from tastemill.plans.conversion import convert_and_write
from tastemill.plans.etl import Crawl, run_etl
from tastemill.plans.training import StaleCohortError, load_and_train
from tastemill.queries.files import scan_shards
from tastemill.schemas import RATINGS, USERS, SchemaError
from tastemill.settings import (
    CohortRule,
    ColumnRoles,
    Inputs,
    Settings,
    Stages,
    TableNames,
)
from tastemill.sources.jdbc import embedded_database
from tastemill.sources.store import TableNotFoundError
from tests.support import (
    bag,
    configured,
    create_entries_df,
    entry,
    fail_on_read,
    create_df,
    partition_sizes,
    create_ratings_df,
)

SETTINGS = Settings(cohort=CohortRule(min_items=1))
USER_FILE_SCHEMA = "file_pos long, user_id string, user_url string"
EXPECTED_TABLES = {
    "users": [(0, "zed", "z"), (1, "amy", None), (2, "twin", "t"), (3, "twin", "u")],
    "items": [(1, None, "One", None)],
    "ratings": [(1, 1, 7), (2, 2, 5), (3, 2, 5), (None, 3, 4)],
    "ratings_filtered": [(1, 1, 7, 1), (2, 2, 5, 1), (3, 2, 5, 1)],
}


@pytest.fixture
def crawl(spark):
    users = [(9, "amy", ""), (4, "zed", "z"), (70, "twin", "u"), (30, "twin", "t")]
    catalog_schema = "anime_id long, anime_url string, title string, main_pic string"
    entries = [
        entry("amy", 1, 7.9, shard="a"),
        entry("amy", 2, None, shard="b"),
        entry("zed", 1, 5.0, "Completed", shard="b"),
        entry("twin", 2, 5.0, shard="c"),
        entry("eve", 3, 4.0, shard="d"),
    ]
    return Crawl(
        create_df(spark, users, USER_FILE_SCHEMA),
        create_df(spark, [(1, "", "One", None)], catalog_schema),
        create_entries_df(spark, entries),
    )


def assert_loaded(store):
    assert {name: bag(store.read(name)) for name in EXPECTED_TABLES} == {
        n: bag(EXPECTED_TABLES[n]) for n in EXPECTED_TABLES
    }


def test_etl_is_idempotent(crawl, warehouse):
    for _ in range(2):
        assert run_etl(crawl, warehouse, SETTINGS) == list(EXPECTED_TABLES)
        assert_loaded(warehouse)


def test_etl_writes_to_jdbc_database(spark, crawl):
    with embedded_database(spark) as database:
        run_etl(crawl, database, SETTINGS)
        assert_loaded(database)


def test_etl_validates_inputs_before_writing(crawl, warehouse):
    with pytest.raises(SchemaError, match="status"):
        run_etl(replace(crawl, entries=crawl.entries.drop("status")), warehouse)
    with pytest.raises(ValueError, match="catalog"):
        run_etl(replace(crawl, items=None), warehouse)
    assert not warehouse.exists("users")


def test_etl_aborts_on_stage_failure(crawl, warehouse):
    with pytest.raises(Exception, match="broken on purpose"):
        run_etl(replace(crawl, entries=fail_on_read(crawl.entries)), warehouse)
    assert [name for name in EXPECTED_TABLES if warehouse.exists(name)] == [
        "users",
        "items",
    ]


def test_ratings_only_load_requires_and_uses_existing_users(spark, crawl, warehouse):
    settings = Settings(stages=Stages.only("ratings"))
    entries_only = Crawl(entries=crawl.entries)
    with pytest.raises(TableNotFoundError, match="users"):
        run_etl(entries_only, warehouse, settings)
    warehouse.replace("users", create_df(spark, [(50, "eve", None)], USERS))
    run_etl(
        entries_only, warehouse, replace(settings, inputs=Inputs(unknown_users="drop"))
    )
    assert warehouse.read("ratings").collect() == [(50, 3, 4)]
    assert warehouse.read("users").collect() == [(50, "eve", None)]
    with pytest.raises(Exception, match="unknown user"):
        run_etl(
            entries_only,
            warehouse,
            replace(settings, inputs=Inputs(unknown_users="error")),
        )


def test_configured_missing_values_are_read_as_null(crawl, warehouse):
    settings = Settings(
        Stages.only("users", "ratings"), Inputs(missing_words=("twin", "eve"))
    )
    run_etl(crawl, warehouse, settings)
    names = [row.user_name for row in sorted(warehouse.read("users").collect())]
    assert names == ["zed", "amy", None, None]
    assert warehouse.read("ratings").collect() == [(1, 1, 7)]


def test_file_table_and_column_names_are_configurable(spark, tmp_path, warehouse):
    (tmp_path / "people.tsv").write_text("member\nzed\namy\n")
    (tmp_path / "films.tsv").write_text("year\tfilm\n1999\t1\n")
    (tmp_path / "votes_1").write_text(
        "member\tfilm\tstars\tstatus\namy\t1\t7.0\tcompleted\n"
    )
    (tmp_path / "votes_2").write_text(
        "status\tstars\tfilm\tmember\ncompleted\t3\t2\tamy\n"
    )
    settings = replace(
        SETTINGS,
        inputs=Inputs(
            "people.tsv", "films.tsv", "votes", user_fields=(), item_fields=("year",)
        ),
        tables=TableNames("people", "films", "votes"),
        columns=ColumnRoles("member", "film", "stars"),
    )
    run_etl(Crawl.from_text(spark, str(tmp_path), settings), warehouse, settings)
    assert warehouse.read("films").first().asDict() == {"film": 1, "year": "1999"}
    cohort = warehouse.read("votes_filtered")
    assert cohort.columns == ["member", "film", "stars", "num_items"]
    assert bag(cohort) == bag([(1, 1, 7, 2), (1, 2, 3, 2)])


def test_reports_shard_missing_required_column(spark, odd_dir, warehouse):
    scan_shards(spark, odd_dir, warehouse)
    rejected_df = warehouse.read("ratings_rejected_shards")
    assert rejected_df.collect() == [("user_anime_3.csv", "status", 1)]


def test_etl_reports_all_rejected_shards(spark, tmp_path, warehouse, caplog):
    names = [f"user_anime_{i}.csv" for i in range(25)]
    for name in names:
        (tmp_path / name).write_text("user_id\tanime_id\namy\t1\n")
    (tmp_path / "user.csv").write_text("user_id\tuser_url\n")
    settings = Settings(Stages.only("users", "ratings"))
    run_etl(Crawl.from_text(spark, str(tmp_path), settings), warehouse, settings)
    rejected_df = warehouse.read("ratings_rejected_shards")
    assert bag(rejected_df) == bag((name, "score, status", 1) for name in names)
    assert "25 shards lack a column" in caplog.text


def test_large_user_file_is_read_in_parallel_preserving_order(
    spark, tmp_path, warehouse
):
    names = [f"user{i * 7919 % 20_000}" for i in range(20_000)]
    (tmp_path / "user.csv").write_text("user_id\tuser_url\n" + "\tu\n".join(names))
    settings = Settings(Stages.only("users"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        crawl = Crawl.from_text(spark, str(tmp_path), settings)
        assert len(partition_sizes(crawl.users)) > 10
        run_etl(crawl, warehouse, settings)
    assert sorted(row[:2] for row in warehouse.read("users").collect()) == list(
        enumerate(names)
    )


@pytest.mark.parametrize(
    "loaded", [("users", "ratings"), ("users", "cohort"), ("ratings",)]
)
def test_training_rejects_stages_that_leave_cohort_stale(crawl, warehouse, loaded):
    with pytest.raises(StaleCohortError):
        load_and_train(crawl, warehouse, Settings(Stages.only(*loaded, "training")))
    assert not warehouse.exists("users")


@pytest.mark.parametrize("stop_after", [1, 3])
def test_resumed_load_writes_rows_exactly_once(spark, crawl, warehouse, stop_after):
    def load(**options):
        users = create_df(spark, EXPECTED_TABLES["users"], USERS)
        loaded_shards = incremental.load_rating_shards(
            crawl.entries, users, warehouse, **options
        )
        return sorted(row.shard for row in loaded_shards.collect())

    assert load(stop_after=stop_after) == list("abcd"[:stop_after])
    assert load(steps=1) == list("abcd"[stop_after:])
    assert load() == []
    assert bag(warehouse.read("ratings").drop("shard")) == bag(
        EXPECTED_TABLES["ratings"]
    )
    expected_report = [("a", 1, 0, 7), ("b", 0, 0, 0), ("c", 2, 0, 10), ("d", 1, 1, 4)]
    assert bag(incremental.build_load_report(warehouse)) == bag(expected_report)


def test_failed_batch_leaves_no_partial_writes(crawl, warehouse):
    def fail_on_shard_d(batch):
        return batch.union(fail_on_read(batch.filter("shard = 'd'")))

    with pytest.raises(Exception, match="broken on purpose"):
        incremental.append_shards(
            crawl.entries, fail_on_shard_d, warehouse, "entries", steps=2
        )
    assert bag(warehouse.read("entries")) == bag(crawl.entries.filter("shard < 'c'"))
    incremental.append_shards(
        crawl.entries, lambda batch: batch, warehouse, "entries", steps=2
    )
    assert bag(warehouse.read("entries")) == bag(crawl.entries)


def test_append_loads_only_new_shards_and_reloads_after_drop(crawl, warehouse):
    def load(entries):
        loaded_shards = incremental.append_shards(
            entries, lambda df: df, warehouse, "entries", 1
        )
        assert bag(warehouse.read("entries")) == bag(entries)
        return sorted(row.shard for row in loaded_shards.collect())

    warehouse.append(
        "entries", crawl.entries.filter("shard = 'b'"), {"finished_shards": ["b"]}
    )
    assert load(crawl.entries.filter("shard IN ('b', 'c')")) == ["c"]
    assert load(crawl.entries) == ["a", "d"]
    warehouse.drop("entries")
    assert load(crawl.entries) == list("abcd")


def test_rejects_entry_with_null_shard(spark, warehouse):
    entries = create_entries_df(
        spark, [entry("amy", 1, 7.0), entry("amy", 2, 7.0, shard=None)]
    )
    with pytest.raises(ValueError, match="must name its shard"):
        incremental.archive_shards(entries, ["user_id"], warehouse, "entries")
    assert not warehouse.exists("entries")


def test_user_merge_preserves_ids_and_is_idempotent(spark, crawl, warehouse):
    warehouse.replace(
        "users", create_df(spark, [(2**40, "amy", "old"), (5, None, "n")], USERS)
    )
    inserted = [(2**40 + 1, "zed", "z"), (2**40 + 2, "twin", "u")]
    expected = [(2**40, "amy", None), (5, None, "n"), *inserted]
    for _ in range(2):
        incremental.merge_user_file(crawl.users, warehouse)
        assert bag(warehouse.read("users")) == bag(expected)


def test_ratings_merge_keeps_latest_score_and_is_idempotent(spark, warehouse):
    earlier = datetime(2024, 3, 1)
    later = datetime(2024, 4, 1)
    users = create_df(spark, [(4, "amy", None), (1, "amy", None)], USERS)
    versions = [(10.0, None), (9.0, earlier), (2.0, later), (3.5, later)]
    rows = [
        entry("amy", 1, score, fetched_at=timestamp) for score, timestamp in versions
    ]
    entries = create_entries_df(
        spark, [*rows, entry("amy", 2, 1.0, "dropped"), entry("eve", 1, 5.0)]
    )
    unchanged_rows = [(1, 2, 6), (1, 2, 6), (None, 1, 6), (4, 1, 6)]
    warehouse.replace(
        "ratings", create_ratings_df(spark, [(1, 1, 7), (1, 1, 8), *unchanged_rows])
    )

    for _ in range(2):
        incremental.merge_crawl(entries, users, warehouse)
        assert bag(warehouse.read("ratings")) == bag([(1, 1, 3), *unchanged_rows])
        assert warehouse.read("ratings_unmatched").collect() == [
            ("eve", 1, 5, None, "a")
        ]
    with pytest.raises(Exception, match="broken on purpose"):
        incremental.merge_crawl(fail_on_read(entries), users, warehouse)
    assert bag(warehouse.read("ratings")) == bag([(1, 1, 3), *unchanged_rows])


def test_quarantines_rows_that_overflow_storage_type(spark, warehouse):
    df = create_df(
        spark, [(2**40, 2**31 - 1), (1, 2**31), (2, None)], "file_pos long, n long"
    )
    assert convert_and_write(df, warehouse, "t") == 1
    assert bag(warehouse.read("t")) == bag([(2**40, 2**31 - 1), (2, None)])
    assert warehouse.read("t_misfits").collect() == [(1, 2**31, ["n"])]
