"""Tests for settings files and the CLI."""

from __future__ import annotations

import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from tastemill.cli import main
from tastemill.queries import available_queries
from tastemill.schemas import USERS
from tastemill.settings import COMPACT_COHORT, Settings
from tastemill.sources.datasets import read_dataset
from tastemill.sources.jdbc import JDBC_PREFIX, embedded_database
from tests.odd_data import write_data_folder, write_table
from tests.support import bag, configured, entry, create_df, create_ratings_df

ROOT = Path(__file__).parents[1]


def test_example_settings_match_defaults_with_compact_cohort():
    assert Settings.from_file(ROOT / "examples/compact.toml") == Settings(
        cohort=COMPACT_COHORT
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[cohorts]", "cohorts"),
        ("[cohort]\ntop = 5", "top"),
        ("[cohort]\nmin_items = 9\nmax_items = 8", "exceeds"),
        ("[cohort]\nsample_percent = 101", "sample_percent"),
        ("[inputs]\nunknown_users = 'skip'", "unknown_users"),
        ("[training]\nfolds = 1", "folds"),
        ("[training]\nranks = []", "at least one"),
        ("[training]\nreg_params = [0.0]", "positive"),
        ("[columns]\nuser_index = 'score'", "of its own"),
    ],
)
def test_invalid_setting_raises_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Settings.from_file(tmp_path / "settings.toml")


def test_list_prints_all_queries(capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(available_queries())


def test_query_prints_or_writes_results(spark, odd_dir, tmp_path, capsys):
    main(["query", "cohort_count", "--data", odd_dir])
    assert "n_users" in capsys.readouterr().out
    main(["query", "user_activity", "--data", odd_dir, "--output", f"{tmp_path}/out"])
    expected = available_queries()["user_activity"](spark, odd_dir)
    assert bag(spark.read.parquet(f"{tmp_path}/out")) == bag(expected)


def test_merge_assigns_new_user_ids_before_upserting_ratings(
    spark, tmp_path, warehouse
):
    warehouse.replace("users", create_df(spark, [(4, "amy", None)], USERS))
    warehouse.replace("ratings", create_ratings_df(spark, [(4, 2, 3)]))
    dumps = {
        "user_dump": [(0, "new")],
        "rating_dump": [entry("new", 2, 8.0), entry("amy", 2, 9.0)],
    }
    main(
        [
            "merge",
            "--data",
            write_data_folder(tmp_path, dumps),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert bag(warehouse.read("ratings")) == bag([(4, 2, 9), (5, 2, 8)])


def test_merge_and_rating_stream_use_configured_column_names(
    spark, tmp_path, warehouse
):
    (settings_path := tmp_path / "settings.toml").write_text(
        "[columns]\nuser = 'member'\nitem = 'item_id'\nscore = 'stars'"
    )
    rename_columns = Settings.from_file(settings_path).columns.to_stored
    warehouse.replace(
        "users", rename_columns(create_df(spark, [(4, "amy", None)], USERS))
    )
    warehouse.replace("ratings", rename_columns(create_ratings_df(spark, [(4, 2, 3)])))
    dumps = {
        "user_dump": [(0, "new")],
        "rating_dump": [entry("new", 2, 8.0), entry("amy", 2, 9.0)],
    }
    for name in dumps:
        df = read_dataset(spark, write_data_folder(tmp_path, dumps), name)
        rename_columns(df).write.parquet(f"{tmp_path}/renamed/{name}.parquet")

    common_args = [f"--warehouse={warehouse.root}", f"--settings={settings_path}"]
    main(["merge", f"--data={tmp_path}/renamed", *common_args])
    shards_arg = f"--shards={tmp_path}/renamed/rating_dump.parquet"
    main(["stream", "ratings", shards_arg, "--table=ratings", *common_args])
    assert warehouse.read("ratings").columns == ["member", "item_id", "stars"]
    assert bag(warehouse.read("ratings")) == bag([(4, 2, 9), (5, 2, 8)] * 2)


def test_database_sql_uses_native_dialect(spark, capsys):
    with (
        embedded_database(spark) as database,
        configured(spark, {f"{JDBC_PREFIX}url": database.url}),
    ):
        database.replace("t", spark.range(5))
        main(["database-sql", 'SELECT "id" * 100 AS n INTO hundreds FROM t'])
        main(
            [
                "database-sql",
                "SELECT n FROM hundreds ORDER BY n DESC FETCH FIRST ROW ONLY;",
            ]
        )
    assert "|400|" in capsys.readouterr().out


def test_raw_files_can_be_validated_before_loading(spark, tmp_path, capsys):
    (tmp_path / "user_anime_1.csv").write_text("user_id\tanime_id\tscore\n")
    main(["lines", str(tmp_path), "--output", f"{tmp_path}/data/shard_lines.parquet"])
    main(["query", "shard_header_check", "--data", f"{tmp_path}/data"])
    assert "rejected" in capsys.readouterr().out


def test_stream_appends_to_ratings_table_after_full_load(spark, tmp_path, warehouse):
    warehouse.replace("users", create_df(spark, [(1, "amy", None)], USERS))
    warehouse.replace("ratings", create_ratings_df(spark, [(1, 2, 3)]))
    (landing_dir := tmp_path / "landing").mkdir()
    write_table(landing_dir / "0.parquet", "rating_dump", [entry("amy", 7, 5.0)])
    path_args = ["--shards", str(landing_dir), "--warehouse", warehouse.root]
    main(["stream", "ratings", *path_args, "--table", "ratings"])
    assert bag(warehouse.read("ratings")) == bag([(1, 2, 3), (1, 7, 5)])


def test_run_without_shards_fails_before_writing_table(tmp_path, warehouse):
    with pytest.raises(SystemExit, match="no file with 'user_anime'"):
        main(
            [
                "run",
                "--crawl",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
                "--stages=ratings",
            ]
        )
    assert not warehouse.exists("ratings")
