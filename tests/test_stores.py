"""Tests for the Parquet warehouse and the JDBC database connector."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill.schemas import SchemaError
from tastemill.sources.files import HadoopFileSystem
from tastemill.sources.jdbc import JDBC_PREFIX, Database, embedded_database
from tastemill.sources.store import TableExistsError, TableNotFoundError
from tastemill.sources.warehouse import Warehouse
from tests.support import (
    bag,
    configured,
    fail_on_read,
    create_df,
    partition_sizes,
    create_ratings_df,
)

OLD_ROWS = [(1, "old"), (1, "old")]
NEW_ROWS = [(2**40, ' \t"é\\ '), (None, None)]


def table(spark, rows):
    return create_df(spark, rows, "id long, text string")


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded:
        yield embedded


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def test_write_respects_if_exists_mode(spark, store):
    assert not store.exists("t")
    store.write("t", table(spark, OLD_ROWS), if_exists="fail")
    with pytest.raises(TableExistsError):
        store.write("t", table(spark, NEW_ROWS), if_exists="fail")
    store.write("t", table(spark, NEW_ROWS).select("text", "id"), if_exists="append")
    assert bag(store.read("t")) == bag(OLD_ROWS + NEW_ROWS)
    store.write("t", table(spark, NEW_ROWS), if_exists="replace")
    assert bag(store.read("t")) == bag(NEW_ROWS)
    with pytest.raises(ValueError, match="if_exists"):
        store.write("t", table(spark, NEW_ROWS), if_exists="merge")


def test_reading_a_missing_table_raises(store):
    with pytest.raises(TableNotFoundError, match="absent"):
        store.read("absent")


@pytest.mark.parametrize(
    "columns", [["id"], ["*", "1 AS more"], ["text AS id", "text"]]
)
def test_append_rejects_schema_mismatch(spark, store, columns):
    store.append("t", table(spark, OLD_ROWS))
    with pytest.raises(SchemaError):
        store.append("t", table(spark, NEW_ROWS).selectExpr(*columns))
    assert bag(store.read("t")) == bag(OLD_ROWS)


def test_replace_supports_reading_from_target_table(spark, store):
    store.replace("t", table(spark, OLD_ROWS))
    store.replace("t", store.read("t").withColumn("id", F.col("id") + 1))
    assert bag(store.read("t")) == {(2, "old"): 2}


def test_failed_warehouse_write_preserves_rows_and_metadata(spark, warehouse):
    warehouse.append("t", table(spark, OLD_ROWS), {"step": 1})
    for write in (warehouse.append, warehouse.replace):
        with pytest.raises(Exception, match="broken on purpose"):
            write(
                "t",
                table(spark, NEW_ROWS).union(fail_on_read(table(spark, NEW_ROWS))),
                {"step": 2},
            )
    reopened = Warehouse(spark, warehouse.root)
    assert (bag(reopened.read("t")), reopened.notes("t")) == (
        bag(OLD_ROWS),
        {"step": 1},
    )


def test_failed_database_write_preserves_rows_and_drops_staging_table(
    spark, database, monkeypatch
):
    database.append("t", table(spark, OLD_ROWS))
    with pytest.raises(Exception, match="Syntax error"):
        database.append("t", table(spark, NEW_ROWS), along_with=["NO STATEMENT"])
    original_write = database._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("broken on purpose")

    monkeypatch.setattr(database, "_write", write_and_fail)
    for mode in ("append", "replace"):
        with pytest.raises(OSError, match="broken on purpose"):
            database.write("t", table(spark, NEW_ROWS), mode)
    assert bag(database.read("t")) == bag(OLD_ROWS)
    assert (
        database.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).count()
        == 1
    )


def test_dropped_table_can_be_recreated_with_different_schema(spark, store):
    store.drop("t")
    store.append("t", table(spark, OLD_ROWS))
    store.drop("t")
    assert not store.exists("t")
    store.append("t", spark.range(1))
    assert store.read("t").collect() == [(0,)]


def test_small_appends_are_compacted_without_rewriting_large_batch(spark, warehouse):
    warehouse.append("t", spark.range(100_000))
    large_batch_files = set(warehouse.read("t").inputFiles())
    for step in range(1, 18):
        warehouse.append("t", spark.range(-step, 1 - step, numPartitions=1))
    files = set(warehouse.read("t").inputFiles())
    assert large_batch_files < files and len({Path(file).parent for file in files}) <= 8
    assert (
        warehouse.read("t").agg(F.count("*"), F.count_distinct("id")).first()
        == (100_017,) * 2
    )


def test_reader_keeps_snapshot_after_table_is_replaced(spark, warehouse):
    warehouse.replace("t", table(spark, OLD_ROWS))
    snapshot_df = warehouse.read("t")
    warehouse.replace("t", table(spark, NEW_ROWS))
    assert (
        bag(snapshot_df)
        == bag(OLD_ROWS)
        == bag(spark.read.parquet(*warehouse.unused_folders("t")))
    )


def test_upserts_keep_max_row_per_key_and_are_eventually_compacted(spark, warehouse):
    for step in (3, 9, 0, 1, 2, 4, 5, 6, 8, 7):
        warehouse.upsert(
            "t", table(spark, [(step % 2, str(step))]), ["id"], {"step": step}
        )
        assert warehouse.notes("t") == {"step": step}
    assert bag(warehouse.read("t")) == bag([(0, "8"), (1, "9")])
    assert len({Path(file).parent for file in warehouse.read("t").inputFiles()}) == 2
    with pytest.raises(ValueError, match="keys"):
        warehouse.append("t", table(spark, OLD_ROWS))


def test_warehouse_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../elsewhere", table(spark, OLD_ROWS))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    fs.create_text(str(tmp_path), "version", "first é")
    with pytest.raises(FileExistsError):
        fs.create_text(str(tmp_path), "version", "second")
    assert fs.read_text(f"{tmp_path}/version") == "first é"


def test_jdbc_partitions_are_balanced_and_include_null_and_extreme_ids(spark, database):
    user_ids = [17] * 6 + [None, -(2**63), 2**63 - 1, -3]
    ratings = [
        (user_id, anime_id, 5) for user_id in user_ids for anime_id in range(-40, 40)
    ]
    database.replace("ratings", create_ratings_df(spark, ratings))
    assert bag(database.read("ratings")) == bag(ratings)
    sizes = partition_sizes(database.read("ratings"))
    assert len(sizes) == database.connections + 1 and max(sizes) <= 2 * min(sizes)
    partitioned_df = database.read("ratings", ['"anime_id" < 0', '"anime_id" >= 0'])
    assert partition_sizes(partitioned_df) == [400, 400]


def test_database_write_retries_after_duplicate_commit(spark, database, monkeypatch):
    original_write = database._write

    def duplicate_first_write(name, df, mode):
        monkeypatch.undo()
        original_write(name, df, mode)
        original_write(name, df, "append")

    monkeypatch.setattr(database, "_write", duplicate_first_write)
    database.replace("t", table(spark, OLD_ROWS))
    assert bag(database.read("t")) == bag(OLD_ROWS)


def test_database_from_session_reads_jdbc_config(spark, database):
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_session(spark)
    with configured(
        spark, {f"{JDBC_PREFIX}url": database.url, f"{JDBC_PREFIX}connections": 2}
    ):
        session_database = Database.from_session(spark)
    session_database.replace("t", table(spark, OLD_ROWS))
    assert session_database.connections == 2
    assert database.query('SELECT SUM("id") AS total FROM t').first()[0] == 2
