"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.joins import BROADCAST_BYTES
from tastemill.operators.skew import HOT_KEY_ROWS_CONF
from tastemill.schemas import RATING_DUMP, RATINGS
from tastemill.sources.datasets import DATASETS, dataset_path
from tastemill.sources.reports import create_report_df

# Force large-data plans: disable broadcast joins and treat keys with a few dozen rows as hot.
AT_SCALE_CONF = {
    BROADCAST_BYTES: -1,
    HOT_KEY_ROWS_CONF: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def create_local_session() -> SparkSession:
    """Get or create the local SparkSession for a test run."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_folder(name: str) -> str:
    """Return the path of the named data directory under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows."""
    return create_report_df(
        spark, list(rows), schema if isinstance(schema, str) else schema.toDDL()
    )


def create_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ratings DataFrame from (user id, anime id, score) rows."""
    return create_df(spark, rows, RATINGS)


def entry(
    username, anime_id, score, status="completed", fetched_at=None, shard="a"
) -> tuple:
    """Build one rating dump row."""
    return (username, anime_id, score, status, None, fetched_at, shard)


def create_entries_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a rating dump DataFrame from rows built by `entry`."""
    return create_df(spark, rows, RATING_DUMP)


def fail_on_read(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task reading a row."""
    return rows.filter(
        F.assert_true(F.spark_partition_id() < 0, "broken on purpose").isNull()
    )


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparisons."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in collected
    )


def partition_sizes(rows: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return list(
        Counter(
            row[0] for row in rows.select(F.spark_partition_id()).collect()
        ).values()
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(spark: SparkSession, query: Callable[[], DataFrame]) -> int:
    """Run a query and count the rows that it shuffles for its checkpoints and its result."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=checkpoint
    ) as spy:
        result = query()
    result.collect()
    executed_dfs = [result, *(call.args[0] for call in spy.call_args_list)]
    return sum(
        _count_exchange_rows(df._jdf.queryExecution().executedPlan())
        for df in executed_dfs
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def refusing_slow_plans(spark: SparkSession) -> Iterator[None]:
    """Fail any write or checkpoint in the block whose plan contains one of `SLOW_OPERATORS`."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def validate_plan(rows: DataFrame) -> DataFrame:
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        assert not any(operator in plan for operator in SLOW_OPERATORS), plan
        return rows

    with mock.patch.multiple(
        df_class,
        write=property(lambda rows: write(validate_plan(rows))),
        checkpoint=lambda rows: checkpoint(validate_plan(rows)),
    ):
        yield


@dataclass(frozen=True)
class Result:
    """The collected rows, column types and physical plan of a query."""

    rows: list[Row]
    dtypes: list[tuple[str, str]]
    plan: str


def run_selected_queries(
    request: pytest.FixtureRequest, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future[Result]]:
    """Concurrently run the queries given by the `name` parameter of the module's selected tests."""
    spark = request.getfixturevalue("spark")
    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = {
        test.callspec.params.get("name") for test in tests if hasattr(test, "callspec")
    }

    def run_query(name: str) -> Result:
        df = queries[name](spark, data_dir)
        plan = get_physical_plan(df)
        return Result(df.collect(), df.dtypes, plan)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in queries
            if name in selected_names
        }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each dataset in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(dataset_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB statement against the datasets in `data_dir` and return its rows."""
    return connect_duckdb(data_dir).sql(statement).fetchall()


def assert_matches_sql(result: Result, statement: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB statement, with a tolerance for floats."""
    expected = connect_duckdb(data_dir).sql(statement)
    types = [_SPARK_TYPES.get(str(t), str(t).lower()) for t in expected.types]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} != {types}"
    actual_rows = sorted(map(tuple, result.rows), key=_sort_key)
    expected_rows = sorted(expected.fetchall(), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _count_exchange_rows(node) -> int:
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        return _count_exchange_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return _count_exchange_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return rows_written + sum(
        _count_exchange_rows(children.apply(i)) for i in range(children.size())
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], non_floats, floats


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
