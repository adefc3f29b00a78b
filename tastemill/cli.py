"""Command-line interface: run `python -m tastemill <command>` or `spark-submit __main__.py`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tastemill.models.factorization import FactorModel
from tastemill.models.recommend import recommend_named_titles_for_users
from tastemill.plans.etl import Crawl, read_table, table_summary
from tastemill.plans.incremental import merge_users_and_ratings
from tastemill.plans.publishing import publish_recommendations
from tastemill.plans.training import StaleCohortError, load_and_train
from tastemill.queries import available_queries
from tastemill.schemas import SchemaError
from tastemill.settings import Settings, Stages
from tastemill.sources.datasets import read_dataset
from tastemill.sources.jdbc import Database
from tastemill.sources.sql import creates_table, run_query, store_query
from tastemill.sources.store import TableExistsError, TableNotFoundError, TableStore
from tastemill.sources.text import read_lines
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming.jobs import STREAM_JOBS, start_job
from tastemill.streaming.runner import StreamTarget, read_shard_stream

_LOG = logging.getLogger(__name__)
_USER_ERRORS = (
    FileNotFoundError,
    SchemaError,
    StaleCohortError,
    TableExistsError,
    TableNotFoundError,
)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result, if any, or write it to `--output`."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(available_queries().items()):
            print(f"{name:26} {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    try:
        result_df = options.command(SparkSession.builder.getOrCreate(), options)
    except _USER_ERRORS as error:
        raise SystemExit(f"tastemill: {error}") from error
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _run_pipeline(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Load a crawl, filter the cohort, then tune, save and evaluate a model."""
    settings = _load_settings(options)
    if options.stages:
        settings = replace(settings, stages=Stages.only(*options.stages))
    read_crawl = Crawl.from_parquet if options.parquet else Crawl.from_text
    crawl = read_crawl(spark, options.crawl, settings) if options.crawl else Crawl()
    training_result = load_and_train(crawl, _create_store(spark, options), settings)
    if training_result is None:
        return None
    training_result.model.save(
        Warehouse(spark, options.warehouse), settings.tables.model
    )
    return training_result.report


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert a data folder's user and rating dumps into the warehouse, keeping existing ids."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = _load_settings(options)
    merge_users_and_ratings(
        Crawl.for_merging(spark, options.data, settings.columns), warehouse, settings
    )
    merged_tables = [settings.tables.users, settings.tables.ratings]
    return table_summary(warehouse, merged_tables, settings.columns)


def _publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a data folder's dumps, retrain, and replace the recommendations for all users."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = _load_settings(options)
    crawl = Crawl.for_merging(spark, options.data, settings.columns)
    catalog = read_dataset(spark, options.data, "anime_dump", settings.columns)
    publish_recommendations(crawl, catalog, warehouse, settings, n=options.top)
    return warehouse.read(settings.tables.recommendations)


def _drop(spark: SparkSession, options: Namespace) -> None:
    """Drop a stored table. Warehouse data files are not deleted."""
    _create_store(spark, options).drop(options.table)


def _recommend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recommend unrated catalog titles to each user in the saved model."""
    settings = _load_settings(options)
    store = _create_store(spark, options)
    model = FactorModel.load(Warehouse(spark, options.warehouse), settings.tables.model)
    ratings = read_table(store, settings.tables.ratings, settings.columns)
    catalog = read_table(store, settings.tables.items, settings.columns)
    return recommend_named_titles_for_users(model, ratings, catalog, options.top)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a query, CREATE [OR REPLACE] TABLE ... AS or SELECT ... INTO over the stored tables."""
    store = _create_store(spark, options)
    names = options.tables or _load_settings(options).tables.loaded
    tables = {
        name: store.read(name) for name in names if options.tables or store.exists(name)
    }
    statement = options.file or options.text
    parameters = dict(options.param)
    if not creates_table(statement):
        return run_query(spark, statement, tables, parameters)
    _LOG.info(
        "wrote table %s", store_query(spark, statement, tables, store, parameters)
    )
    return None


def _database_sql(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run SQL directly on the database at spark.tastemill.jdbc.url, in its native dialect."""
    database = Database.from_session(spark)
    statement = (
        options.file.read_text(encoding="utf-8") if options.file else options.text
    )
    if not creates_table(statement):
        return database.query(statement.strip().removesuffix(";"))
    _LOG.info("wrote table %s", database.select_into(statement))
    return None


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a warehouse table from incoming Parquet shards."""
    target = StreamTarget(
        Warehouse(spark, options.warehouse), options.table, options.every
    )
    store = _create_store(spark, options)
    settings = _load_settings(options)
    stream_df = read_shard_stream(
        spark, options.shards, options.files_per_batch, settings.columns
    )
    start_job(
        options.job, stream_df, target, store, settings, options.refit
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query over a data folder."""
    return available_queries()[options.name](spark, options.data)


def _lines(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read a folder's text files as numbered lines, the same way raw-file queries do."""
    return read_lines(spark, options.folder)


def _load_settings(options: Namespace) -> Settings:
    return Settings.from_file(options.settings) if options.settings else Settings()


def _create_store(spark: SparkSession, options: Namespace) -> TableStore:
    return (
        Database.from_session(spark)
        if options.database
        else Warehouse(spark, options.warehouse)
    )


def _parse_parameter(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the tables and the model"
    )
    warehouse_parser.add_argument(
        "--settings", type=Path, help="TOML file; what it omits keeps its default"
    )
    store_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    store_parser.add_argument(
        "--database",
        action="store_true",
        help="keep the loaded tables in the database that spark.tastemill.jdbc.url names",
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="or show the first N"
    )
    statement_parser = ArgumentParser(add_help=False)
    statement_group = statement_parser.add_mutually_exclusive_group(required=True)
    statement_group.add_argument("text", nargs="?", help="the statement")
    statement_group.add_argument("--file", type=Path, help="or a file that holds it")

    parser = ArgumentParser(prog="tastemill")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_doc_summary(command)
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run_pipeline, store_parser, output_parser)
    run.add_argument(
        "--crawl", help="folder of the tab-separated user, catalog and rating files"
    )
    run.add_argument(
        "--parquet", action="store_true", help="the crawl is a data folder of dumps"
    )
    run.add_argument(
        "--stages", nargs="+", choices=Stages.names(), help="run only these stages"
    )

    merge = add_command("merge", _merge, warehouse_parser, output_parser)
    merge.add_argument(
        "--data", required=True, help="folder with one Parquet table per input"
    )

    publish = add_command("publish", _publish, warehouse_parser, output_parser)
    publish.add_argument(
        "--data", required=True, help="folder with one Parquet table per input"
    )
    publish.add_argument("--top", type=int, default=10, help="titles per user")

    add_command("drop", _drop, store_parser).add_argument("table")

    recommend = add_command("recommend", _recommend, store_parser, output_parser)
    recommend.add_argument("--top", type=int, default=10, help="titles per user")

    add_command("database-sql", _database_sql, statement_parser, output_parser)
    sql = add_command("sql", _sql, statement_parser, store_parser, output_parser)
    sql.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    sql.add_argument(
        "--tables", nargs="+", help="the tables to bind, if not the four loaded ones"
    )

    stream = add_command("stream", _stream, store_parser)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--shards", required=True, help="folder in which the shards arrive"
    )
    stream.add_argument("--table", required=True, help="the table to maintain")
    stream.add_argument(
        "--every", help="keep running, such as '1 minute'; else stop when drained"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--refit", action="store_true", help="begin the model job with a full fit"
    )

    query = add_command("query", _query, output_parser)
    query.add_argument(
        "name", choices=sorted(available_queries()), metavar="name", help="see list"
    )
    query.add_argument(
        "--data", required=True, help="folder with one Parquet table per input"
    )

    add_command("lines", _lines, output_parser).add_argument("folder")
    return parser
