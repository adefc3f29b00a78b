"""ETL job that loads a crawl's user, catalog and rating files into the four output tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tastemill import schemas
from tastemill.operators.cohort import build_cohort_table
from tastemill.operators.ingest import (
    assign_user_ids,
    resolve_users,
    extract_valid_ratings,
)
from tastemill.operators.lines import parse_file
from tastemill.operators.shards import ShardDirectory
from tastemill.operators.storage import normalize_missing_values
from tastemill.schemas import (
    FILE_POS,
    ITEM,
    SCORE,
    USER,
    conform_to_schema,
    require_columns,
)
from tastemill.settings import ColumnRoles, Settings
from tastemill.sources.datasets import dataset_path, read_dataset
from tastemill.sources.store import TableStore
from tastemill.sources.text import read_delimited, read_lines

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Crawl:
    """The three input DataFrames of a crawl. An input may be None if its stage is disabled.

    `users` has a `file_pos` column of any sortable type that records the source file's row order.
    For text input, `rejected` lists the shards that could not be read.
    """

    users: DataFrame | None = None
    items: DataFrame | None = None
    entries: DataFrame | None = None
    rejected: DataFrame | None = None

    @classmethod
    def from_text(
        cls, spark: SparkSession, input_dir: str, settings: Settings
    ) -> Crawl:
        """Read the tab-separated files required by the enabled stages."""
        stages, inputs = settings.stages, settings.inputs
        user_schema, item_schema, entry_schema = input_schemas(settings)

        def read_tsv(file_name: str, schema: StructType, ordered: bool) -> DataFrame:
            return read_delimited(
                spark,
                f"{input_dir}/{file_name}",
                schema,
                multi_line=inputs.multi_line,
                with_file_pos=ordered,
            )

        users = (
            read_tsv(inputs.user_file, user_schema, ordered=True)
            if stages.users
            else None
        )
        items = (
            read_tsv(inputs.item_file, item_schema, ordered=False)
            if stages.items
            else None
        )
        if not stages.ratings:
            return cls(users, items)
        lines = read_lines(spark, input_dir, inputs.shard_marker)
        shards = ShardDirectory(lines, entry_schema, inputs.shard_marker)
        return cls(users, items, shards.entries(), shards.rejected())

    @classmethod
    def from_lines(cls, lines: DataFrame, settings: Settings) -> Crawl:
        """Parse a full crawl from the numbered lines returned by `read_lines`."""
        inputs = settings.inputs
        user_schema, item_schema, entry_schema = input_schemas(settings)
        shards = ShardDirectory(lines, entry_schema, inputs.shard_marker)
        return cls(
            parse_file(lines, inputs.user_file, user_schema).withColumnRenamed(
                "line_no", FILE_POS
            ),
            parse_file(lines, inputs.item_file, item_schema),
            shards.entries(),
            shards.rejected(),
        )

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> Crawl:
        """Read the Parquet dumps in `data_dir` required by the enabled stages."""
        stages = settings.stages
        datasets = dict(
            user_dump=stages.users, anime_dump=stages.items, rating_dump=stages.ratings
        )
        return cls(
            *[
                spark.read.parquet(dataset_path(data_dir, name)) if enabled else None
                for name, enabled in datasets.items()
            ]
        )

    @classmethod
    def for_merging(
        cls, spark: SparkSession, data_dir: str, roles: ColumnRoles = ColumnRoles()
    ) -> Crawl:
        """Read and validate the user and rating dumps, and standardize their column names."""
        return cls(
            users=read_dataset(spark, data_dir, "user_dump", roles),
            entries=read_dataset(spark, data_dir, "rating_dump", roles),
        )


def input_schemas(settings: Settings) -> tuple[StructType, StructType, StructType]:
    """Return the schemas for the user file, catalog and shards, using source column names."""

    def build_schema(base_schema: StructType, names: Iterable[str]) -> StructType:
        types = {field.name: field.dataType for field in base_schema}
        return StructType(
            [
                StructField(settings.columns.stored(n), types.get(n, StringType()))
                for n in names
            ]
        )

    return (
        build_schema(schemas.USER_DUMP, [USER, *settings.inputs.user_fields]),
        build_schema(schemas.CATALOG_DUMP, [ITEM, *settings.inputs.item_fields]),
        build_schema(schemas.LIST_ENTRY, schemas.LIST_ENTRY.names),
    )


def run_etl(
    crawl: Crawl, store: TableStore, settings: Settings = Settings()
) -> list[str]:
    """Run the enabled stages and return the names of the tables they overwrote.

    All inputs are validated before anything is written. Each stage reads its upstream tables from
    the store, so it can also use the output of an earlier run. Any failure aborts the run.
    """
    stages = settings.stages
    tables = settings.tables
    roles = settings.columns
    crawl = _validate_inputs(crawl, settings)
    written_tables = []

    def overwrite(name: str, df: DataFrame) -> None:
        store.replace(name, roles.to_stored(df))
        _LOG.info("replaced table %s", name)
        written_tables.append(name)

    if stages.users:
        overwrite(tables.users, assign_user_ids(normalize_missing_values(crawl.users)))
    if stages.items:
        overwrite(tables.items, normalize_missing_values(crawl.items))
    if stages.ratings:
        if crawl.rejected is not None:
            write_rejected_shards(crawl.rejected, store, tables.rejected_shards)
        users = read_table(store, tables.users, roles)
        valid_ratings = extract_valid_ratings(crawl.entries)
        overwrite(
            tables.ratings,
            resolve_users(valid_ratings, users, settings.inputs.unknown_users),
        )
    if stages.cohort:
        ratings = read_table(store, tables.ratings, roles)
        overwrite(tables.cohort, build_cohort_table(ratings, settings.cohort))
    return written_tables


def write_rejected_shards(rejected: DataFrame, store: TableStore, table: str) -> None:
    """Write the rejected shards and their missing columns to `table`, and log the count."""
    missing_cols = F.array_join("missing_columns", ", ").alias("missing_columns")
    store.replace(table, rejected.select("file_name", missing_cols, "n_lines"))
    if total := store.read(table).count():
        _LOG.warning(
            "%d shards lack a column and are not read; see %s in %s",
            total,
            table,
            store,
        )


def read_table(store: TableStore, name: str, roles: ColumnRoles) -> DataFrame:
    """Read a stored table and rename its columns to the standard names used by the operators."""
    return roles.to_standard(store.read(name))


def table_summary(
    store: TableStore, table_names: Sequence[str], roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Return each table's row count and, where applicable, distinct users, items and score sum."""

    def summarize_table(name: str) -> DataFrame:
        df = read_table(store, name, roles)
        metrics = (
            ("n_users", USER, F.count_distinct(USER)),
            ("n_items", ITEM, F.count_distinct(ITEM)),
            ("score_sum", SCORE, F.coalesce(F.sum(SCORE), F.lit(0))),
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            *[
                (agg_expr if column in df.columns else F.lit(None).cast("long")).alias(
                    metric_name
                )
                for metric_name, column, agg_expr in metrics
            ],
        )

    return reduce(DataFrame.unionByName, map(summarize_table, table_names))


def _validate_inputs(crawl: Crawl, settings: Settings) -> Crawl:
    """Validate the inputs of the enabled stages and select only their declared columns."""

    def validate(
        df: DataFrame | None, schema: StructType, source: str, *extra_cols: str
    ) -> DataFrame:
        if df is None:
            raise ValueError(f"{source} is needed by a stage that is switched on")
        require_columns(df, extra_cols, source)
        expected_schema = StructType(
            [*schema, *[df.schema[name] for name in extra_cols]]
        )
        df = settings.columns.to_standard(
            conform_to_schema(df, expected_schema, source)
        )
        null_markers = list(settings.inputs.missing_words)
        return df.replace(null_markers, None) if null_markers else df

    stages = settings.stages
    user_schema, item_schema, entry_schema = input_schemas(settings)
    return Crawl(
        users=(
            validate(crawl.users, user_schema, "the user file", FILE_POS)
            if stages.users
            else None
        ),
        items=(
            validate(crawl.items, item_schema, "the catalog file")
            if stages.items
            else None
        ),
        entries=(
            validate(crawl.entries, entry_schema, "the rating input")
            if stages.ratings
            else None
        ),
        rejected=crawl.rejected,
    )
