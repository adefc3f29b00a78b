"""Validating, previewing and parsing directories of raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import exports
from tastemill.operators.shards import ShardDirectory
from tastemill.plans.etl import write_rejected_shards
from tastemill.queries._shared import (
    TITLE_LIST_CTES,
    decimal_field,
    parsed_lines_ctes,
    text_field,
    integer_field,
)
from tastemill.schemas import LIST_ENTRY, SHARD, TITLE_EXPORT
from tastemill.settings import TableNames
from tastemill.sources.datasets import read_dataset
from tastemill.sources.warehouse import Warehouse

_SHARD_LINES_CTES = parsed_lines_ctes("shard_lines", "\t", "true")
_REQUIRED_COLUMNS = "['user_id', 'anime_id', 'score', 'status']"
_VALID_SHARD_PREDICATE = f"contains(file_name, 'user_anime') AND list_has_all(column_names, {_REQUIRED_COLUMNS})"
_RAW_EXPORT_CTES = parsed_lines_ctes(
    "export_lines",
    ",",
    "ends_with(file_name, '.csv') AND NOT regexp_matches(file_name, 'cleaned|filtered')",
)

SCAN_SHARDS_SQL = f"""WITH {_SHARD_LINES_CTES}
SELECT file_name, {text_field("user_id")} AS user_id, {integer_field("anime_id")} AS anime_id,
       {decimal_field("score")} AS score, {text_field("status")} AS status
FROM body WHERE {_VALID_SHARD_PREDICATE}"""


def scan_shards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse all rating shards in a directory into one typed table, using each shard's own header.

    Every non-blank data line produces a row with its `file_name`. Missing or empty fields and
    invalid numbers become null. Shards that lack a required column are recorded in the
    `ratings_rejected_shards` table of `warehouse`, which defaults to a scratch warehouse whose
    location is logged.
    """
    shard_dir = ShardDirectory(read_dataset(spark, data_dir, "shard_lines"))
    warehouse = warehouse or Warehouse.scratch(spark)
    write_rejected_shards(shard_dir.rejected(), warehouse, TableNames().rejected_shards)
    return shard_dir.entries()


UNION_SHARDS_SQL = f"""SELECT shard, user_id, anime_id, score, status FROM rating_dump
UNION ALL SELECT * FROM ({SCAN_SHARDS_SQL})"""


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the crawl's shards and the raw text shards by column name, keeping duplicates."""
    crawled_entries = read_dataset(spark, data_dir, "rating_dump").select(
        SHARD, *LIST_ENTRY.names
    )
    return crawled_entries.unionByName(
        scan_shards(spark, data_dir).withColumnRenamed("file_name", SHARD)
    )


SHARD_HEADER_CHECK_SQL = f"""WITH {_SHARD_LINES_CTES}
SELECT file_name, column_names,
       list_filter({_REQUIRED_COLUMNS}, lambda c: NOT list_contains(column_names, c)) AS missing_columns,
       CASE WHEN {_VALID_SHARD_PREDICATE} THEN 'accepted'
            WHEN contains(file_name, 'user_anime') THEN 'rejected' ELSE 'ignored' END AS verdict,
       n_lines
FROM headers"""


def shard_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file in the directory is a shard and has the required columns.

    Run this before a load. A `verdict` of 'rejected' means the file would be skipped because of its
    `missing_columns`, and 'ignored' means its name does not match the shard pattern.
    """
    return ShardDirectory(read_dataset(spark, data_dir, "shard_lines")).check()


SHARD_BAD_LINES_SQL = f"""WITH {_SHARD_LINES_CTES}
SELECT file_name, line_no,
       CASE WHEN len(fields) > len(column_names) THEN 'too_many_fields'
            WHEN len(fields) < len(column_names) THEN 'too_few_fields'
            WHEN {text_field("anime_id")} IS NOT NULL AND {integer_field("anime_id")} IS NULL
                THEN 'bad_anime_id'
            WHEN {text_field("score")} IS NOT NULL AND {decimal_field("score")} IS NULL
                THEN 'bad_score' END AS fault,
       line
FROM body WHERE {_VALID_SHARD_PREDICATE} AND fault IS NOT NULL"""


def shard_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of malformed shard lines with their location and error.

    Errors take precedence in this order: wrong field count, invalid ID, invalid score. The raw line
    is preserved so that it can be fixed and reingested.
    """
    shard_dir = ShardDirectory(read_dataset(spark, data_dir, "shard_lines"))
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("quarantine", shard_dir.damaged_lines())
    return warehouse.read("quarantine")


FILE_INVENTORY_SQL = """
SELECT file_name, file_name[:-5] AS table_name,
       CASE WHEN contains(file_name, 'cleaned') THEN 'cleaned'
            WHEN contains(file_name, 'filtered') THEN 'filtered' ELSE 'raw' END AS file_class,
       count(*) AS n_lines
FROM export_lines WHERE ends_with(file_name, '.csv') GROUP BY file_name"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files in an export directory, classified as cleaned, filtered or raw.

    Classification uses only the file name and is case-sensitive. No files are moved.
    """
    return exports.build_file_inventory(read_dataset(spark, data_dir, "export_lines"))


PREVIEW_HEAD_SQL = f"""WITH {_RAW_EXPORT_CTES}
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1)::INT AS row_no,
       column_names,
       [nullif(f, '') FOR f IN list_resize(fields, len(column_names))] AS field_values
FROM body WHERE len(fields) <= len(column_names) QUALIFY row_no < 10"""


def preview_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Write and return the column names and first `n` parseable rows of each raw export file.

    Values remain strings and are aligned with the header. Blank lines and lines with too many
    fields are skipped.
    """
    lines = exports.filter_raw_files(read_dataset(spark, data_dir, "export_lines"))
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("preview", exports.preview(lines, n))
    return warehouse.read("preview")


SCAN_CSV_TOLERANT_SQL = f"""WITH {TITLE_LIST_CTES}
SELECT file_name, {integer_field("anime_id")} AS anime_id, {text_field("title")} AS title,
       {text_field("type")} AS type, {integer_field("episodes")} AS episodes,
       CASE {text_field("airing")} WHEN 'True' THEN true WHEN 'False' THEN false END AS airing,
       {text_field("genre")} AS genre, {decimal_field("score")} AS score
FROM body WHERE len(fields) <= len(column_names)"""


def scan_csv_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title list exports into typed rows, mapping fields by each file's header.

    Lines with too many fields are skipped, and lines with too few are padded with nulls. Values
    that cannot be cast to their column type become null.
    """
    lines = exports.filter_files_by_prefix(
        read_dataset(spark, data_dir, "export_lines"), "title_list"
    )
    return exports.parse_rows_permissive(lines, TITLE_EXPORT)


INFER_STORAGE_TYPES_SQL = f"""WITH {_RAW_EXPORT_CTES},
header_columns AS (
    SELECT file_name, unnest(range(len(column_names)))::INT AS column_no,
           unnest(column_names) AS column_name
    FROM headers),
cells AS (
    SELECT header_columns.*, line_no, nullif(fields[column_no + 1], '') AS cell
    FROM header_columns
    LEFT JOIN (FROM body WHERE len(fields) <= len(column_names)) USING (file_name))
SELECT file_name, column_no, column_name, count(cell) AS n_values,
       count(line_no) - count(cell) AS n_missing,
       CASE WHEN count(line_no) = 0 THEN 'varchar'
            WHEN n_missing = 0 AND bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'int'
            WHEN n_missing = 0 AND bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) IS NOT false THEN 'float'
            ELSE 'varchar' END AS storage_type
FROM cells GROUP BY file_name, column_no, column_name"""


def infer_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the database type of every column in each raw export file from all of its values.

    A column is 'int' or 'boolean' only if no value is missing, 'float' if all non-missing values
    are numeric, and 'varchar' otherwise. `n_values` and `n_missing` give the underlying counts.
    """
    lines = exports.filter_raw_files(read_dataset(spark, data_dir, "export_lines"))
    return exports.infer_column_types(lines)
