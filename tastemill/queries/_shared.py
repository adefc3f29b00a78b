"""Input readers and DuckDB SQL fragments shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.cohort import drop_null_users, select_cohort
from tastemill.operators.splits import Holdout, split_train_test
from tastemill.settings import CohortRule
from tastemill.sources.datasets import read_dataset


def read_known_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ratings that have a non-null user id."""
    return drop_null_users(read_dataset(spark, data_dir, "stored_ratings"))


def split_cohort(spark: SparkSession, data_dir: str, rule: CohortRule) -> Holdout:
    """Select a cohort from the stored ratings and split it into train and test sets."""
    return split_train_test(
        select_cohort(read_known_user_ratings(spark, data_dir), rule),
        max_items=rule.max_items,
    )


KNOWN_RATINGS_CTE = "known AS (SELECT * FROM stored_ratings WHERE user_id IS NOT NULL)"

HAS_VALUES_PREDICATE = """user_id <> '' AND anime_id IS NOT NULL
    AND NOT isnan(score) AND trunc(score) BETWEEN -2147483648 AND 2147483647"""
IS_USABLE_PREDICATE = f"status = 'completed' AND {HAS_VALUES_PREDICATE}"
USABLE_ENTRIES_CTE = f"""usable AS (
    SELECT user_id AS user_name, anime_id, trunc(score)::INT AS score, fetched_at, shard
    FROM rating_dump WHERE {IS_USABLE_PREDICATE})"""

NUMBERED_USERS_CTE = """numbered AS (
    SELECT row_number() OVER (ORDER BY file_pos) - 1 AS user_id, file_pos,
           nullif(user_id, '') AS user_name, nullif(user_url, '') AS user_url,
           nullif(last_online_date, '') AS last_online_date
    FROM user_dump)"""


def nan_as_null(column: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null, keeping its name."""
    return f"CASE WHEN NOT isnan({column}) THEN {column}::DOUBLE END AS {column}"


def cohort_cte(source: str, top_popular: int, min_items: int, max_items: int) -> str:
    """Build the `cohort` CTE: the filtered rows of `source` with `popularity` and `num_items`."""
    limit = f"LIMIT {top_popular}" if top_popular else ""
    return f"""cohort AS (
    SELECT user_id, anime_id, score, popularity, count(*) OVER (PARTITION BY user_id) AS num_items
    FROM {source} JOIN (
        SELECT anime_id, count(*) AS popularity FROM {source}
        GROUP BY anime_id ORDER BY popularity DESC, anime_id {limit}) USING (anime_id)
    QUALIFY num_items BETWEEN {min_items} AND {max_items})"""


def holdout_ctes(source: str) -> str:
    """Build the `labelled`, `train` and `test` CTEs for the per-user split of `source`."""
    return f"""labelled AS (
    SELECT *, CASE WHEN item_rank <= num_items // 5 THEN 'test' ELSE 'train' END AS split
    FROM (SELECT user_id, anime_id, score, count(*) OVER (PARTITION BY user_id) AS num_items,
                 rank() OVER (PARTITION BY user_id ORDER BY anime_id DESC) AS item_rank
          FROM {source})),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test')"""


def parsed_lines_ctes(source: str, separator: str, file_predicate: str) -> str:
    """Build the CTEs `headers` (one row per file) and `body` (one row per non-blank data line)."""
    return f"""split_lines AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(line || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM {source} WHERE {file_predicate}),
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS column_names,
           count(*) - 1 AS n_lines
    FROM split_lines GROUP BY file_name),
body AS (
    SELECT * FROM split_lines JOIN headers USING (file_name)
    WHERE line_no > header_no AND trim(line, ' ' || chr(9)) <> '')"""


def text_field(name: str) -> str:
    """Build SQL that extracts the named field from a `body` row, or null if empty."""
    return f"nullif(fields[list_position(column_names, '{name}')], '')"


def integer_field(name: str) -> str:
    """Build SQL that parses the named field of a `body` row as an integer, or null if invalid."""
    return (
        f"TRY_CAST(regexp_extract({text_field(name)}, '^-?[0-9]{{1,18}}$') AS BIGINT)"
    )


def decimal_field(name: str) -> str:
    """Build SQL that parses the named field of a `body` row as a double, or null if invalid."""
    return f"TRY_CAST(regexp_extract({text_field(name)}, '^-?[0-9]{{1,9}}([.][0-9]+)?$') AS DOUBLE)"


TITLE_LIST_CTES = parsed_lines_ctes(
    "export_lines",
    ",",
    "starts_with(file_name, 'title_list') AND ends_with(file_name, '.csv')",
)
