"""Profiling and parsing for a directory of CSV exports, loaded as a DataFrame of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.delimited import field_value, pad_fields
from tastemill.functions.text import INTEGER_PATTERN, is_full_match
from tastemill.operators.lines import (
    FILE_NAME,
    parse_data_lines,
    parse_headers,
    select_typed_columns,
)
from tastemill.operators.ordering import top_n_per_group

_SEPARATOR = ","
_EXTENSION = ".csv"
_NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"
_BOOLEAN_PATTERN = "(?i)true|false"


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Return one row per '.csv' file with its `table_name`, `file_class` and total line count."""
    name = F.col(FILE_NAME)
    return (
        lines.filter(name.endswith(_EXTENSION))
        .groupBy(FILE_NAME)
        .agg(F.count("*").alias("n_lines"))
        .select(
            FILE_NAME,
            F.left(name, F.length(name) - len(_EXTENSION)).alias("table_name"),
            _classify_file().alias("file_class"),
            "n_lines",
        )
    )


def filter_raw_files(lines: DataFrame) -> DataFrame:
    """Keep lines from '.csv' files that are classified as neither cleaned nor filtered."""
    return lines.filter(
        F.col(FILE_NAME).endswith(_EXTENSION) & (_classify_file() == "raw")
    )


def filter_files_by_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Keep lines from '.csv' files whose name starts with `prefix`."""
    return lines.filter(
        F.col(FILE_NAME).startswith(prefix) & F.col(FILE_NAME).endswith(_EXTENSION)
    )


def parse_rows_permissive(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse typed rows using each file's header. Skip lines with extra fields and pad short ones."""
    headers = parse_headers(lines, _SEPARATOR)
    return select_typed_columns(_parseable_lines(lines, headers, schema.names), schema)


def preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return each file's `column_names` and the `field_values` of its first `n` parseable lines."""
    headers = parse_headers(lines, _SEPARATOR)
    parsed = _parseable_lines(lines, headers).select(FILE_NAME, "line_no", "fields")
    first_lines = top_n_per_group(parsed, [FILE_NAME], ["line_no"], n)
    values = F.transform(
        pad_fields(F.col("fields"), F.size("column_names")), field_value
    )
    return first_lines.join(headers, FILE_NAME).select(
        FILE_NAME,
        (F.col("place") - 1).alias("row_no"),
        "column_names",
        values.alias("field_values"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's database type from all of its values rather than the first few.

    'int' and 'boolean' are non-nullable, so a numeric column with missing values is 'float'.
    """
    headers = parse_headers(lines, _SEPARATOR)
    value_type = F.col("kind")
    type_counts = (
        _parseable_lines(lines, headers)
        .select(FILE_NAME, F.posexplode(pad_fields(F.col("fields"), F.col("width"))))
        .select(
            FILE_NAME,
            F.col("pos").alias("column_no"),
            _infer_value_type(F.col("col")).alias("kind"),
        )
        .groupBy(FILE_NAME, "column_no")
        .agg(
            F.count_if(value_type != "missing").alias("n_values"),
            F.count_if(value_type == "missing").alias("n_missing"),
            F.count_if(value_type == "whole").alias("n_whole"),
            F.count_if(value_type == "truth").alias("n_truth"),
            F.count_if(value_type.isin("whole", "number")).alias("n_number"),
        )
    )
    n_lines = F.col("n_values") + F.col("n_missing")
    storage_type = (
        F.when(F.col("n_whole") == n_lines, "int")
        .when(F.col("n_truth") == n_lines, "boolean")
        .when(F.col("n_number") == F.col("n_values"), "float")
        .otherwise("varchar")
    )
    exploded_names = F.posexplode("column_names").alias("column_no", "column_name")
    columns_df = headers.select(FILE_NAME, exploded_names)
    return columns_df.join(type_counts, [FILE_NAME, "column_no"], "left").select(
        *columns_df.columns,
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        storage_type.alias("storage_type"),
    )


def _infer_value_type(text: Column) -> Column:
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(is_full_match(text, INTEGER_PATTERN), "whole")
        .when(is_full_match(text, _NUMBER_PATTERN), "number")
        .when(is_full_match(text, _BOOLEAN_PATTERN), "truth")
        .otherwise("text")
    )


def _classify_file() -> Column:
    name = F.col(FILE_NAME)
    return (
        F.when(name.contains("cleaned"), "cleaned")
        .when(name.contains("filtered"), "filtered")
        .otherwise("raw")
    )


def _parseable_lines(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    return parse_data_lines(lines, headers, _SEPARATOR, columns).filter(
        F.size("fields") <= F.col("width")
    )
