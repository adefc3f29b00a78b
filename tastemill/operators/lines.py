"""Parse lines from multiple delimited files using each file's own header.

The input has the columns `file_name`, `line_no` and `line`; a file's lowest `line_no` is its
header. Headers are joined onto the lines without grouping the lines by file, so a very large file
stays distributed across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tastemill.functions.delimited import (
    field_value,
    is_blank,
    split_raw_fields,
    unescape,
)
from tastemill.functions.text import parse_as
from tastemill.operators.joins import lookup
from tastemill.schemas import SchemaError
from tastemill.scratch import checkpointed

FILE_NAME = "file_name"


def parse_headers(lines: DataFrame, separator: str) -> DataFrame:
    """Return one row per file with `header_no`, `column_names` and `n_lines` (header included).

    Aggregating strings forces Spark to sort the entire input. To avoid that, only line numbers are
    aggregated over all lines, and the headers are then looked up by line number.
    """
    agg_exprs = F.min("line_no").alias("header_no"), F.count("*").alias("n_lines")
    file_stats = checkpointed(lines.groupBy(FILE_NAME).agg(*agg_exprs))
    header_keys = file_stats.select(FILE_NAME, F.col("header_no").alias("line_no"))
    header_lines = lookup(lines, header_keys, [FILE_NAME, "line_no"], "semi")
    headers = header_lines.groupBy(FILE_NAME).agg(F.min("line").alias("header"))
    files = file_stats.join(headers, FILE_NAME, "left")
    column_names = F.transform(split_raw_fields(F.col("header"), separator), unescape)
    return checkpointed(files.withColumn("column_names", column_names).drop("header"))


def parse_data_lines(
    lines: DataFrame, headers: DataFrame, separator: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Split the non-blank lines that follow the given headers into fields.

    Adds the raw `fields`, the header's column count as `width`, and a `named` struct with the raw
    values of `columns`. A value is null if it is missing from the line or its header.
    """
    index_cols = {name: f"_slot_{i}" for i, name in enumerate(columns)}
    layouts = headers.select(
        FILE_NAME,
        "header_no",
        F.size("column_names").alias("width"),
        *[
            (F.array_position("column_names", name) - 1).cast("int").alias(index_col)
            for name, index_col in index_cols.items()
        ],
    )
    # A generator evaluates the split once. Spark would inline a plain projection into every filter.
    fields = F.explode(F.array(split_raw_fields(F.col("line"), separator)))
    named_fields = F.struct(
        *[
            F.get("fields", index_col).alias(name)
            for name, index_col in index_cols.items()
        ]
    )
    return (
        lookup(lines, layouts, [FILE_NAME])
        .filter((F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line")))
        .withColumn("fields", fields)
        .select(
            FILE_NAME, "line_no", "line", "fields", "width", named_fields.alias("named")
        )
    )


def raw_field(field: StructField) -> Column:
    """Return the raw value of a schema field from the output of `parse_data_lines`."""
    return F.col("named")[field.name]


def typed_field(field: StructField) -> Column:
    """Parse a field as its declared type, returning null if it is empty or invalid."""
    if isinstance(field.dataType, StringType):
        return field_value(raw_field(field))
    return parse_as(raw_field(field), field.dataType)


def parse_file(
    lines: DataFrame, name: str, schema: StructType, separator: str = "\t"
) -> DataFrame:
    """Parse one file into the `schema` columns plus `line_no`. Raises if a column is missing."""
    lines = lines.filter(F.col(FILE_NAME) == name)
    header_df = parse_headers(lines, separator)
    if (header := header_df.first()) and (
        missing := set(schema.names) - set(header.column_names)
    ):
        raise SchemaError(f"{name} lacks the columns {sorted(missing)}")
    parsed_lines = parse_data_lines(lines, header_df, separator, schema.names)
    return parsed_lines.select(
        *[typed_field(field).alias(field.name) for field in schema], "line_no"
    )


def select_typed_columns(parsed_lines: DataFrame, schema: StructType) -> DataFrame:
    """Select `file_name` and the typed `schema` columns from the output of `parse_data_lines`."""
    return parsed_lines.select(
        FILE_NAME, *[typed_field(c).alias(c.name) for c in schema]
    )
