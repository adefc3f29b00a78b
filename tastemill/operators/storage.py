"""Missing-value normalization and casting to the five portable storage types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tastemill.functions.scores import fits_int
from tastemill.functions.text import empty_as_null
from tastemill.schemas import named

# Maps input types to storage types. Unlisted types are stored as strings.
STORAGE_TYPES = {
    "tinyint": "smallint",
    "int": "int",
    "bigint": "int",
    "float": "double",
    "double": "double",
    "boolean": "boolean",
}


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, so missing values are stored consistently."""
    return df.select(
        *[_null_if_missing(field).alias(field.name) for field in df.schema]
    )


def storage_type(field: StructField) -> str:
    """Return the storage type for a column."""
    return STORAGE_TYPES.get(field.dataType.simpleString(), "string")


def to_storage_types(
    df: DataFrame, *passthrough_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Cast all columns except `passthrough_cols`, and return the valid and the overflowing rows.

    Integers that overflow 32 bits are never wrapped or clamped. Their rows are returned uncast in
    the second DataFrame, with the offending columns listed in `overflowing`.
    """
    cast_fields = [field for field in df.schema if field.name not in passthrough_cols]
    overflow_cols = F.array_compact(
        F.array(
            *[
                F.when(~fits_int(named(field.name)), field.name)
                for field in cast_fields
                if storage_type(field) == "int"
            ]
        )
    ).cast("array<string>")
    valid_df = df.filter(F.size(overflow_cols) == 0).withColumns(
        {
            field.name: _null_if_missing(field).cast(storage_type(field))
            for field in cast_fields
        }
    )
    overflow_df = df.withColumn("overflowing", overflow_cols).filter(
        F.size("overflowing") > 0
    )
    return valid_df, overflow_df


def _null_if_missing(field: StructField) -> Column:
    column = named(field.name)
    if isinstance(field.dataType, StringType):
        return empty_as_null(column)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(column), column)
    return column
