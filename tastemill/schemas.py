"""Column names, input schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

USER = "user_id"
ITEM = "anime_id"
SCORE = "score"
USER_INDEX = "user_index"
ITEM_INDEX = "item_index"
STATUS = "status"
USER_NAME = "user_name"
FILE_POS = "file_pos"
SHARD = "shard"
FETCHED_AT = "fetched_at"


def build_schema(**column_types: str) -> StructType:
    """Build a schema of nullable columns in the given order."""
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


# In crawled files `user_id` is the username. In stored tables it is the surrogate key.
LIST_ENTRY = build_schema(
    user_id="string", anime_id="long", score="double", status="string"
)
RATING_DUMP = build_schema(
    user_id="string",
    anime_id="long",
    score="double",
    status="string",
    review="string",
    fetched_at="timestamp_ntz",
    shard="string",
)
USER_DUMP = build_schema(
    file_pos="long",
    user_id="string",
    user_url="string",
    last_online_date="string",
    num_watching="short",
    num_completed="integer",
    num_episodes="long",
    num_days="float",
    mean_score="double",
    privacy_level="byte",
    is_supporter="boolean",
    joined_on="date",
    clubs="string",
)
CATALOG_DUMP = build_schema(
    anime_id="long",
    anime_url="string",
    title="string",
    main_pic="string",
    media_type="string",
    num_episodes="integer",
    synopsis="string",
)
TITLE_GENRES = build_schema(anime_id="long", title="string", genre="string")
TITLE_EXPORT = build_schema(
    anime_id="long",
    title="string",
    type="string",
    episodes="long",
    airing="boolean",
    genre="string",
    score="double",
)
USERS = build_schema(user_id="long", user_name="string", user_url="string")
RATINGS = build_schema(user_id="long", anime_id="long", score="integer")
ORDER_LINES = build_schema(l_orderkey="long", l_partkey="long", l_quantity="double")
TEXT_LINES = build_schema(file_name="string", line_no="long", line="string")

# Maps each target type to the source types that can be cast to it losslessly.
_ALLOWED_CASTS = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise a `SchemaError` naming `source` if `df` is missing any of `columns`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{source} lacks the columns {missing}; it has {df.columns}")


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast columns to match `schema`, or raise `SchemaError` if incompatible."""
    require_columns(df, schema.names, source)
    for field in schema:
        actual_type = df.schema[field.name].dataType
        if not _fits(actual_type, field.dataType):
            raise SchemaError(
                f"column {field.name} of {source} is {actual_type.simpleString()},"
                f" but {field.dataType.simpleString()} is declared"
            )
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*[named(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _fits(actual_type: DataType, expected_type: DataType) -> bool:
    actual_name = actual_type.simpleString()
    expected_name = expected_type.simpleString()
    return actual_name == expected_name or actual_name in _ALLOWED_CASTS.get(
        expected_name, ()
    )
