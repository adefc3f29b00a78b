"""Input datasets, each stored as a Parquet file or directory and validated against its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill import schemas
from tastemill.settings import ColumnRoles

DATASETS: dict[str, StructType] = {
    "rating_dump": schemas.RATING_DUMP,
    "user_dump": schemas.USER_DUMP,
    "anime_dump": schemas.CATALOG_DUMP,
    "anime_genres": schemas.TITLE_GENRES,
    "stored_users": schemas.USERS,
    "stored_ratings": schemas.RATINGS,
    "shard_lines": schemas.TEXT_LINES,
    "export_lines": schemas.TEXT_LINES,
    "user_lines": schemas.TEXT_LINES,
    "anime_lines": schemas.TEXT_LINES,
    "lineitem": schemas.ORDER_LINES,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, roles: ColumnRoles = ColumnRoles()
) -> DataFrame:
    """Read the named dataset. Missing or mistyped columns raise instead of being read as null."""
    path = dataset_path(data_dir, name)
    return schemas.conform_to_schema(
        roles.to_standard(spark.read.parquet(path)), DATASETS[name], path
    )
