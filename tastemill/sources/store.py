"""Common interface for table storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tastemill.schemas import SchemaError, conform_to_schema

WRITE_POLICIES = ("append", "replace", "fail")


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table with the 'fail' policy."""


class TableNotFoundError(LookupError):
    """Raised when a required table does not exist."""


class TableStore(ABC):
    """Base class for table storage in the Parquet warehouse or a relational database."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table. Raise `TableNotFoundError` if it does not exist."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating the table if needed."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append `df`, creating the table if needed. Raise `SchemaError` on a schema mismatch."""

    @abstractmethod
    def drop(self, name: str) -> None:
        """Drop the table if it exists."""

    def write(self, name: str, df: DataFrame, if_exists: str = "append") -> None:
        """Write `df` to the table, applying the `if_exists` policy if the table already exists."""
        if if_exists not in WRITE_POLICIES:
            raise ValueError(
                f"if_exists must be one of {WRITE_POLICIES}, got {if_exists!r}"
            )
        if if_exists == "fail" and self.exists(name):
            raise TableExistsError(f"table {name} exists already")
        if if_exists == "append":
            self.append(name, df)
        else:
            self.replace(name, df)


def align_to_table_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Reorder and cast columns to match the table schema, rejecting extra or missing columns."""
    extra_columns = [column for column in df.columns if column not in schema.names]
    if extra_columns:
        raise SchemaError(f"table {name} has no columns {extra_columns}")
    return conform_to_schema(df, schema, f"the batch for table {name}")
