"""Dense 32-bit model indexes for sparse 64-bit ids.

Indexes match those of MLlib's `StringIndexer`, but the dictionary is a distributed table instead
of an array in one process, so it scales to any number of users.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.concurrency import map_jobs
from tastemill.operators.joins import lookup_each
from tastemill.operators.ordering import with_row_index
from tastemill.schemas import ITEM, ITEM_INDEX, USER, USER_INDEX

DENSE_INDEX = "dense_index"


@dataclass(frozen=True)
class IdDictionary:
    """A lookup `table` of the `size` distinct ids in `column`, with `n_rows` and `dense_index`."""

    column: str
    table: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> IdDictionary:
        """Index non-null ids from 0 by descending frequency, breaking ties lexicographically."""
        non_null_df = df.filter(F.col(column).isNotNull())
        counts = non_null_df.groupBy(column).agg(F.count("*").alias("n_rows"))
        table = with_row_index(
            counts, [F.desc("n_rows"), F.col(column).cast("string")], DENSE_INDEX
        )
        size = table.count()
        if size >= 2**31:
            raise OverflowError(
                f"the {size} values of {column} do not fit a 32-bit index"
            )
        table = table.withColumn(DENSE_INDEX, F.col(DENSE_INDEX).cast("int"))
        return cls(column, table, size)

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's index as `output_col`. Null and unseen ids map to the extra index `size`."""
        return _with_indexes(df, {output_col: self})


@dataclass(frozen=True)
class MatrixIndex:
    """The user and title dictionaries for a ratings dataset."""

    users: IdDictionary
    items: IdDictionary

    @classmethod
    def fit(cls, ratings: DataFrame) -> MatrixIndex:
        """Fit both dictionaries concurrently."""
        spark = ratings.sparkSession
        return cls(
            *map_jobs(
                spark, lambda column: IdDictionary.fit(ratings, column), (USER, ITEM)
            )
        )

    def apply(self, ratings: DataFrame) -> DataFrame:
        """Add `user_index` and `item_index`."""
        return _with_indexes(ratings, {USER_INDEX: self.users, ITEM_INDEX: self.items})


def union_by_kind(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a per-user and a per-title table, keyed by `kind` ('user' or 'item') and `id`."""
    tagged_dfs = [
        table.withColumnRenamed(column, "id").select(F.lit(kind).alias("kind"), "*")
        for kind, column, table in (("user", USER, users), ("item", ITEM, items))
    ]
    return tagged_dfs[0].unionByName(tagged_dfs[1])


def _with_indexes(df: DataFrame, dictionaries: Mapping[str, IdDictionary]) -> DataFrame:
    lookups = [
        (ids.table.select(ids.column, F.col(DENSE_INDEX).alias(name)), [ids.column])
        for name, ids in dictionaries.items()
    ]
    indexes = [
        F.coalesce(name, F.lit(ids.size)).alias(name)
        for name, ids in dictionaries.items()
    ]
    max_rows = max(ids.size for ids in dictionaries.values())
    return lookup_each(df, lookups, "left", max_rows).select(*df.columns, *indexes)
