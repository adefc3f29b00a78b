"""Lookups against the title catalog, where ids may be missing or duplicated with different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import empty_as_null
from tastemill.operators.joins import lookup
from tastemill.schemas import ITEM
from tastemill.scratch import checkpointed


def with_title(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the minimum non-empty `title` for each id, or null. Preserves the row count."""
    titles = catalog.groupBy(ITEM).agg(
        F.min(empty_as_null(F.col("title"))).alias("title")
    )
    return lookup(df, checkpointed(titles), [ITEM], "left").select(*df.columns, "title")


def filter_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter a per-title table to the ids present in the catalog."""
    return df.join(catalog.select(ITEM).distinct(), ITEM, "semi")
