"""Joins of wide rows, such as full documents, against a table that matches only some of them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.bloom import build_membership_filter
from tastemill.operators.joins import fits_broadcast, lookup


def bloom_filtered_lookup(
    df: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
) -> DataFrame:
    """Join like `lookup`, but avoid shuffling unmatched rows.

    If `side` is too large to broadcast, a Bloom filter of its join keys is broadcast instead. Rows
    that the filter rejects cannot match, so they bypass the join. Both inputs are read more than
    once and should be materialized.
    """
    if fits_broadcast(side):
        return df.join(F.broadcast(side), list(keys), how)
    # Equal numbers of different types hash differently, so cast both sides to the wider type.
    key_schema = df.select(*keys).union(side.select(*keys)).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    may_match = build_membership_filter(side, key_hash)(key_hash)
    joined = lookup(df.filter(may_match), side, keys, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(df.filter(~may_match), allowMissingColumns=True)
