"""Joins between a large, possibly skewed fact table and a lookup table.

The lookup table's size is estimated first. If it is small it is broadcast, so the fact table is not
shuffled. Otherwise both are shuffled, with hot keys salted across many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tastemill.operators.skew import SaltedJoin, choose_num_partitions
from tastemill.schemas import named
from tastemill.scratch import checkpointed, stored

BROADCAST_BYTES = "spark.tastemill.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 8
_BYTES_PER_ROW = 16
_MIN_ROWS_PER_TASK = 100_000


def fits_broadcast(side: DataFrame, max_rows: int | None = None) -> bool:
    """Check whether the estimated memory size of `side` is within `spark.tastemill.broadcastBytes`.

    Scans `side`, unless all of its columns are fixed-width and `max_rows` shows that it fits.
    """
    limit = int(
        side.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(side.columns)
    variable_bytes = [
        F.coalesce(_payload_bytes(field), F.lit(0))
        for field in side.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    if max_rows is not None and not variable_bytes and max_rows * fixed_bytes <= limit:
        return True
    row_bytes = sum(variable_bytes, F.lit(fixed_bytes).cast("long"))
    return (side.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def lookup(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Run a skew-safe `facts.join(side, keys, how)` for inner, left, semi and anti joins.

    `side` is read twice, for size estimation and the join, so it should be stored or checkpointed.
    `max_rows` is a known upper bound on its row count, which can avoid the first scan.
    """
    return lookup_each(facts, [(side, keys)], how, max_rows)


def lookup_each(
    facts: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Apply a `lookup` for each (table, join keys) pair in order. All keys must be in `facts`.

    `facts` is computed once. If any lookup table is too large to broadcast, `facts` is materialized
    first and hot keys are detected on the materialized rows.
    """
    broadcast_flags = [fits_broadcast(side, max_rows) for side, _ in lookups]
    joined = facts = facts if all(broadcast_flags) else stored(facts)
    for (side, keys), can_broadcast in zip(lookups, broadcast_flags):
        if can_broadcast:
            joined = joined.join(F.broadcast(side), list(keys), how)
        else:
            salted_join = SaltedJoin(facts, keys)
            joined = salted_join.join(salted_join.spread(joined), side, how)
    return joined


def prefilter_lookup(
    side: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter the lookup table `side` for a join with a potentially much smaller batch.

    If the batch's keys can be broadcast and `side` cannot, semi-join `side` to those keys. This
    costs a scan, but avoids shuffling the whole lookup table for every batch.
    """
    if fits_broadcast(side):
        return side
    batch_keys = checkpointed(batch.select(*keys).distinct())
    if not fits_broadcast(batch_keys):
        return side
    return checkpointed(side.join(F.broadcast(batch_keys), list(keys), "semi"))


class PrepartitionedFrame:
    """A DataFrame partitioned and sorted by `keys` once, then cached for repeated joins.

    Each `join` shuffles only `side`, and aggregating `rows` by the keys shuffles only partial
    aggregates. Lost partitions are recomputed from `facts`. Unpersists on context manager exit.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self._salting = SaltedJoin(facts, keys)
        n_partitions = choose_num_partitions(
            facts.sparkSession, facts.count(), _MIN_ROWS_PER_TASK
        )
        self._cached = (
            self._salting.spread(facts)
            .repartition(n_partitions, *self._salting.join_keys)
            .sortWithinPartitions(*self._salting.join_keys)
            .persist()
        )
        # Spark uses a cached table's partitioning only after the cache is materialized.
        self._cached.count()
        self.rows = self._cached.select(*facts.columns)

    def join(self, side: DataFrame) -> DataFrame:
        """Inner join the cached rows with `side` on the keys."""
        return self._salting.join(self._cached, side, "inner")

    def __enter__(self) -> PrepartitionedFrame:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()


def _payload_bytes(field: StructField) -> Column:
    value = named(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, _VARIABLE_WIDTH
    ):
        return F.array_size(value) * _BYTES_PER_FIELD
    return F.octet_length(value.cast("string"))
