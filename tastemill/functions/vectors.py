"""Arithmetic on short factor vectors, referenced by column name.

Sums are unrolled because higher-order array functions would disable whole-stage code generation
for the entire projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int, start: int = 0) -> Column:
    """Compute the double-precision dot product of `rank` array elements from index `start`."""
    indices = range(start, start + rank)
    return F.expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in indices))


def norm(vector: str, rank: int) -> Column:
    """Compute the L2 norm of an array of length `rank`."""
    return F.sqrt(dot(vector, vector, rank))


def l2_normalize(vector: str, rank: int) -> Column:
    """Scale the vector to unit length. Zero vectors are unchanged."""
    l2_norm = norm(vector, rank)
    divisor = F.when(l2_norm > 0, l2_norm).otherwise(1.0)
    return F.array(*[F.col(vector)[i] / divisor for i in range(rank)])


def aggregate_elementwise(agg_func: str, vector: str, length: int) -> Column:
    """Aggregate a group's arrays element-wise with a SQL function such as 'sum' or 'avg'."""
    return F.array(*[F.expr(f"{agg_func}({vector}[{i}])") for i in range(length)])
