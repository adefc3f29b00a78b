"""Deterministic hash-based sampling.

Values are derived by hashing the key columns, so they are independent of row order and
partitioning, and stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS_PER_PERCENT = 10**7


def draw(keys: Sequence[str], n_buckets: int, seed: int, salt: str) -> Column:
    """Hash each key to a bucket in [0, `n_buckets`). Different salts give independent results."""
    return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), F.lit(n_buckets))


def in_sample(keys: Sequence[str], percent: float, seed: int) -> Column:
    """Check whether the key is in a `percent`% sample. A larger percentage gives a superset."""
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be 0 to 100, got {percent}")
    if percent == 100:
        return F.lit(True)
    return (
        draw(keys, 100 * _BUCKETS_PER_PERCENT, seed, "sample")
        < percent * _BUCKETS_PER_PERCENT
    )
