"""Single-pass, bounded-memory approximate aggregations that shuffle only sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.profiling import finite_or_null
from tastemill.operators.quantiles import approx_quartiles

# This many counters per potential heavy hitter keeps the count error below 10% of the threshold.
_COUNTERS_PER_HEAVY_HITTER = 32


def approx_column_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return three rows per column, each with an `estimate` of one quartile of its finite values."""
    estimates = [
        quartile
        for name in columns
        for quartile in approx_quartiles(
            finite_or_null(name), rank_error, F.lit(name).alias("column_name")
        )
    ]
    return df.agg(F.inline(F.array(*estimates)))


def approx_distinct_counts(
    df: DataFrame, group_col: str, value_col: str, precision_bits: int = 13
) -> DataFrame:
    """Return each group's exact row count `n_rows` and approximate distinct count `n_distinct`.

    The HyperLogLog sketches stay sparse and nearly exact for the long tail of small groups. For
    large groups, the standard error is 1.04 / sqrt(2 ** precision_bits).
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_col, precision_bits))
    return df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), estimate.alias("n_distinct")
    )


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return all values with a relative frequency of at least `share`, and none below `share / 2`.

    Each row has the value's approximate count in `estimate` and the exact total in `n_total`.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    most_frequent = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(math.ceil(2 / share)),
        F.lit(math.ceil(_COUNTERS_PER_HEAVY_HITTER / share)),
    )
    return (
        df.agg(most_frequent.alias("top"), F.count("*").alias("n_total"))
        .select(F.inline("top").alias(column, "estimate"), "n_total")
        .filter(F.col("estimate") >= 0.75 * share * F.col("n_total"))
    )
