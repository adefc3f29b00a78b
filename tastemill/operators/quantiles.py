"""Exact and approximate quartiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ordering import with_running_totals

QUARTILE_PERCENTS = (25, 50, 75)
_QUARTILE_FRACTIONS = [percent / 100 for percent in QUARTILE_PERCENTS]


def quartiles(value_col: str, frequency_col: str) -> list[Column]:
    """Build aggregates for the exact, interpolated `q25`, `q50` and `q75` of a frequency table.

    Each group's distinct values are held in memory, so use this for low-cardinality columns such
    as scores and counts. Use `distributed_quartiles` for continuous values.
    """
    percentiles = F.percentile(value_col, _QUARTILE_FRACTIONS, F.col(frequency_col))
    return [
        percentiles[i].alias(f"q{percent}")
        for i, percent in enumerate(QUARTILE_PERCENTS)
    ]


def distributed_quartiles(value_counts: DataFrame, group_col: str) -> DataFrame:
    """Compute exact, interpolated quartiles per group for values of any cardinality.

    `value_counts` holds each group's distinct `value`s and their `frequency`. One range sort yields
    cumulative frequencies, and each quartile is interpolated between its two neighboring values.
    """
    cumulative_counts = with_running_totals(
        value_counts, ["value"], {"covered": F.col("frequency")}, [group_col]
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(position < F.col("covered"), F.col("value")))

    def interpolate_quartile(percent: int) -> Column:
        position = (F.col("covered_total") - 1) * (percent / 100)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return (low + (high - low) * (position - F.floor(position))).alias(
            f"q{percent}"
        )

    quartiles_df = cumulative_counts.groupBy(group_col, "covered_total").agg(
        *map(interpolate_quartile, QUARTILE_PERCENTS)
    )
    return quartiles_df.drop("covered_total")


def approx_quartiles(value: Column, rank_error: float, *labels: Column) -> list[Column]:
    """Build one aggregate struct per quartile with `labels`, `percent`, `n_values` and `estimate`.

    All three share one mergeable sketch whose size depends on `rank_error`, not on the data.
    """
    estimates = F.percentile_approx(
        value.cast("double"), _QUARTILE_FRACTIONS, int(1 / rank_error)
    )
    return [
        F.struct(
            *labels,
            F.lit(percent).alias("percent"),
            F.count(value).alias("n_values"),
            estimates[i].alias("estimate"),
        )
        for i, percent in enumerate(QUARTILE_PERCENTS)
    ]
