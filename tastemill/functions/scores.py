"""Column expressions for rating scores and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the rating scale.
MIN_SCORE = 1.0
MAX_SCORE = 10.0


def fits_int(number: Column) -> Column:
    """Check whether the number, truncated toward zero, fits int32. False for NaN, null for null."""
    return (number > -(2**31) - 1) & (number < 2**31)


def clamp(
    prediction: Column, low: float = MIN_SCORE, high: float = MAX_SCORE
) -> Column:
    """Clamp the prediction to the rating scale, preserving nulls."""
    return (
        F.when(prediction < low, low)
        .when(prediction > high, high)
        .otherwise(prediction)
    )


def rmse(score: Column, prediction: Column) -> Column:
    """Aggregate the root mean squared error over rows with a prediction. Null if there are none."""
    error = prediction.cast("double") - score
    return F.sqrt(F.avg(error * error))


def holdout_count(num_items: Column, test_ratio: float) -> Column:
    """Return the number of a user's ratings to hold out for testing, rounded down."""
    return F.floor(num_items * F.lit(float(test_ratio)))


def activity_band(num_items: Column, min_items: int, max_items: int) -> Column:
    """Classify the item count as 'below', 'inside' or 'above' an inclusive range."""
    return (
        F.when(num_items < min_items, "below")
        .when(num_items > max_items, "above")
        .otherwise("inside")
    )


def power_of_two_floor(count: Column) -> Column:
    """Round a positive count down to a power of two, avoiding floating-point logarithm error."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )
