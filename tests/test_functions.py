"""Tests for column expressions."""

from __future__ import annotations

import csv
import io
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType

from tastemill.functions import delimited, scores, text, vectors
from tests.support import create_df


def apply_column_function(spark, function, values, data_type):
    df = create_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_clamp_preserves_null_and_maps_nan_to_upper_bound(spark):
    clamped = apply_column_function(
        spark, scores.clamp, [0.5, 5.5, 11.0, None, math.nan], "double"
    )
    assert clamped == [1.0, 5.5, 10.0, None, 10.0]


def test_fits_int_checks_range_after_truncation(spark):
    int_limit = 2.0**31
    values = [
        int_limit - 0.5,
        int_limit,
        -int_limit - 0.5,
        -int_limit - 1,
        math.nan,
        -math.inf,
        None,
    ]
    fits = apply_column_function(spark, scores.fits_int, values, "double")
    assert fits == [True, False, True, False, False, False, None]


def test_holdout_count_truncates_in_double_precision(spark):
    counts = apply_column_function(
        spark, lambda n: scores.holdout_count(n, 0.2), [4, 5, 9, 10, 10**12], "long"
    )
    assert counts == [0, 1, 1, 2, 2 * 10**11]
    assert apply_column_function(
        spark, lambda n: scores.holdout_count(n, 0.29), [100], "long"
    ) == [28]


def test_activity_band_bounds_are_inclusive(spark):
    bands = apply_column_function(
        spark, lambda n: scores.activity_band(n, 5, 100), [4, 5, 100, 101], "long"
    )
    assert bands == ["below", "inside", "inside", "above"]


def test_power_of_two_floor_is_exact_near_large_powers(spark):
    floors = apply_column_function(
        spark, scores.power_of_two_floor, [1, 7, 8, 2**53 - 1, 2**53], "long"
    )
    assert floors == [1, 4, 8, 2**52, 2**53]


def test_rmse_ignores_null_predictions(spark):
    df = create_df(
        spark, [(1, 2.0), (9, 2.0), (5, None)], "score int, prediction double"
    )
    assert df.agg(scores.rmse(F.col("score"), F.col("prediction"))).first()[0] == 5.0


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            LongType(),
            {"007": 7, "-1": -1, " 1": None, "1\n": None, "+1": None, "9" * 19: None},
        ),
        (DoubleType(), {"7": 7.0, "-7.25": -7.25, "7.": None, ".5": None, "1e3": None}),
        (BooleanType(), {"True": True, "False": False, "true": None, "1": None}),
    ],
)
def test_parse_as_requires_full_match(spark, data_type, cases):
    parsed = apply_column_function(
        spark, lambda x: text.parse_as(x, data_type), cases, "string"
    )
    assert parsed == list(cases.values())


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="date"):
        text.parse_as(F.col("x"), DateType())


@pytest.mark.parametrize("separator", [", ", "|", ".", "\\", "[^]"])
def test_split_tokens_treats_separator_as_literal(spark, separator):
    tokens = ["a", "", " b", ""]
    joined = [separator.join(tokens)]
    assert apply_column_function(
        spark, lambda x: text.split_tokens(x, separator), joined, "string"
    ) == [tokens]


@pytest.mark.parametrize("separator", [",", "\t", "|"])
@given(st.lists(st.lists(st.text('a ,\t|"\\é', max_size=6), min_size=1), min_size=20))
def test_fields_round_trip_through_csv_writer(spark, separator, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)

    def parse_fields(line):
        return F.transform(
            delimited.split_raw_fields(line, separator), delimited.unescape
        )

    assert (
        apply_column_function(
            spark, parse_fields, buffer.getvalue().splitlines(), "string"
        )
        == records
    )


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    line = '"' + 'a"",' * 100_000 + '",end'
    assert apply_column_function(
        spark, lambda x: F.size(delimited.split_raw_fields(x, ",")), [line], "string"
    ) == [2]


def test_l2_normalize_returns_unit_vector_unless_all_zero(spark):
    normalized = apply_column_function(
        spark, lambda _: vectors.l2_normalize("x", 2), [[3, 4], [0, 0]], "array<float>"
    )
    assert normalized == [[0.6, 0.8], [0.0, 0.0]]
