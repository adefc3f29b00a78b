"""Tests for Bloom-filtered joins, which shuffle only the rows that may have a matching key."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tastemill.llm import sieve
from tastemill.llm.bloom import FILTER_BYTES
from tastemill.llm.sieve import bloom_filtered_lookup
from tests.support import AT_SCALE_CONF, bag, configured, create_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_matches_plain_join_with_null_skewed_and_narrower_type_keys(
    spark, either_plan, how
):
    rows = (
        [(f"text {n}", n) for n in range(-5, 90)] + [("hot", 3)] * 50 + [(None, None)]
    )
    left = create_df(spark, rows, "text string, doc_id long")
    right = create_df(
        spark, [(-1, 0), (3, 1), (3, 2), (None, 3), (500, 4)], "doc_id int, label int"
    )
    joined = bloom_filtered_lookup(left, right, ["doc_id"], how)
    expected = left.join(right, "doc_id", how)
    assert joined.dtypes == expected.dtypes and bag(joined) == bag(expected)


@pytest.mark.parametrize(
    ("n_keys", "filter_bytes", "fewest", "most"),
    [(2000, 2**20, 2000, 2700), (2000, 1, 2700, 50_000), (0, 2**20, 0, 0)],
)
def test_filter_size_affects_shuffled_row_count_but_not_result(
    spark, n_keys, filter_bytes, fewest, most
):
    conf = {**AT_SCALE_CONF, FILTER_BYTES: filter_bytes}
    with configured(spark, conf), mock.patch.object(
        sieve, "lookup", wraps=sieve.lookup
    ) as spy:
        unmatched = bloom_filtered_lookup(
            spark.range(50_000), spark.range(n_keys), ["id"], "anti"
        )
        assert unmatched.agg(F.count("*"), F.min("id")).first() == (
            50_000 - n_keys,
            n_keys,
        )
        assert fewest <= spy.call_args.args[0].count() <= most
