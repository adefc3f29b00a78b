"""Tests for exact deduplication and the Bloom filters that let most rows skip the shuffle."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.bloom import build_duplicate_filter
from tastemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import bag


def make_duplicate_rows():
    separators = [" ", "  ", "\t", " \n ", "\r\n", "\xa0", ""]
    variants = [*(f"a{sep}b" for sep in separators), " a b", "\x0ba\x0cb", "A b"]
    hot_key_rows = [
        (5000 - n, "the same" + " " * (1 + n % 3) + "text", "web") for n in range(300)
    ]
    return [
        *make_edge_case_rows(),
        *[(900 - n, text, "web") for n, text in enumerate(variants)],
        *hot_key_rows,
    ]


def group_by_digest(rows):
    groups = defaultdict(list)
    for row in rows:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")
        groups[hashlib.sha256(text.encode()).hexdigest()].append(row)
    return groups


def keeper(group):
    return min(group, key=lambda row: (row[0] is None, row[0] or 0))


def test_duplicate_groups_match_brute_force(spark, either_plan):
    docs = with_conflicting_columns(
        documents(spark, make_duplicate_rows()), "keep_id", "kept"
    )
    assert bag(find_exact_duplicates(docs)) == bag(
        (row[0], keeper(group)[0], len(group), row[0] == keeper(group)[0], digest)
        for digest, group in group_by_digest(make_duplicate_rows()).items()
        for row in group
    )


def test_keeps_one_unchanged_row_per_text(spark):
    deduped = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, make_duplicate_rows()))
    )
    expected_rows = map(keeper, group_by_digest(make_duplicate_rows()).values())
    expected = with_conflicting_columns(documents(spark, expected_rows))
    assert deduped.dtypes == expected.dtypes and bag(deduped) == bag(expected)


@pytest.mark.parametrize(("max_bytes", "most_false_hits"), [(2**20, 0.015), (1, 1.0)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_false_hits
):
    # The last 10,000 rows duplicate the first 10,000, which are in a different partition.
    df = spark.range(0, 210_000, 1, 7).select((F.col("id") % 200_000).alias("value"))
    is_candidate = build_duplicate_filter(df, F.xxhash64("value"), max_bytes)(
        F.xxhash64("value")
    )
    hit_rates = dict(
        df.groupBy(F.col("value") < 10_000)
        .agg(F.avg(is_candidate.cast("int")))
        .collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] <= most_false_hits


def test_empty_input_returns_empty_results(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )


def test_corpus_duplicate_groups_match_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_COPY_GROUPS_SQL)
    actual = queries.exact_duplicate_groups(spark, small_dir)
    assert actual.columns == expected.columns and bag(actual) == bag(
        expected.fetchall()
    )
