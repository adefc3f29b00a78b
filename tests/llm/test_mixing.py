"""Tests for source mixing, against a reference that sorts each source by its sampling hash."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tastemill.functions.draws import draw
from tastemill.llm import queries
from tastemill.llm.documents import sanitized_text, word_count
from tastemill.llm.mixing import plan_mixture
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df, get_physical_plan

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(
    sizes: dict, weights: dict, share: float, max_epochs: float = 2
) -> dict:
    """Compute per-source target sizes, redistributing any excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: budget * weights[s] / sum(weights[u] for u in uncapped) for s in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def make_cyclic_weights(sources) -> dict:
    ordered = sorted(sources, key=lambda source: (source is None, source or ""))
    return {source: (3, 1, 2)[index % 3] for index, source in enumerate(ordered)}


def totals(rows, value_fn) -> Counter:
    by_source = Counter()
    for row in rows:
        by_source[row.source] += value_fn(row)
    return by_source


def test_threshold_sampling_matches_sort_based_reference(spark, either_plan):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["a", "B", "é", "", None, "￿", "\U0001f642"]
    rows = [(n, rng.choice(sources), rng.randrange(1, 200)) for n in range(40_000)]
    docs = create_df(spark, rows, DOC_SIZES_SCHEMA).withColumn(
        "lot", draw(["doc_id"], 2**60, 5, "mix")
    )
    mixture = plan_mixture(docs, F.col("size"), (3, 1, 2), shares=[0.2, 1.5], seed=5)

    copies = {}
    for share in (0.2, 1.5):
        actual = sorted(
            mixture.with_copies(docs, share).collect(), key=lambda row: row.lot
        )
        sizes = totals(actual, lambda row: row.size)
        targets = reference_targets(sizes, make_cyclic_weights(sizes), share)
        assert {row.source: row.target for row in actual} == pytest.approx(targets)
        cumulative_size = Counter()
        for row in actual:
            epochs, remainder = divmod(int(row.target + 0.5), sizes[row.source])
            assert row.copies == epochs + (
                cumulative_size[row.source] + row.size / 2 <= remainder
            )
            cumulative_size[row.source] += row.size
        copies[share] = [row.copies for row in actual]
    assert all(pilot <= full <= 2 for pilot, full in zip(copies[0.2], copies[1.5]))


def test_named_weights_exclude_unlisted_sources_and_respect_epoch_cap(spark):
    rows = [(n, ("a", None, "other")[n % 3], 10) for n in range(300)] + [
        (300, "void", None)
    ]
    docs = create_df(spark, rows, DOC_SIZES_SCHEMA)
    mixture = plan_mixture(
        docs, F.col("size"), {"a": 1, None: 4, "void": 1}, [0.5, 9], 3
    )
    assert totals(mixture.apply(docs, 0.5).collect(), lambda r: r.size) == {
        "a": 300,
        None: 1200,
    }
    assert totals(mixture.apply(docs).collect(), lambda r: r.size) == {
        "a": 3000,
        None: 3000,
    }
    assert mixture.with_copies(
        create_df(spark, [(1, "new", 5)], DOC_SIZES_SCHEMA)
    ).first()[3:] == (0, 0, 0)
    assert "Sort" not in get_physical_plan(mixture.apply(docs))
    with pytest.raises(ValueError):
        mixture.apply(docs, 1.0)


def test_replicates_edge_case_rows_unchanged_regardless_of_partitioning(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "size", "repeat", "target", "copies"
    )
    mixture_a, mixture_b = (
        queries.plan_default_mixture(docs.repartition(n), word_count(sanitized_text()))
        for n in (1, 5)
    )
    expected = Counter()
    for row in mixture_a.with_copies(docs).collect():
        expected[row[:3]] += row.copies
    assert bag(mixture_a.apply(docs).select("doc_id", "text", "source")) == +expected
    assert mixture_a.apply(docs).dtypes == docs.dtypes
    assert bag(mixture_a.apply(docs)) == bag(mixture_b.apply(docs))


def test_empty_input_produces_empty_mixture(spark):
    docs = create_df(spark, [], DOC_SIZES_SCHEMA)
    assert plan_mixture(docs, F.col("size"), (1,)).apply(docs).collect() == []


def test_corpus_mixture_is_within_half_a_document_of_each_target(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).collect()
    word_counts = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_table_rows(small_dir)
    }
    assert bag((row.doc_id, row.size) for row in rows) == bag(word_counts.items())
    sizes = totals(rows, lambda row: row.size)
    sampled_sizes = totals(rows, lambda row: row.taken)
    targets = reference_targets(sizes, make_cyclic_weights(sizes), 1.5)
    max_doc_size = defaultdict(int)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= (max_doc_size[s] + 1) / 2 for s in sizes
    )
