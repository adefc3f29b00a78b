"""Tests for threshold-scaled sketches against exact shingle sets."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tastemill.llm import sketches
from tastemill.llm.sketches import SketchConfig, sketch, with_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import bag, create_df, get_physical_plan

KEEP_ALL_HASHES_RULE = SketchConfig(scale=1)
ONE, OTHER = "one", "other"


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def compare_text_pairs(spark, pairs, config=SketchConfig()):
    """Return the estimated containment and Jaccard similarity for each pair of texts."""
    pairs_df = create_df(spark, pairs, f"{ONE} string, {OTHER} string")
    left, right = F.col(ONE), F.col(OTHER)
    sketches_df = pairs_df.select(
        sketch(left, config).alias(ONE), sketch(right, config).alias(OTHER)
    )
    metrics = sketches.containment(left, right), sketches.estimate_jaccard(left, right)
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def test_metrics_are_exact_when_all_hashes_are_kept(spark):
    texts = [prose(1, 200), prose(1, 120).upper(), f"{prose(2, 50)}\n{prose(1, 80)}"]
    texts += EDGE_CASE_TEXTS[4:9]
    pairs = list(itertools.product(texts, repeat=2))
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    expected = [(len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_sets]
    assert compare_text_pairs(spark, pairs, KEEP_ALL_HASHES_RULE) == expected


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage, unrelated = prose(1, 600), prose(2, 600)
    long_text = " ".join([prose(3, 30_000), passage, prose(4, 30_000)])
    contained, partial, disjoint = compare_text_pairs(
        spark,
        [
            (passage, long_text),
            (f"{passage} {unrelated}", long_text),
            (unrelated, long_text),
        ],
    )
    assert contained == (1, pytest.approx(0.01, abs=0.004))
    assert partial[0] == pytest.approx(0.5, abs=0.12) and disjoint == (0, 0)


def test_empty_sketches_match_only_for_identical_words(spark):
    pairs = [
        (None, ""),
        (" ", None),
        ("One  two", "one two"),
        ("one", "two"),
        ("", "one"),
    ]
    assert (
        compare_text_pairs(spark, pairs, SketchConfig(scale=2**62))
        == [(1, 1)] * 3 + [(0, 0)] * 2
    )


def test_sketch_merge_downsample_and_serialization_round_trip(spark):
    words = prose(1, 3000).split()
    texts = [
        (" ".join(words[:1504]), " ".join(words[1500:]), " ".join(words)),
        (None, "", " "),
    ]
    left, right, full_sketch = (sketch(F.col(name)) for name in (ONE, OTHER, "whole"))
    actual = create_df(
        spark, texts, f"{ONE} string, {OTHER} string, whole string"
    ).select(
        full_sketch,
        sketches.merge_sketches(left, right)["hashes"],
        sketches.downsample_sketch(
            sketch(F.col("whole"), KEEP_ALL_HASHES_RULE), SketchConfig().scale
        ),
        sketches.parse_sketch(sketches.serialize_sketch(full_sketch)),
    )
    rows = actual.collect()
    for expected, merged_hashes, downsampled, parsed in rows:
        assert merged_hashes == expected.hashes and downsampled == parsed == expected
    assert len(rows[0][0].hashes) == pytest.approx(3000 / 8, rel=0.15)


def test_corpus_containment_matches_brute_force(spark, either_plan):
    corpus_texts = [prose(1, 100), prose(2, 100), None]
    texts = [prose(1, 50), prose(2, 200), prose(3, 50), None, *[prose(1, 7)] * 40]
    corpus = sketches.build_corpus_sketch(
        with_sketches(numbered(spark, corpus_texts), KEEP_ALL_HASHES_RULE)
    )
    actual = sketches.compute_corpus_containment(
        with_sketches(numbered(spark, texts), KEEP_ALL_HASHES_RULE), corpus
    )
    corpus_set = set().union(*map(shingles, corpus_texts))
    assert bag(actual) == bag(
        (
            n,
            len(doc_set),
            len(doc_set & corpus_set),
            len(doc_set & corpus_set) / len(doc_set) if doc_set else None,
        )
        for n, doc_set in enumerate(map(shingles, texts))
    )


def test_with_sketches_preserves_rows_and_avoids_python_udfs(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()), "sketch")
    sketches_df = with_sketches(docs)
    assert not any(
        node in get_physical_plan(sketches_df) for node in ("Python", "Pandas", "Arrow")
    )
    non_null_df = sketches_df.where("sketch.hashes IS NOT NULL")
    assert bag(non_null_df.drop("sketch")) == bag(docs.drop("sketch"))
    assert with_sketches(documents(spark, [])).collect() == []
