"""Tests for maximal segment search and the toxicity model. All insults are made-up words."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.segments import find_maximal_segments
from tastemill.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    INSULTS,
    LABELS_SCHEMA,
    documents,
    insulting,
    numbered,
    make_edge_case_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import AT_SCALE_CONF, bag, configured, get_data_folder, create_df


def reference_maximal_segments(scores, start, stop):
    """Find the highest-scoring segment by brute force, then recurse to its left and right."""
    spans = [
        (first, last) for first in range(start, stop) for last in range(first, stop)
    ]
    totals = {(first, last): sum(scores[first : last + 1]) for first, last in spans}
    if max(totals.values(), default=0) <= 0:
        return []
    first, last = max(spans, key=lambda span: (totals[span], span[0] - span[1]))
    best = (first, last, totals[first, last])
    return [
        *reference_maximal_segments(scores, start, first),
        best,
        *reference_maximal_segments(scores, last + 1, stop),
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(insulting if n % 6 == 0 else prose)(n, 40 + n % 300) for n in range(900)]
    labels = [(n, int(n % 6 == 0)) for n in range(900)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
    ]
    # A third of the examples are near-duplicates of one toxic text, with a benign word unique to it.
    texts += [f"{insulting(0, 300)} bystander {n}" for n in range(450)]
    labels += [(900 + n, 1) for n in range(450)]
    return fit_toxicity(
        with_conflicting_columns(numbered(spark, texts)),
        create_df(spark, labels, LABELS_SCHEMA),
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=24))
def test_single_pass_finds_all_maximal_segments(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, -2) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_lexicon_ranks_insults_highest_and_is_not_biased_by_duplicates(model):
    log_odds = model.lexicon.log_odds
    assert set(sorted(log_odds, key=log_odds.get)[-4:]) == set(INSULTS)
    assert "bystander" not in log_odds and model.lexicon.background < 0


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["GRUBWIT and snarkle, you dolthop", "vexnoggin! Snarkle grubwit"]
    text = f"İİ 🙂 {prose(1, 9000)} {passages[0]} {prose(2, 9000)} {passages[1]}"
    toxic, clean = sorted(
        model.score(numbered(spark, [text, prose(3, 50_000)])).collect()
    )
    assert len(toxic.passages) == 2 and toxic.score > 0.9
    for passage, span in zip(passages, toxic.passages):
        assert passage in text[span.start : span.end] and span.end - span.start < 1000
        assert span.p_value < 0.05
    assert clean.score < 0.5 and not clean.passages


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, model):
    clean_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score"
    )
    toxic_df = documents(
        spark, [(None, insulting(seed, 200), None) for seed in range(1000, 1020)]
    )
    docs = clean_df.union(with_conflicting_columns(toxic_df, "score"))
    assert bag(model.drop_toxic(docs)) == bag(clean_df)
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)], [(0, 1), (1, 0)]])
def test_drops_no_rows_when_a_class_has_no_training_words(spark, labels):
    docs = numbered(spark, [insulting(1, 50), None])
    degenerate_model = fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert degenerate_model.drop_toxic(docs).count() == 2
    assert degenerate_model.score(documents(spark, [])).collect() == []


def test_model_is_unaffected_by_at_scale_plan_and_invalid_labels(spark):
    # Documents 100-199 are duplicates of documents 0-99.
    seeds = [*range(100), *range(160)]
    docs = numbered(
        spark, [(insulting if seed % 4 == 0 else prose)(seed, 60) for seed in seeds]
    )
    valid_labels = [(n, float(n % 4 == 0)) for n in range(200)]
    invalid_labels = [(n, (0.7, 1.5, math.nan)[n % 3]) for n in range(200, 260)]
    expected = fit_toxicity(
        docs, create_df(spark, valid_labels, "doc_id long, toxic double")
    )
    with configured(spark, AT_SCALE_CONF):
        actual = fit_toxicity(
            docs,
            create_df(spark, valid_labels + invalid_labels, "doc_id int, toxic double"),
        )
    assert actual == expected and set(INSULTS) <= set(actual.lexicon.log_odds)


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = get_data_folder("sf0.1")
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert len(rows) == len(read_table_rows(data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in rows.items()
    )
    labeled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_table_rows(data_dir, "labels")
    ]
    y_true, y_pred = np.array(
        [(toxic, row.predicted) for toxic, row in labeled_rows if row.held_out]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.01


def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path
):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = (
        queries.read_documents(spark, small_dir).select("doc_id", "text").repartition(5)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    baseline_df, modified_df = (
        queries.toxicity_scores(spark, str(d)) for d in (small_dir, tmp_path)
    )
    assert bag(baseline_df) == bag(modified_df)
