"""Unit tests for the NumPy kernels, using inputs that span multiple internal chunks."""

from __future__ import annotations

import itertools
import tracemalloc
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill import kernels

IDS = st.lists(st.sampled_from([-9, 0, 1, 2, 3, 5, 2**40]), min_size=1, unique=True)


@settings(max_examples=100)
@given(st.lists(st.tuples(IDS, IDS), min_size=1))
def test_co_occurrence_counts_are_correct_across_chunks(rows):
    table = pa.table(list(map(list, zip(*rows))), names=["left", "right"])
    actual = Counter()
    with mock.patch.multiple(kernels, _IDS_AT_ONCE=9, _PRODUCTS_AT_ONCE=5):
        for batch in kernels.count_co_occurrences(
            iter(table.to_batches(max_chunksize=2))
        ):
            actual.update(
                {(row["low"], row["high"]): row["n"] for row in batch.to_pylist()}
            )
    assert actual == Counter(
        (a, b) for row in rows for a, b in itertools.product(*row) if a < b
    )


@settings(max_examples=100)
@given(st.lists(st.lists(st.integers(0, 7), min_size=1, unique=True), min_size=1))
def test_co_occurrence_lists_aggregate_to_one_row_per_pair(lists):
    batches = pa.table({"left": lists, "right": lists}).to_batches(max_chunksize=2)
    with mock.patch.multiple(kernels, _IDS_AT_ONCE=9, _PRODUCTS_AT_ONCE=5):
        partial_counts = list(kernels.co_occurrence_lists(iter(batches)))
    totals = kernels.summed_counts(
        pa.Table.from_batches(partial_counts, kernels.COUNT_LISTS)
    )
    expected = Counter(
        pair for ids in lists for pair in itertools.combinations(sorted(ids), 2)
    )
    actual = [((row["low"], row["high"]), row["n"]) for row in totals.to_pylist()]
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("to_beat", [None, 2.0])
def test_top_n_by_dot_product_matches_brute_force_on_wide_tile(to_beat):
    rng = np.random.default_rng(8)
    queries = rng.random((70, 5))
    candidates = rng.random((300, 5))[rng.integers(0, 300, 1003)]
    query_table = pa.table(
        {
            "query": range(70),
            "vector": queries.tolist(),
            "to_beat": pa.array([to_beat] * 70, pa.float64()),
            "candidate": pa.nulls(70, pa.int64()),
        }
    )
    candidate_table = pa.table(
        {"candidate": range(1003), "vector": candidates.tolist()}
    )
    actual = kernels.top_n_by_dot_product(
        query_table, candidate_table.take(rng.permutation(1003)), 3
    ).to_pylist()

    dot_products = (queries[:, None] * candidates).sum(axis=2)
    assert [tuple(row.values()) for row in actual] == [
        (query, rank, candidate, dot_products[query, candidate])
        for query in range(70)
        for rank, candidate in enumerate(
            np.argsort(-dot_products[query], kind="stable")[:3], 1
        )
        if dot_products[query, candidate] >= (to_beat or 0)
    ]


@pytest.mark.parametrize("rank", [1, 10])
def test_non_negative_ridge_solution_is_optimal(rank):
    samples = np.random.default_rng(9).normal(size=(2000, 6, rank + 1))
    gram_matrices = samples.transpose(0, 2, 1) @ samples
    moments = pa.array(gram_matrices[:, *np.triu_indices(rank + 1)].tolist())
    solutions = kernels.solve_non_negative_ridge_arrow(
        moments, pa.array([0.05] * 2000), rank
    )
    weights = np.array(solutions.to_pylist())
    gram_times_weights = np.einsum(
        "nij,nj->ni", gram_matrices[:, :rank, :rank], weights
    )
    gradients = gram_times_weights + 0.05 * weights - gram_matrices[:, :rank, rank]
    assert (
        weights.min() == 0
        and gradients.min() > -1e-4
        and np.abs(gradients[weights > 0]).max() < 1e-4
    )


def test_ridge_solver_limits_peak_memory_by_chunking():
    samples = np.random.default_rng(3).normal(size=(100, 6, 11))
    unique_moments = (samples.transpose(0, 2, 1) @ samples)[:, *np.triu_indices(11)]
    moments = np.tile(unique_moments, (400, 1))
    penalties = np.full(40_000, 0.05)
    tracemalloc.start()
    try:
        weights = kernels.solve_non_negative_ridge(moments, penalties, 10)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    reference_weights = kernels.solve_non_negative_ridge(
        unique_moments, penalties[:100], 10
    )
    np.testing.assert_allclose(
        weights, np.tile(reference_weights, (400, 1)), atol=1e-12
    )
    assert peak_bytes < moments.nbytes
