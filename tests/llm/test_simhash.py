"""Tests for SimHash, pivot search and connected components against brute-force references."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tastemill.llm import queries
from tastemill.llm.components import connected_components
from tastemill.llm.pivots import PivotTable, find_near_duplicate_edges
from tastemill.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def fingerprint(text, config=SimHashConfig()):
    words = (text or "").encode().lower().split()
    shingle_size = config.shingle_words
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + shingle_size]), config.seed)
        for n in starts
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def pairs_within_hamming_radius(fingerprints, radius):
    pairs = itertools.combinations_with_replacement(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        left = component_by_node.setdefault(a, {a})
        right = component_by_node.setdefault(b, {b})
        if left is not right:
            left |= right
            component_by_node.update(dict.fromkeys(right, left))
    return {frozenset(group) for group in component_by_node.values()}


def expected_duplicate_groups(rows, config):
    """Return each duplicate group as a list of (row, fingerprint), with the retained row first."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprinted = [(row, fingerprint(row[1], config)) for row in sorted_rows]
    groups = components(
        pairs_within_hamming_radius(
            {value for _, value in fingerprinted}, config.max_distance
        )
    )
    return [[pair for pair in fingerprinted if pair[1] in group] for group in groups]


def make_near_duplicate_rows():
    """Build edge cases, a chain of cumulative edits, and one text repeated in a third of the rows."""
    words, chain = prose(8, 2000).split(), []
    for n in range(40):
        words[37 * n] = "edit"
        chain.append((2000 - n, " ".join(words), "web"))
    return [
        *make_edge_case_rows(),
        *chain,
        *[(3000 + n, prose(9, 50).upper(), "web") for n in range(35)],
    ]


@pytest.mark.parametrize("rule", [SimHashConfig(), SimHashConfig(5, 3, seed=1)])
def test_duplicate_groups_match_brute_force(spark, rule):
    docs = with_conflicting_columns(
        documents(spark, make_near_duplicate_rows()), "component_id"
    )
    groups = expected_duplicate_groups(make_near_duplicate_rows(), rule)
    assert max(len({value for _, value in group}) for group in groups) > 3
    assert bag(find_near_duplicates(docs, rule)) == bag(
        (row[0], value, group[0][0][0], len(group))
        for group in groups
        for row, value in group
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, either_plan):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, make_near_duplicate_rows()))
    )
    first_rows = [
        group[0][0]
        for group in expected_duplicate_groups(
            make_near_duplicate_rows(), SimHashConfig()
        )
    ]
    expected = with_conflicting_columns(documents(spark, first_rows))
    assert deduplicated.dtypes == expected.dtypes and bag(deduplicated) == bag(expected)


@pytest.mark.parametrize(
    ("radius", "max_cell"), [(0, 512), (1, 1), (2, 512), (2, 1), (4, 512)]
)
def test_pivot_search_preserves_connectivity_with_oversized_cells(
    spark, radius, max_cell
):
    rng, fingerprints = random.Random(radius), set()
    for cluster_size in (500, *[4] * 150):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randrange(radius + 3))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = components(
        (a, b) for a, b in pairs_within_hamming_radius(fingerprints, radius) if a != b
    )
    assert (
        components(
            find_near_duplicate_edges(fingerprints_df, radius, max_cell).collect()
        )
        == expected
    )


def test_pivot_distances_give_lower_bound_and_prune_distant_pairs():
    rng = np.random.default_rng(0)
    pivots = PivotTable(-1, 2)
    fingerprints = rng.integers(-(2**63), 2**63, 5000)
    flip_masks = np.left_shift(1, rng.integers(0, 64, (8, 5000)))
    for n_flips, min_pruned_fraction in ((2, 0.0), (8, 0.85)):
        perturbed = fingerprints ^ np.bitwise_or.reduce(flip_masks[:n_flips])
        lower_bound = np.abs(
            pivots.distances(fingerprints) - pivots.distances(perturbed)
        ).max(axis=1)
        assert (
            lower_bound <= np.bitwise_count((fingerprints ^ perturbed).view(np.uint64))
        ).all()
        assert (lower_bound > 2).mean() >= min_pruned_fraction


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    edges = [(n, n + 1) for n in range(200)] + [(-1, -n) for n in range(2, 150)]
    edges += [(1000 + n, 1000 + (n + 1) % 9) for n in range(9)] * 2
    groups = defaultdict(set)
    for row in connected_components(
        create_df(spark, edges, "a long, b long")
    ).collect():
        groups[row.label].add(row.node)
    assert set(map(frozenset, groups.values())) == components(edges)
    assert all(label in group for label, group in groups.items())


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    assert (
        find_near_duplicates(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_corpus_duplicate_groups_match_brute_force(spark, small_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir)]
    assert bag(queries.near_duplicate_groups(spark, small_dir)) == bag(
        (row[0], f"{value % 2**64:016x}", group[0][0][0], len(group))
        for group in expected_duplicate_groups(rows, SimHashConfig())
        for row, value in group
    )
