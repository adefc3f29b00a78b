"""Hamming-distance similarity search over 64-bit fingerprints using a pivot table.

Pivots are fixed reference fingerprints. By the triangle inequality, if two fingerprints are within
`r` bits, their distances to any pivot differ by at most `r`. Pairs that exceed this bound for any
pivot are pruned, and the exact Hamming distance is computed only for the remaining candidates.

The table also provides the blocking keys. It consists of a base pivot and `r + 3` families, each
differing from the base only in its own disjoint subset of bits. A fingerprint's distances to a
family, minus its distance to the base, depend only on that subset. Two near-duplicate fingerprints
therefore match exactly in at least three families and share the cell keyed by those coordinates.
Oversized cells are split recursively, using new pivots over the bits in which their members may
still differ. No edges are lost, and every cell fits in a single task.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import splitmix64
from tastemill.operators.joins import lookup
from tastemill.scratch import checkpointed, staged

FINGERPRINT = "fingerprint"

_MIN_MATCHING_FAMILIES = 3
_ALL_BITS = -1
_CELL_SCHEMA = f"cell long, open_bits long, {FINGERPRINT} long"


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_cell_size: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct near-duplicate fingerprints.

    The edges yield the same connected components as all pairs within `radius`. Each task reduces
    its verified pairs to one edge per fingerprint, so dense clusters do not emit every pair. Cells
    with more than `max_cell_size` rows are split, which does not affect the components.
    """
    if not 0 <= radius <= 8:
        raise ValueError(f"the radius must be 0 to 8 bits, got {radius}")
    # A cell above this size has at least one free bit per family, so each split makes progress.
    max_cell_size = max(max_cell_size, 2 ** (radius + _MIN_MATCHING_FAMILIES - 1))
    pending = fingerprints.select(
        F.lit(0).cast("long").alias("cell"),
        F.lit(_ALL_BITS).cast("long").alias("open_bits"),
        FINGERPRINT,
    )
    completed_dfs = []
    while True:
        rows = staged(
            pending.mapInArrow(
                lambda batches: _split_cells(batches, radius), _CELL_SCHEMA
            )
        )
        cell_sizes = rows.groupBy("cell").count()
        oversized = checkpointed(
            cell_sizes.filter(F.col("count") > max_cell_size).select("cell")
        )
        if not (n_oversized := oversized.count()):
            break
        completed_dfs.append(lookup(rows, oversized, ["cell"], "anti", n_oversized))
        pending = lookup(rows, oversized, ["cell"], "semi", n_oversized)
    return (
        reduce(DataFrame.unionByName, completed_dfs, rows)
        .select("cell", FINGERPRINT)
        .repartition("cell")
        .sortWithinPartitions("cell", FINGERPRINT)
        .mapInArrow(
            lambda batches: _link_within_cells(batches, radius), "a long, b long"
        )
    )


class PivotTable:
    """Pivots for fingerprints that may differ in `free_bits`: a base pivot plus one per free bit.

    Each pivot flips its own bit of the base and a random subset of its family's earlier bits. This
    makes a family's coordinates independent, so rows with equal coordinates match on those bits.
    """

    def __init__(self, free_bits: int, radius: int) -> None:
        rng = random.Random(free_bits)
        bits = [1 << pos for pos in range(64) if free_bits >> pos & 1]
        n_families = radius + _MIN_MATCHING_FAMILIES
        base = rng.getrandbits(64)
        pivots, self.families = [base], []
        for family in range(n_families):
            start, mask = len(pivots), 0
            for bit in bits[family::n_families]:
                pivots.append(base ^ bit ^ (rng.getrandbits(64) & mask))
                mask |= bit
            self.families.append((slice(start, len(pivots)), mask))
        self._pivots = np.array(pivots, np.uint64)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance matrix, with a row per fingerprint and a column per pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self._pivots
        ).view(np.int8)


def _split_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per combination of families, in the cell keyed by their coordinates."""
    for batch in batches:
        cells, free_bits, fingerprints = (column.to_numpy() for column in batch.columns)
        for free_mask in np.unique(free_bits).tolist():
            in_group, pivots = free_bits == free_mask, PivotTable(free_mask, radius)
            dists = pivots.distances(fingerprints[in_group])
            terms = (dists - dists[:, :1]).astype(np.uint64) * splitmix64(
                np.arange(dists.shape[1])
            )
            family_keys = [
                (terms[:, cols].sum(axis=1), mask) for cols, mask in pivots.families
            ]
            for combination in itertools.combinations(
                family_keys, _MIN_MATCHING_FAMILIES
            ):
                keys, masks = zip(*combination)
                remaining_bits = free_bits[in_group].view(np.uint64) ^ np.uint64(
                    sum(masks)
                )
                cell = splitmix64(
                    sum(
                        keys,
                        splitmix64(cells[in_group].view(np.uint64) ^ remaining_bits),
                    )
                )
                cols = [
                    cell.view(np.int64),
                    remaining_bits.view(np.int64),
                    fingerprints[in_group],
                ]
                yield pa.record_batch(cols, names=batch.schema.names)


def _link_within_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each cell, given rows sorted by cell.

    The last cell of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_edges(_find_pairs_within_radius(*complete, radius))
    yield _build_spanning_edges(_find_pairs_within_radius(*buffered, radius))


def _find_pairs_within_radius(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Sweep each cell by base pivot distance, prune with all pivots, and verify the candidates."""
    _, cell_sizes = np.unique(cells, return_counts=True)
    in_shared_cell = np.repeat(cell_sizes > 1, cell_sizes)
    cells = cells[in_shared_cell]
    fingerprints = fingerprints[in_shared_cell]
    dists = PivotTable(_ALL_BITS, radius).distances(fingerprints)
    order = np.lexsort((dists[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    dists = dists[order]

    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(cells))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(cells)]
        within_radius = dists[rows + offset, 0] - dists[rows, 0] <= radius
        rows = rows[within_radius & (cells[rows + offset] == cells[rows])]
        candidates = rows[
            np.abs(dists[rows + offset] - dists[rows]).max(axis=1) <= radius
        ]
        a = fingerprints[candidates]
        b = fingerprints[candidates + offset]
        pairs.append(
            np.stack([a, b])[:, np.bitwise_count((a ^ b).view(np.uint64)) <= radius]
        )
    return np.hstack(pairs)


def _build_spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to edges linking each fingerprint to the minimum of its connected component."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})
