"""NumPy kernels that run inside Spark tasks on blocks of bounded size.

This module has no intra-package imports and is pickled by value, so executors need NumPy and
Arrow but not the package itself.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCHES = pa.schema(
    {"query": "int64", "place": "int32", "candidate": "int64", "dot": "float64"}
)
MASK_MATCHES = pa.schema(
    dict.fromkeys(
        ["mask", "audience", "other_id", "other_audience", "n_shared"], "int64"
    )
)
COUNT_LISTS = pa.schema(
    {
        "low": pa.int32(),
        "high_list": pa.list_(pa.int32()),
        "n_list": pa.list_(pa.int32()),
    }
)
COUNTS = pa.schema({"low": "int32", "high": "int32", "n": "int64"})

_TOLERANCE = 1e-9
_BLOCK_PIVOTS = 6
_MOMENTS_AT_ONCE = 2**17
_MIN_SYSTEMS_AT_ONCE = 256
_QUERIES_AT_ONCE = 32
_IDS_AT_ONCE = 2**22
_PRODUCTS_AT_ONCE = 2**19


def top_n_by_dot_product(requests: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """Return the top `n` candidates by dot product per query in a tile, breaking ties by lower id.

    Each row of `requests` has a `query` and either its `vector` or a `candidate` to exclude.
    Vector rows may set `to_beat`, a dot product threshold below which candidates are pruned.
    """
    queries = requests.filter(requests["candidate"].is_null())
    exclusions = requests.filter(requests["candidate"].is_valid())
    query_ids = queries["query"].to_numpy()
    candidate_ids = candidates["candidate"].to_numpy()
    if not len(query_ids) or not len(candidate_ids):
        return MATCHES.empty_table()
    left = _to_matrix(queries["vector"])
    right = _to_matrix(candidates["vector"])
    min_scores = queries["to_beat"].fill_null(-np.inf).to_numpy()
    excluded_rows = _find_indices(query_ids, exclusions["query"])
    excluded_columns = _find_indices(candidate_ids, exclusions["candidate"])
    in_tile = (excluded_rows >= 0) & (excluded_columns >= 0)
    excluded_idx = np.sort(
        excluded_rows[in_tile] * len(right) + excluded_columns[in_tile]
    )

    results = []
    for start in range(0, len(left), _QUERIES_AT_ONCE):
        batch = left[start : start + _QUERIES_AT_ONCE]
        scores = batch @ right.T
        offset = start * len(right)
        low, high = np.searchsorted(excluded_idx, [offset, offset + scores.size])
        scores.put(excluded_idx[low:high] - offset, -np.inf)
        rows, columns = _prune_candidates(
            scores, n, min_scores[start : start + len(batch)]
        )
        # Matmul rounding depends on a vector's position in the matrix, which would break ties
        # nondeterministically. Rescore the remaining candidates with a fixed summation order.
        dots = (batch[rows] * right[columns]).sum(axis=1)
        ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(
            np.int32
        )
        top_idx = np.lexsort((candidate_ids[columns], -dots, rows))[ranks <= n]
        ids = query_ids[start + rows[top_idx]], candidate_ids[columns[top_idx]]
        results.append((ids[0], ranks[ranks <= n], ids[1], dots[top_idx]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=MATCHES
    )


def _prune_candidates(
    scores: np.ndarray, n: int, to_beat: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices for a small superset of each row's top `n` finite scores.

    Scores below `to_beat` are pruned. The maxima of `n` disjoint column groups give a lower bound
    on a row's top `n` scores.
    """
    n_rows, n_cols = scores.shape
    n_groups = min(n_cols, 16 * n)
    maxima = (
        scores[:, : n_cols - n_cols % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    cutoff = np.maximum(np.sort(maxima, axis=1)[:, max(n_groups - n, 0)], to_beat)[
        :, None
    ]
    return np.divmod(
        np.flatnonzero(scores > cutoff - _TOLERANCE * (1 + np.abs(cutoff))), n_cols
    )


def solve_non_negative_ridge_arrow(
    moments: pa.Array, penalties: pa.Array, rank: int
) -> pa.Array:
    """Run `solve_non_negative_ridge` on Arrow arrays and return float32 weights."""
    weights = solve_non_negative_ridge(_to_matrix(moments), penalties.to_numpy(), rank)
    return to_float_list_array(weights)


def solve_non_negative_ridge(
    moments: np.ndarray, penalties: np.ndarray, rank: int
) -> np.ndarray:
    """Solve a batch of small non-negative ridge regressions by principal pivoting.

    Each row of `moments` is the upper triangle of the Gram matrix of (inputs, target). The first
    iterations pivot all infeasible variables at once, which solves nearly every system. Murty's
    rule then pivots one at a time, which is guaranteed to terminate because every system is
    positive definite. Passing `moments` in column-major order avoids a transposed copy.
    """
    packed_idx = np.zeros((rank + 1, rank + 1), int)
    upper = np.triu_indices(rank + 1)
    packed_idx[upper] = packed_idx.T[upper] = np.arange(len(upper[0]))
    batch_size = max(_MIN_SYSTEMS_AT_ONCE, _MOMENTS_AT_ONCE // len(upper[0]))

    weights = np.empty((len(moments), rank))
    rows = np.arange(len(moments))
    is_free = np.ones((rank, len(moments)), bool)
    for iteration in itertools.count():
        infeasible = np.empty_like(is_free)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            batch_rows = rows[batch] if iteration else batch
            if moments.flags.f_contiguous:
                coeffs = (
                    moments.T.take(batch_rows, axis=1)
                    if iteration
                    else moments.T[:, batch]
                )
            else:
                coeffs = np.ascontiguousarray(moments[batch_rows].T)
            solution = _solve_linear_systems(
                coeffs, penalties[batch_rows], is_free[:, batch]
            )
            weights[batch_rows] = solution.T
            infeasible[:, batch] = solution < 0
            if iteration:
                fixed_vars, systems = np.divmod(
                    np.flatnonzero(~is_free[:, batch]), len(batch_rows)
                )
                equations = coeffs.take(
                    packed_idx[:, fixed_vars] * len(batch_rows) + systems
                )
                target = equations[-1]
                current_weights = solution.take(systems, axis=1)
                residual = target - np.einsum(
                    "jn,jn->n", equations[:-1], current_weights
                )
                infeasible[fixed_vars, start + systems] = residual > _TOLERANCE * (
                    1 + np.abs(target)
                )
        if iteration >= _BLOCK_PIVOTS:
            infeasible &= infeasible.cumsum(axis=0) == 1
        if not len(unconverged := np.flatnonzero(infeasible.any(axis=0))):
            return np.abs(weights, out=weights)
        rows = rows[unconverged]
        is_free = (is_free ^ infeasible).take(unconverged, axis=1)


def _solve_linear_systems(
    coeffs: np.ndarray, penalties: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    """Solve positive definite systems, batched along the last axis, by Gaussian elimination.

    `coeffs` holds each equation from the diagonal onward, with the right-hand side last. Variables
    where `is_free` is false are fixed at zero. For systems this small, batching is much faster than
    one LAPACK call per system.
    """
    rank, n_systems = is_free.shape
    reduced = np.empty((rank, rank + 1, n_systems))
    inv_pivots, solution = np.empty((2, rank, n_systems))
    for k in range(rank):
        equation = reduced[k, k:]
        np.einsum(
            "in,ijn->jn", reduced[:k, k] * inv_pivots[:k], reduced[:k, k:], out=equation
        )
        np.subtract(coeffs[: len(equation)], equation, out=equation)
        np.divide(is_free[k], equation[0] + penalties, out=inv_pivots[k])
        coeffs = coeffs[len(equation) :]
    for k in reversed(range(rank)):
        partial_sum = np.einsum("jn,jn->n", reduced[k, k + 1 : -1], solution[k + 1 :])
        np.multiply(reduced[k, -1] - partial_sum, inv_pivots[k], out=solution[k])
    return solution


def to_float_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow array of float32 lists."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit hash in which each input bit affects all output bits."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def top_n_by_mask_similarity(
    profiles: pa.Table, partners: pa.Table, n: int
) -> pa.Table:
    """Return the `n` most similar partners with an overlapping mask per (`mask`, `audience`).

    Uses Jaccard similarity (shared bits over audience union), breaking ties by lower `other_id`.
    """
    partners = partners.sort_by("other_id")
    ids, masks, audiences = (
        partners[name].to_numpy() for name in ("other_id", "mask", "audience")
    )
    results = [MASK_MATCHES.empty_table()]
    for batch in profiles.to_batches(_QUERIES_AT_ONCE) if len(partners) else ():
        mask = batch["mask"].to_numpy()
        audience = batch["audience"].to_numpy()
        n_shared = np.bitwise_count(mask[:, None] & masks).astype(np.int64)
        similarity = n_shared / (audience[:, None] + audiences - n_shared)
        cutoff = np.partition(similarity, max(len(ids) - n, 0))[
            :, max(len(ids) - n, 0), None
        ]
        rows, columns = np.nonzero((similarity >= cutoff) & (n_shared > 0))
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_idx = np.lexsort((-similarity[rows, columns], rows))[ranks < n]
        rows, columns = rows[top_idx], columns[top_idx]
        pair_columns = [mask[rows], audience[rows], ids[columns], audiences[columns]]
        results.append(
            pa.table([*pair_columns, n_shared[rows, columns]], schema=MASK_MATCHES)
        )
    return pa.concat_tables(results).combine_chunks()


def count_co_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences between `left` and `right` id lists (a sparse product's upper triangle).

    Rows are buffered up to a few million ids. Each buffer yields its (`low`, `high`) pairs with
    their row count `n`, occasionally split into several partial counts.
    """
    buffer, n_ids = [], 0
    for batch in batches:
        buffer.append(batch)
        n_ids += len(batch["left"].flatten())
        if n_ids >= _IDS_AT_ONCE:
            yield from _sparse_product(pa.Table.from_batches(buffer))
            buffer, n_ids = [], 0
    if n_ids:
        yield from _sparse_product(pa.Table.from_batches(buffer))


def co_occurrence_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each `count_co_occurrences` batch by `low`, collecting `high` and `n` into lists."""
    for batch in count_co_occurrences(batches):
        # Sort by count because runs of equal values compress well.
        pairs = pa.table(batch).sort_by("n").group_by("low", use_threads=False)
        yield from pairs.aggregate([("high", "list"), ("n", "list")]).cast(
            COUNT_LISTS
        ).to_batches()


def summed_counts(lists: pa.Table) -> pa.Table:
    """Sum the partial counts from `co_occurrence_lists` by (`low`, `high`)."""
    low = lists["low"].take(pc.list_parent_indices(lists["high_list"]))
    high = pc.list_flatten(lists["high_list"])
    n = pc.list_flatten(lists["n_list"])
    pairs = pa.table([low, high, n], COUNTS.names).group_by(
        ["low", "high"], use_threads=False
    )
    return pairs.aggregate([("n", "sum")]).rename_columns(COUNTS.names)


def _sparse_product(lists: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compute the sparse matrix product with Gustavson's algorithm, in batches of `left` ids."""
    left = lists["left"].combine_chunks()
    right = lists["right"].combine_chunks()
    low_ids, low_idx = np.unique(left.flatten().to_numpy(), return_inverse=True)
    high_ids, high_idx = np.unique(right.flatten().to_numpy(), return_inverse=True)
    # For each left entry, get the matching right list's length and end offset in `high_idx`.
    right_lengths = right.value_lengths().to_numpy().astype(np.int64)
    lengths, ends = np.repeat(
        [right_lengths, right_lengths.cumsum()], left.value_lengths(), axis=1
    )

    sort_idx = np.argsort(low_idx)
    split_points = (
        np.flatnonzero(np.diff(lengths[sort_idx].cumsum() // _PRODUCTS_AT_ONCE)) + 1
    )
    for entries in np.split(sort_idx, split_points):
        repeats = lengths[entries]
        right_idx = np.arange(repeats.sum()) + np.repeat(
            ends[entries] - repeats.cumsum(), repeats
        )
        pair_keys = (
            np.repeat(low_idx[entries] * len(high_ids), repeats) + high_idx[right_idx]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        lows = low_ids[pair_keys // len(high_ids)]
        highs = high_ids[pair_keys % len(high_ids)]
        yield pa.record_batch({"low": lows, "high": highs, "n": counts}).filter(
            lows < highs
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _find_indices(ids: np.ndarray, lookup_ids: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each lookup id in `ids`, or -1 if it is missing."""
    return (
        pc.index_in(lookup_ids, pa.array(ids)).fill_null(-1).to_numpy().astype(np.int64)
    )
