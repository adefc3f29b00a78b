"""Per-block computations for distributed alternating least squares (ALS).

A block owns a partition of the users or titles and stores the rating pairs between its own ids and
their partners on the opposite side of the matrix. Blocks exchange messages, which are rows with
the destination `block`, the `sender` and one of three kinds:

- sums: the moments that the sender's pairs add to the normal equations of the partners in `ids`;
- pairs: the raw pairs with the sender's vectors, for rare partners where this payload is smaller;
- reply: the updated vectors for the distinct ids of both request kinds, in ascending id order.

Payloads are serialized as binary values, which Spark copies whole. The module is pickled by value.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tastemill.kernels import to_float_list_array, solve_non_negative_ridge, splitmix64

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED = "block int, own binary, partners binary, pairs binary"
MESSAGES = "block int, sender int, kind int, ids binary, numbers binary"
FACTORS = "id long, fold int, n_rows long, features array<float>"
NO_PAIRS = pa.schema(
    {"own": "binary", "partners": "binary", "pairs": "binary"}
).empty_table()
NO_MESSAGES = pa.schema(
    {"sender": "int32", "kind": "int32", "ids": "binary", "numbers": "binary"}
).empty_table()

_SUMS, _PAIRS, _REPLY = range(3)
_PARTNER = {"block": np.int32, "id": np.int64}
_TOTALS = {"fold": np.int32, "copies": np.float64, "score_sum": np.float64}
_PAIR = {"partner": np.int32, "own": np.int32, **_TOTALS}
_LONGEST_RUN = 32
_PAIRS_AT_ONCE = 2**14
_MIN_PAIRS_PER_PRODUCT = 256
_PAIRS_PER_PRODUCT = 2**12
_MAX_CELLS_PER_DENSE_PAIR = 24
_CELLS_PER_STRIP = 2**22
_USUAL_SCORE = 7.0


@dataclass(frozen=True)
class FitSpec:
    """Hyperparameters and held-out fold for one of several models fitted together."""

    rank: int
    reg_param: float
    seed: int
    fold: int

    @property
    def n_moments(self) -> int:
        """Number of sums per id: the products of partner factors and score, plus the row count."""
        return (self.rank + 1) * (self.rank + 2) // 2


def message_widths(fits: Sequence[FitSpec]) -> tuple[int, int]:
    """Return the number of values needed to send one pair and to send one partner's sums."""
    return len(_TOTALS) + sum(fit.rank for fit in fits), sum(
        fit.n_moments for fit in fits
    )


def init_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Return a positive initial vector per id that depends only on the id and the seed."""
    id_hashes = splitmix64(splitmix64(ids) ^ splitmix64(np.array([seed])))
    factor_hashes = splitmix64(id_hashes[:, None] ^ splitmix64(np.arange(rank)))
    return (0.5 + factor_hashes / 2.0**64) * default_factor(rank)


def default_factor(rank: int) -> float:
    """Return the value that predicts a typical score when it fills both user and title vectors.

    The regularization penalty is lowest when both norms are equal. Starting there saves iterations.
    """
    return (_USUAL_SCORE / rank) ** 0.5


def pack(rows: pa.Table) -> pa.Table:
    """Serialize a block's distinct pairs into one row, listing partners once by block and id."""
    own_ids, own_indices = np.unique(rows["own"].to_numpy(), return_inverse=True)
    partners = rows.group_by(["partner_block", "partner"], use_threads=False).aggregate(
        []
    )
    partners = partners.sort_by([(name, "ascending") for name in partners.column_names])
    shape = len(partners), len(own_ids), pc.max(rows["fold"]).as_py() + 1
    coords = (
        pc.index_in(rows["partner"], partners["partner"]),
        own_indices,
        rows["fold"],
    )
    cells, pair_indices = np.unique(
        np.ravel_multi_index(coords, shape), return_inverse=True
    )
    totals = [np.bincount(pair_indices, rows[name]) for name in ("copies", "score_sum")]
    payloads = {
        "own": _compress_columns([own_ids], {"id": np.int64}),
        "partners": _compress_columns(partners.columns, _PARTNER),
        "pairs": _compress_columns([*np.unravel_index(cells, shape), *totals], _PAIR),
    }
    return pa.table(
        {"block": rows["block"][:1], **{k: [v] for k, v in payloads.items()}}
    )


class Block:
    """A block's packed row, if it has one, together with the messages that it received.

    Moments are held for one fit or one batch of ids at a time, so additional fits only need extra
    memory for their vectors and message payloads.
    """

    def __init__(
        self, number: int, packed: pa.Table, inbox: pa.Table, fits: Sequence[FitSpec]
    ) -> None:
        self._number, self._fits = number, fits
        self._own = _decompress_columns(packed["own"], {"id": np.int64})["id"]
        self._partners = _decompress_columns(packed["partners"], _PARTNER)
        self._pairs = _decompress_columns(packed["pairs"], _PAIR)
        self._ranks = [fit.rank for fit in fits]
        self._pair_width, self._sum_width = message_widths(fits)
        self._sums = _ReceivedMessages(inbox, _SUMS, self._sum_width)
        self._singles = _ReceivedMessages(inbox, _PAIRS, self._pair_width)
        self._replies = _ReceivedMessages(inbox, _REPLY, sum(self._ranks))
        self._sent_ids = np.concatenate([self._sums.ids, self._singles.ids])
        self._ids = (
            np.union1d(self._own, self._sent_ids) if len(self._sent_ids) else self._own
        )

    def opening(self) -> pa.Table:
        """Build a user block's first messages from its initial vectors."""
        return self._requests(self._start(self._own))

    def step(self) -> pa.Table:
        """Solve for the block's vectors, reply with them, and send updated moments to partners."""
        own_indices = np.searchsorted(self._ids, self._own)
        request_keys = [
            received.senders * len(self._ids) + np.searchsorted(self._ids, received.ids)
            for received in (self._sums, self._singles)
        ]
        unique_keys, reply_indices = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        senders, requested_indices = np.divmod(unique_keys, len(self._ids))
        sum_indices, pair_indices = np.split(reply_indices, [len(self._sums.ids)])
        replies = np.zeros((len(unique_keys), sum(self._ranks)))

        def solve_and_fill_replies() -> Iterator[np.ndarray]:
            replies_by_fit = _split_by_fit(replies, self._ranks)
            for fit, reply, (vectors, _) in zip(
                self._fits, replies_by_fit, self._solve()
            ):
                # Vectors the sender does not need stay zero, which compresses well in the shuffle.
                needed = np.append(
                    sum_indices, pair_indices[self._singles.rows[:, 0] != fit.fold]
                )
                reply[needed] = vectors[requested_indices[needed]]
                yield vectors[own_indices] if len(self._sent_ids) else vectors

        requests = self._requests(solve_and_fill_replies())
        return pa.concat_tables(
            [self._messages(_REPLY, senders, None, replies), requests]
        )

    def factors(self) -> pa.Table:
        """Solve and return one row per id and fold, concatenating the vectors of that fold's fits."""
        tables, solutions = [], self._solve()
        for fold, group in itertools.groupby(fit.fold for fit in self._fits):
            vectors, counts = zip(*[next(solutions) for _ in group])
            n_rows = counts[0].astype(np.int64)
            features = to_float_list_array(np.hstack(vectors))
            folds = np.full(len(n_rows), fold, np.int32)
            columns = {
                "id": self._ids,
                "fold": folds,
                "n_rows": n_rows,
                "features": features,
            }
            tables.append(pa.table(columns).filter(n_rows > 0))
        return pa.concat_tables(tables)

    def _start(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        return (init_vectors(ids, fit.rank, fit.seed) for fit in self._fits)

    def _solve(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return each fit's vectors and row counts for all ids, using local and received pairs."""
        if len(self._replies.rows):
            partners = _split_by_fit(self._replies.rows, self._ranks)
        else:
            partners = self._start(self._partners["id"])
        n_partners = len(self._partners["id"])
        n_own = len(self._own)
        is_dense = n_partners * n_own <= _MAX_CELLS_PER_DENSE_PAIR * len(
            self._pairs["own"]
        )
        if is_dense and n_partners < n_own and not len(self._sent_ids):
            return _DensePairs(self._pairs, n_partners, n_own).solve(
                self._fits, partners
            )
        return self._solve_sparse(partners)

    def _solve_sparse(
        self, partners: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        own_indices, sum_indices, pair_indices = (
            np.searchsorted(self._ids, ids)
            for ids in (self._own, self._sums.ids, self._singles.ids)
        )
        totals, *vectors_by_fit = _split_by_fit(
            self._singles.rows, [len(_TOTALS), *self._ranks]
        )
        sums_by_fit = _split_by_fit(
            self._sums.rows, [fit.n_moments for fit in self._fits]
        )
        local = _SparsePairs(
            own_indices[self._pairs["own"]],
            *[self._pairs[c] for c in ("partner", *_TOTALS)],
        )
        received = _SparsePairs(pair_indices, np.arange(len(pair_indices)), *totals.T)

        for fit, local_vectors, received_vectors, sums in zip(
            self._fits, partners, vectors_by_fit, sums_by_fit
        ):
            moments = np.zeros((len(self._ids), fit.n_moments))
            local.add_moments(moments, fit, local_vectors)
            received.add_moments(moments, fit, received_vectors)
            for message_slice in self._sums.messages:
                moments[sum_indices[message_slice]] += sums[message_slice]
            yield _solve_vectors(moments, fit), moments[:, -1].copy()

    def _requests(self, own_vectors: Iterable[np.ndarray]) -> pa.Table:
        """Build messages with each partner's sums or raw pairs, whichever payload is smaller."""
        pairs = self._pairs
        blocks = self._partners["block"]
        ids = self._partners["id"]
        is_summed = np.bincount(pairs["partner"]) * self._pair_width > self._sum_width
        is_pair_summed = is_summed[pairs["partner"]]
        sum_indices = (is_summed.cumsum(dtype=np.int32) - 1)[
            pairs["partner"][is_pair_summed]
        ]
        summed_pairs = _SparsePairs(
            sum_indices, *[pairs[name][is_pair_summed] for name in ("own", *_TOTALS)]
        )
        raw_pairs = {name: column[~is_pair_summed] for name, column in pairs.items()}

        sum_rows = np.zeros((is_summed.sum(), self._sum_width))
        pair_rows = np.zeros((len(raw_pairs["own"]), self._pair_width))
        totals, *vector_views = _split_by_fit(pair_rows, [len(_TOTALS), *self._ranks])
        totals[:] = np.column_stack([raw_pairs[name] for name in _TOTALS])
        sums_by_fit = _split_by_fit(sum_rows, [fit.n_moments for fit in self._fits])
        for vectors, fit, moments, vector_view in zip(
            own_vectors, self._fits, sums_by_fit, vector_views
        ):
            summed_pairs.add_moments(moments, fit, vectors)
            is_train = raw_pairs["fold"] != fit.fold
            vector_view[is_train] = vectors[raw_pairs["own"][is_train]]
        return pa.concat_tables(
            [
                self._messages(_SUMS, blocks[is_summed], ids[is_summed], sum_rows),
                self._messages(
                    _PAIRS,
                    blocks[raw_pairs["partner"]],
                    ids[raw_pairs["partner"]],
                    pair_rows,
                ),
            ]
        )

    def _messages(
        self, kind: int, blocks: np.ndarray, ids: np.ndarray | None, rows: np.ndarray
    ) -> pa.Table:
        """Build one message per destination block. `blocks` must be sorted in ascending order."""
        receivers, starts = np.unique(blocks.astype(np.int32), return_index=True)

        def serialize(values: np.ndarray) -> pa.Array:
            return pa.array(
                [chunk.tobytes() for chunk in np.split(values, starts)[1:]], pa.binary()
            )

        return pa.table(
            {
                "block": receivers,
                "sender": np.full_like(receivers, self._number),
                "kind": np.full_like(receivers, kind),
                "ids": (
                    pa.nulls(len(starts), pa.binary())
                    if ids is None
                    else serialize(ids)
                ),
                "numbers": serialize(rows),
            }
        )


class _ReceivedMessages:
    """Received messages of one kind, concatenated in sender order."""

    def __init__(self, inbox: pa.Table, kind: int, width: int) -> None:
        sender_order = np.argsort(inbox["sender"].to_numpy())
        indices = sender_order[inbox["kind"].to_numpy()[sender_order] == kind]
        ids = [inbox["ids"][i].as_py() or b"" for i in indices]
        payload = b"".join(inbox["numbers"][i].as_buffer() for i in indices)
        self.ids = np.frombuffer(b"".join(ids), np.int64)
        self.rows = np.frombuffer(payload, np.float64).reshape(-1, width)
        sizes = [len(chunk) // self.ids.itemsize for chunk in ids]
        self.senders = np.repeat(
            inbox["sender"].to_numpy()[indices].astype(np.int64), sizes
        )
        bounds = itertools.pairwise(itertools.accumulate(sizes, initial=0))
        self.messages = [slice(*span) for span in bounds]


class _DensePairs:
    """Solver for densely populated blocks, such as a cohort with a few popular titles.

    Each partner's outer product is computed once, then summed by matrix multiplication for one
    batch of the block's ids at a time. This is much cheaper than recomputing it for every pair.
    """

    def __init__(
        self, pairs: dict[str, np.ndarray], n_partners: int, n_own: int
    ) -> None:
        self._pairs = pairs
        self._n_partners = n_partners
        self._n_own = n_own

    def solve(
        self, fits: Sequence[FitSpec], partners: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each fit's vectors and row counts for the block's ids, given the partner vectors."""
        for _, group in itertools.groupby(
            zip(fits, partners), lambda entry: entry[0].fold
        ):
            yield from self._solve_fold(*zip(*group))

    def _solve_fold(
        self, fits: Sequence[FitSpec], partners: Sequence[np.ndarray]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        products, is_target = [], []
        for fit, vectors in zip(fits, partners):
            left, right = np.triu_indices(fit.rank + 1)
            augmented = np.vstack([vectors.T, np.ones(len(vectors))])
            products.append(augmented[left] * augmented[right])
            is_target.append((left < fit.rank) & (right == fit.rank))
        products = np.vstack(products)
        is_target = np.hstack(is_target)
        stacked = np.hstack(partners)

        counts = np.empty(self._n_own)
        solutions = [np.empty((self._n_own, fit.rank)) for fit in fits]
        batch_size = max(1, _CELLS_PER_STRIP // (2 * self._n_partners + len(products)))
        for batch, copies, score_sums in self._filled(fits[0].fold, batch_size):
            moments = products @ copies
            moments[is_target] = stacked.T @ score_sums
            counts[batch] = moments[-1]
            moments_by_fit = _split_by_fit(moments.T, [fit.n_moments for fit in fits])
            for fit, vectors, fit_moments in zip(fits, solutions, moments_by_fit):
                vectors[batch] = _solve_vectors(fit_moments, fit)
        return [(vectors, counts) for vectors in solutions]

    def _filled(
        self, held_out_fold: int, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's slice and its partner-by-id matrices of rating counts and score sums."""
        pairs = self._pairs
        train_indices, sizes = _group_by_index(
            pairs["own"] // batch_size, pairs["fold"] != held_out_fold
        )
        for batch_index, start in enumerate(range(0, self._n_own, batch_size)):
            indices = train_indices[
                sizes[:batch_index].sum() : sizes[: batch_index + 1].sum()
            ]
            n_ids = min(batch_size, self._n_own - start)
            cells = pairs["partner"][indices].astype(np.int64) * n_ids + (
                pairs["own"][indices] - start
            )
            copies, score_sums = np.zeros((2, self._n_partners, n_ids))
            np.add.at(copies.ravel(), cells, pairs["copies"][indices])
            np.add.at(score_sums.ravel(), cells, pairs["score_sum"][indices])
            yield slice(start, start + n_ids), copies, score_sums


class _SparsePairs:
    """Sparse pairs linking output rows (`moment_indices`) to input vectors (`vector_indices`).

    An output row with many pairs gets its own matrix multiplications. The rest are batched in tiles.
    """

    def __init__(
        self,
        moment_indices: np.ndarray,
        vector_indices: np.ndarray,
        folds: np.ndarray,
        copies: np.ndarray,
        score_sums: np.ndarray,
    ) -> None:
        self._places = moment_indices
        self._folds = folds
        self._values = (vector_indices, copies, score_sums)
        self._left_out: int | None = None
        self._tiles: list[tuple[np.ndarray, ...]] = []
        self._long_runs: list[tuple] = []

    def add_moments(
        self, moments: np.ndarray, fit: FitSpec, vectors: np.ndarray
    ) -> None:
        """Accumulate the fit's training pairs into `moments` in place."""
        if fit.fold != self._left_out:
            self._arrange(fit.fold)
        vectors = np.ascontiguousarray(vectors)
        upper_triangle = np.triu_indices(fit.rank + 1)
        gram = np.empty((fit.rank + 1, fit.rank + 1))
        for (
            moment_index,
            count,
            vector_indices,
            repeated,
            copies,
            score_sums,
        ) in self._long_runs:
            inputs = vectors.take(vector_indices, axis=0)
            weighted = inputs.copy()
            weighted[repeated] *= copies
            gram[:-1, :-1] = inputs.T @ weighted
            gram[:-1, -1], gram[-1, -1] = score_sums @ inputs, count
            moments[moment_index] += gram[upper_triangle]
        bounds = np.cumsum([0, *range(fit.rank + 1, 1, -1)]).tolist()
        for (
            moment_indices,
            starts,
            counts,
            vector_indices,
            copies,
            score_sums,
        ) in self._tiles:
            inputs = np.ascontiguousarray(
                vectors.take(vector_indices, axis=0).transpose(2, 0, 1)
            )
            weighted = np.empty((fit.rank + 1, *vector_indices.shape))
            np.multiply(inputs, copies, out=weighted[:-1])
            weighted[-1] = score_sums
            sums = np.empty((fit.n_moments, len(counts)))
            for i, (start, end) in enumerate(itertools.pairwise(bounds)):
                np.einsum("pr,jpr->jr", inputs[i], weighted[i:], out=sums[start:end])
            sums[-1] = counts
            if len(moment_indices) < len(counts):
                sums = np.add.reduceat(sums, starts, axis=1)
            moments[moment_indices] += sums.T

    def _arrange(self, held_out_fold: int) -> None:
        """Split the pairs outside the held-out fold into tiles and long runs."""
        self._tiles, self._long_runs, self._left_out = [], [], held_out_fold
        train_indices, sizes = _group_by_index(
            self._places, self._folds != held_out_fold
        )
        offsets = sizes.cumsum() - sizes
        is_long = sizes >= _MIN_PAIRS_PER_PRODUCT
        self._tiles.extend(
            self._tiled(train_indices, offsets, np.where(is_long, 0, sizes))
        )
        for moment_index in np.flatnonzero(is_long):
            end = offsets[moment_index] + sizes[moment_index]
            for start in range(offsets[moment_index], end, _PAIRS_PER_PRODUCT):
                pairs = train_indices[start : min(start + _PAIRS_PER_PRODUCT, end)]
                vector_indices, copies, score_sums = (
                    column[pairs] for column in self._values
                )
                repeated = np.flatnonzero(copies != 1)
                run = (
                    moment_index,
                    copies.sum(),
                    vector_indices,
                    repeated,
                    copies[repeated, None],
                    score_sums,
                )
                self._long_runs.append(run)

    def _tiled(
        self, train_indices: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split each output row's pairs into runs and yield tiles with equal-length runs as columns.

        A tile fits in the CPU cache, and all of its runs are summed by a few vectorized calls.
        """
        n_runs = -(-sizes // _LONGEST_RUN)
        run_groups = np.repeat(np.arange(len(sizes)), n_runs)
        run_offsets = (
            np.arange(len(run_groups)) - (n_runs.cumsum() - n_runs)[run_groups]
        ) * _LONGEST_RUN
        offsets = offsets[run_groups] + run_offsets
        lengths = np.minimum(sizes[run_groups] - run_offsets, _LONGEST_RUN)
        for length in np.flatnonzero(np.bincount(lengths)):
            matching_runs = np.flatnonzero(lengths == length)
            for runs in np.array_split(
                matching_runs, len(matching_runs) * length // _PAIRS_AT_ONCE + 1
            ):
                pairs = train_indices[offsets[runs] + np.arange(length)[:, None]]
                vector_indices, copies, score_sums = (
                    column[pairs] for column in self._values
                )
                moment_indices, starts = np.unique(run_groups[runs], return_index=True)
                yield moment_indices, starts, copies.sum(
                    axis=0
                ), vector_indices, copies, score_sums


def _solve_vectors(moments: np.ndarray, fit: FitSpec) -> np.ndarray:
    return solve_non_negative_ridge(
        moments, fit.reg_param * np.maximum(moments[:, -1], 1), fit.rank
    )


def _group_by_index(
    group_indices: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions selected by `mask`, sorted by group index, and the size of each group."""
    positions = np.flatnonzero(mask)
    group_indices = group_indices[positions].astype(np.int64)
    if (group_indices[1:] < group_indices[:-1]).any():
        # Sorting group indices with positions packed in the low bits is far faster than `argsort`.
        positions |= group_indices << 32
        positions.sort()
        positions &= 2**32 - 1
    return positions, np.bincount(group_indices)


def _compress_columns(columns: Sequence[np.ndarray], dtypes: dict[str, type]) -> bytes:
    batch = pa.record_batch(
        list(map(np.asarray, columns, dtypes.values())), list(dtypes)
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()


def _decompress_columns(
    compressed: pa.ChunkedArray, dtypes: dict[str, type]
) -> dict[str, np.ndarray]:
    if not len(compressed):
        return {name: np.empty(0, dtype) for name, dtype in dtypes.items()}
    batch = pa.ipc.open_stream(compressed[0].as_buffer()).read_next_batch()
    return {name: batch[name].to_numpy() for name in dtypes}


def _split_by_fit(rows: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    return np.hsplit(rows, np.cumsum(widths)[:-1])
