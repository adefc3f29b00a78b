"""Tests for per-block ALS computations across the supported data layouts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tastemill import kernels
from tastemill.models import als_blocks
from tastemill.models.als_blocks import (
    NO_MESSAGES,
    NO_PAIRS,
    Block,
    FitSpec,
    pack,
    init_vectors,
)

SETTINGS = [(1, 0.05), (4, 0.1), (10, 0.05)]
FITS = [
    FitSpec(rank, reg_param, 621, fold)
    for fold in range(3)
    for rank, reg_param in SETTINGS
]


def cohort(n_users, n_items):
    """Generate eight rows per user, with some duplicates. The last 50 users are only in fold 0."""
    rng = np.random.default_rng(4)
    users = np.arange(n_users).repeat(8)
    zeros = np.zeros(len(users), np.int32)
    copies = rng.choice([1, 1, 1, 3], len(users))
    return pa.table(
        {
            "own": users,
            "partner": (rng.random(len(users)) ** 2 * n_items).astype(np.int64),
            "fold": rng.integers(0, 3, len(users)) * (users < n_users - 50),
            "copies": copies,
            "score_sum": copies * rng.integers(-3, 11, len(users)).astype(float),
            "block": zeros,
            "partner_block": zeros,
        }
    )


def test_popular_items_skip_sparse_tiling(monkeypatch):
    tiles = []
    original_tiled = als_blocks._SparsePairs._tiled

    def record_tiles(*args):
        tiles.extend(new_tiles := list(original_tiled(*args)))
        return new_tiles

    monkeypatch.setattr(als_blocks._SparsePairs, "_tiled", record_tiles)
    user_pairs = pack(cohort(3000, 20))
    item_messages = Block(
        0, NO_PAIRS, Block(0, user_pairs, NO_MESSAGES, FITS).opening(), FITS
    ).step()
    assert len(Block(0, user_pairs, item_messages, FITS).step()) == 1
    assert len(tiles) == 0


@pytest.mark.parametrize("side", ["own", "partner"])
@pytest.mark.parametrize(
    "layout",
    [
        {},
        {
            "_CELLS_PER_STRIP": 5000,
            "_MIN_PAIRS_PER_PRODUCT": 90,
            "_PAIRS_PER_PRODUCT": 70,
        },
        {"_MAX_CELLS_PER_DENSE_PAIR": 0, "_MIN_PAIRS_PER_PRODUCT": 10**9},
    ],
    ids=["one_strip", "many_strips_and_runs", "tiles_only"],
)
def test_factors_are_optimal_for_every_layout(monkeypatch, layout, side):
    for name, value in layout.items():
        monkeypatch.setattr(als_blocks, name, value)
    rows = cohort(700, 30)
    user_block = Block(0, pack(rows), NO_MESSAGES, FITS)
    factors = (
        user_block if side == "own" else Block(0, NO_PAIRS, user_block.opening(), FITS)
    ).factors()

    fixed_side = "partner" if side == "own" else "own"
    for fold in range(3):
        train = rows.filter(rows["fold"].to_numpy() != fold)
        fold_factors = factors.filter(factors["fold"].to_numpy() == fold)
        copies = train["copies"].to_numpy()
        score_sums = train["score_sum"].to_numpy()
        ids, id_indexes = np.unique(train[side].to_numpy(), return_inverse=True)
        counts = np.bincount(id_indexes, copies)
        assert fold_factors["id"].to_pylist() == ids.tolist()
        assert fold_factors["n_rows"].to_pylist() == counts.tolist()

        weights_by_params = np.hsplit(
            np.array(fold_factors["features"].to_pylist()), [1, 5]
        )
        for (rank, reg_param), weights in zip(SETTINGS, weights_by_params, strict=True):
            fixed_factors = init_vectors(train[fixed_side].to_numpy(), rank, 621)
            errors = (
                copies * (fixed_factors * weights[id_indexes]).sum(axis=1) - score_sums
            )
            gradients = reg_param * weights
            np.add.at(
                gradients,
                id_indexes,
                fixed_factors * (errors / counts[id_indexes])[:, None],
            )
            assert weights.min() >= 0 and gradients.min() > -1e-5
            assert np.abs(gradients[weights > 0]).max() < 1e-5


def test_ridge_weights_are_independent_of_memory_order():
    samples = np.random.default_rng(5).normal(size=(5000, 6, 11))
    moments = (samples.transpose(0, 2, 1) @ samples)[:, *np.triu_indices(11)]
    row_major, column_major = (
        kernels.solve_non_negative_ridge(moments.copy(order), np.full(5000, 0.05), 10)
        for order in "CF"
    )
    np.testing.assert_allclose(column_major, row_major, atol=1e-12)
