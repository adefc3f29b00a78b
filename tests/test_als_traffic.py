"""Tests for shuffle and broadcast volume in ALS training and cross-validation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tastemill.models import als, tuning
from tastemill.models.als_blocks import NO_MESSAGES, Block, FitSpec, pack
from tastemill.settings import Training
from tests.support import AT_SCALE_CONF, configured

GRID = [
    FitSpec(s.rank, s.reg_param, s.seed, fold)
    for fold in range(3)
    for s in Training().grid
]


def initial_message_bytes(items):
    users = np.arange(len(items))
    zeros = np.zeros(len(items), np.int32)
    pairs = {"own": users, "partner": items, "block": zeros, "partner_block": zeros}
    rows = pa.table(
        {**pairs, "fold": users % 3, "copies": zeros + 1, "score_sum": zeros + 7.0}
    )
    return Block(0, pack(rows), NO_MESSAGES, GRID).opening().nbytes


def test_item_messages_use_smaller_of_pairs_and_moment_sums():
    moment_bytes = 8 * sum(fit.n_moments for fit in GRID)
    assert initial_message_bytes(np.arange(1000)) < 1000 * moment_bytes / 5
    assert initial_message_bytes(np.arange(1000) % 10) < 11 * moment_bytes


def test_block_count_exceeds_core_count_only_to_fit_memory(spark):
    cores = spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.sql.shuffle.partitions": 50 * cores}):
        assert als._choose_block_count(spark, 10**12, 1) == cores
        assert (
            als._choose_block_count(
                spark, 10**12, (cores + 1) * als._MAX_CELLS_PER_BLOCK
            )
            == 2 * cores
        )


def test_fold_errors_are_unchanged_when_items_exceed_broadcast_limit(
    spark, monkeypatch
):
    item_expr = "if(id % 10 = 0, id div 20, pmod(hash(id), 8)) AS anime_id"
    ratings = spark.range(800).selectExpr(
        "int(sqrt(id)) AS user_id", item_expr, "id % 7 AS score"
    )
    training = Training(ranks=(1, 4), reg_params=(0.1,), max_iters=(3,))
    expected = tuning.cross_validate(ratings, training).fold_errors
    monkeypatch.setattr(tuning, "_MAX_FREQUENT_VECTORS", 100)
    monkeypatch.setattr(als, "_MAX_CELLS_PER_BLOCK", 3000)
    with configured(spark, AT_SCALE_CONF):
        actual = tuning.cross_validate(ratings, training).fold_errors
    assert actual == {
        params: pytest.approx(errors) for params, errors in expected.items()
    }
