"""Tests for chunking and sequence packing: document integrity, capacity limits and efficiency."""

from __future__ import annotations

import math
import random

import pytest

from tastemill.llm import queries
from tastemill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tests.llm.corpus import (
    validate_sequences,
    expected_pieces,
    ids_to_bytes,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df

TOKENS_SCHEMA = "doc_id long, ids binary"


def make_pieces_df(spark, lengths):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    return create_df(spark, rows, "doc_id long, piece int, length long")


def test_splits_only_long_documents_with_remainder_first(spark):
    rows = [(n, ids_to_bytes(range(n))) for n in (0, 1, 4, 5, 8)] + [(9, None)]
    assert bag(
        chunk_documents(create_df(spark, rows, TOKENS_SCHEMA), PackingConfig(tokens=4))
    ) == bag(
        [
            (1, 0, 0, 1, ids_to_bytes([0])),
            (4, 0, 0, 4, ids_to_bytes([0, 1, 2, 3])),
            (5, 0, 0, 1, ids_to_bytes([0])),
            (5, 1, 1, 4, ids_to_bytes([1, 2, 3, 4])),
            (8, 0, 0, 4, ids_to_bytes([0, 1, 2, 3])),
            (8, 1, 4, 4, ids_to_bytes([4, 5, 6, 7])),
        ]
    )


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_assigns_chunk_to_best_fit_sequence(spark, fit):
    config = PackingConfig(tokens=10, fit=fit)
    packed = pack_chunks(make_pieces_df(spark, [7, 4, 4, 2]), config).collect()
    assert sorted(validate_sequences(packed, config)) == [[4, 4, 2], [7]]


def test_weights_can_prioritize_attention_cost(spark):
    config = PackingConfig(tokens=10, weights=(0, 0, 1))
    packed = pack_chunks(make_pieces_df(spark, [7, 4, 4, 2]), config).collect()
    assert sorted(validate_sequences(packed, config)) == [[4, 4], [7, 2]]


@pytest.mark.parametrize(
    ("rule", "slack"),
    [
        (PackingConfig(tokens=256), 1.02),
        (PackingConfig(tokens=256, fit="dot"), 1.02),
        (PackingConfig(tokens=256, documents=3), 1.25),
        (PackingConfig(tokens=256, attention=100**2), 1.25),
    ],
)
def test_packing_respects_capacities_and_is_near_optimal(spark, rule, slack):
    rng = random.Random(1)
    lengths = [
        min(rule.longest_piece, 1 + int(rng.expovariate(1 / 60))) for _ in range(3000)
    ]
    sequences = validate_sequences(
        pack_chunks(make_pieces_df(spark, lengths), rule, 700).collect(), rule
    )
    demands = sum(lengths), len(lengths), sum(length**2 for length in lengths)
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert len(sequences) <= slack * max(
        demand / capacity for demand, capacity in zip(demands, rule.capacities)
    )


def test_packing_round_trips_with_heavily_duplicated_row(spark):
    config = PackingConfig(tokens=16)
    rows = [(n, ids_to_bytes(range(n, 2 * n))) for n in range(1, 40)]
    rows += [(None, ids_to_bytes([9] * 20)), *[(5, ids_to_bytes([1, 2, 3]))] * 20]
    chunks = chunk_documents(create_df(spark, rows, TOKENS_SCHEMA), config)
    input_df = with_conflicting_columns(chunks, "offset", "sequence_id")
    packed = pack_chunks(input_df, config, pieces_per_lot=10)
    validate_sequences(packed.collect(), config)
    assert bag(packed.drop("offset", "sequence_id")) == bag(
        input_df.drop("offset", "sequence_id")
    )

    unpacked = []
    for sequence in assemble_sequences(packed).collect():
        ids = sequence.ids
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths):
            unpacked.append((doc_id, ids[: 4 * length]))
            ids = ids[4 * length :]
        assert not ids
    assert bag(unpacked) == bag(chunks.select("doc_id", "ids"))


def test_packing_is_independent_of_partitioning(spark):
    chunks = make_pieces_df(spark, [1 + n * 37 % 90 for n in range(500)])
    packed_a, packed_b = (
        pack_chunks(chunks.repartition(n), PackingConfig(tokens=128), 100)
        for n in (1, 7)
    )
    assert bag(packed_a) == bag(packed_b)


def test_handles_empty_input_and_rejects_invalid_lengths_and_config(spark):
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(create_df(spark, [], TOKENS_SCHEMA)))
        ).collect()
        == []
    )
    for length in (2049, -1, None):
        with pytest.raises(ValueError):
            pack_chunks(make_pieces_df(spark, [length]))
    with pytest.raises(ValueError):
        PackingConfig(documents=0)


def test_corpus_packing_is_lossless_and_near_optimal(spark, small_dir):
    rows = queries.packed_chunks(spark, small_dir).collect()
    docs = read_table_rows(small_dir)
    expected = [
        chunk for doc in docs for chunk in expected_pieces(doc["doc_id"], doc["text"])
    ]
    assert bag(row[:5] for row in rows) == bag(expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert len(validate_sequences(rows, PackingConfig())) <= min_sequences + 1
