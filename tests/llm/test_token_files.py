"""Tests for optimal Huffman code lengths and lossless token file round trips."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tastemill.llm import queries
from tastemill.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from tastemill.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    ids_to_bytes,
    reference_token_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df

TOKENS_SCHEMA = "doc_id long, ids binary"


def make_skewed_rows():
    rng = np.random.default_rng(0)
    sizes = [0, 1, 7, 8, 9, 16, 30_000, *rng.integers(1, 400, 150)]
    doc_ids = rng.permutation(len(sizes)).tolist()
    return [
        (doc_id, ids_to_bytes(rng.zipf(1.3, size) % 900))
        for doc_id, size in zip(doc_ids, sizes)
    ]


def collect_in_stream_order(rows):
    """Yield (doc_id, start, n_tokens, ids) for each row. The rows must already be sorted."""
    offset = 0
    for doc_id, ids in rows:
        yield doc_id, offset, len(ids or b"") // 4, ids or b""
        offset += len(ids or b"") // 4


@settings(max_examples=60)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_cost = min(
        np.dot(candidate, sorted(counts, reverse=True))
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    )
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert lengths @ counts == min_cost


def test_codes_are_canonical_and_written_msb_first():
    code = CanonicalHuffmanCode(np.array([9, 4, 2, 7]), np.array([3, 1, 3, 2]))
    data, byte_offsets, bit_offsets = code.encode(
        np.array([4, 7, 2, 9, 9]), np.array([0, 4, 5])
    )
    assert data[: byte_offsets[-1]].tolist() == [
        0b0_10_110_11,
        0b1_0000000,
        0b111_00000,
    ]
    assert bit_offsets.tolist() == [0, 1, 3, 6, 16]
    assert code.decode(data, np.array([16, 1]), np.array([1, 3])).tolist() == [
        9,
        7,
        2,
        9,
    ]


@pytest.mark.parametrize("max_bits", [6, 25])
def test_max_length_codes_round_trip_at_any_bit_alignment(max_bits):
    lengths = compute_code_lengths(2 ** np.arange(40), max_bits)
    code = CanonicalHuffmanCode(np.arange(40), lengths)
    ids = np.random.default_rng(1).integers(0, 40, 999)
    data, _, bit_offsets = code.encode(ids, np.array([0, 999]))
    assert lengths.max() == max_bits
    assert (code.decode(data, bit_offsets[::111], np.full(9, 111)) == ids).all()


def test_files_round_trip_sorted_by_id_and_compress_near_entropy(spark, tmp_path):
    rows = make_skewed_rows()
    tokens = with_conflicting_columns(
        create_df(spark, rows, TOKENS_SCHEMA), "start", "bits", "file", "n_tokens"
    )
    write_token_files(
        tokens, str(tmp_path), max_bits=12, block_tokens=8, tokens_per_file=10_000
    )
    assert bag(read_token_files(spark, str(tmp_path))) == bag(
        collect_in_stream_order(sorted(rows))
    )

    files = sorted((tmp_path / "stream").glob("part-*"))
    stream = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 3 and [row["doc_id"] for row in stream] == list(
        range(len(rows))
    )
    assert max(pq.read_table(tmp_path / "code")["n_bits"].to_pylist()) == 12
    all_ids = np.frombuffer(b"".join(ids for _, ids in rows), "<u4")
    counts = np.unique(all_ids, return_counts=True)[1]
    entropy_bits = -(counts * np.log2(counts / counts.sum())).sum()
    assert 8 * sum(len(row["bits"]) for row in stream) < 1.02 * entropy_bits


def test_reads_arbitrary_token_ranges(spark, tmp_path):
    rows = make_skewed_rows()
    write_token_files(
        create_df(spark, rows, TOKENS_SCHEMA), str(tmp_path), block_tokens=8
    )
    stream = b"".join(ids for _, ids in sorted(rows))
    for token_range in (
        range(0, 1),
        range(5, 5),
        range(777, 31_003),
        range(50_000, 10**9),
    ):
        actual = read_token_files(spark, str(tmp_path), token_range)
        chunks = sorted(actual.select("start", "ids").collect())
        assert (
            b"".join(ids for _, ids in chunks)
            == stream[4 * token_range.start : 4 * token_range.stop]
        )
        assert not chunks or chunks[0].start == token_range.start


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, b""), (2, None)],
        [(1, ids_to_bytes([5] * 20))],
        [(None, ids_to_bytes([70_000])), (-(2**63), b"")]
        + [(3, ids_to_bytes([1, 2]))] * 3
        + [(2**63 - 1, None)],
    ],
    ids=["empty", "no_ids", "one_id", "null_and_repeated"],
)
def test_edge_case_tables_round_trip(spark, tmp_path, rows):
    write_token_files(
        create_df(spark, rows, TOKENS_SCHEMA), str(tmp_path), tokens_per_file=2
    )
    assert bag(read_token_files(spark, str(tmp_path))) == bag(
        collect_in_stream_order(rows)
    )


def test_write_raises_on_insufficient_max_bits_or_existing_output(spark, tmp_path):
    tokens = create_df(spark, [(1, ids_to_bytes(range(5)))], TOKENS_SCHEMA)
    with pytest.raises(ValueError):
        write_token_files(tokens, str(tmp_path), max_bits=2)
    write_token_files(tokens, str(tmp_path))
    with pytest.raises(AnalysisException):
        write_token_files(tokens, str(tmp_path))


def test_corpus_token_file_index_matches_reference_tokenizer(spark, small_dir):
    rows = sorted(
        (
            doc["doc_id"],
            ids_to_bytes([*reference_token_ids("word_bpe_49k.json", doc["text"]), 1]),
        )
        for doc in read_table_rows(small_dir)
    )
    assert bag(queries.token_file_index(spark, small_dir)) == bag(
        (*index_fields, zlib.crc32(ids))
        for *index_fields, ids in collect_in_stream_order(rows)
    )
