"""Bloom filters for approximate duplicate detection and membership tests on hashes.

The first filter uses one hash function and is partitioned into segments across executors (Sanders,
Schlag and Müller, "Communication efficient algorithms for fundamental big data problems", 2013).
Tasks shuffle only the positions of set bits (four bytes per hash) instead of rows. Bits that reach
the minimum count go into a second, much smaller filter, which is the only one broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import splitmix64
from tastemill.llm.tasks import to_binary_array, flatten_bytes, cumulative_offsets
from tastemill.operators.skew import choose_num_partitions

FILTER_BYTES = "spark.tastemill.bloomFilterBytes"

_DEFAULT_FILTER_BYTES = 2**27
_SEEN_BITS_PER_ROW = 256
_OUTPUT_BITS_PER_HASH = 16
_NUM_PROBES = 5
_MIN_ROWS_PER_SEGMENT = 2**15
_MAX_ROWS_PER_SEGMENT = 2**22
_ROWS_PER_BATCH = 2**21


def build_duplicate_filter(
    df: DataFrame, hash64: Column, max_bytes: int | None = None
) -> Callable[[Column], Column]:
    """Scan the hashes once and return a predicate that is true for every duplicate hash.

    The false positive rate is about 1%. The broadcast filter uses two bytes per duplicate hash,
    capped at `max_bytes` but with at least one word per segment. A saturated filter has more false
    positives, but never false negatives. `max_bytes` defaults to
    `spark.tastemill.bloomFilterBytes`, or 128 MB if unset. `hash64` must not be null.
    """
    return _build_bloom_filter(df, hash64, 2, max_bytes)


def build_membership_filter(
    df: DataFrame, hash64: Column, max_bytes: int | None = None
) -> Callable[[Column], Column]:
    """Return a predicate that is true for every hash in `df`. See `build_duplicate_filter`."""
    return _build_bloom_filter(df, hash64, 1, max_bytes)


def _build_bloom_filter(
    df: DataFrame, hash64: Column, min_count: int, max_bytes: int | None
) -> Callable[[Column], Column]:
    spark = df.sparkSession
    n_rows = max(1, df.count())
    if max_bytes is None:
        max_bytes = int(spark.conf.get(FILTER_BYTES, str(_DEFAULT_FILTER_BYTES)))
    n_segments = max(
        choose_num_partitions(spark, n_rows, _MIN_ROWS_PER_SEGMENT),
        math.ceil(n_rows / _MAX_ROWS_PER_SEGMENT),
    )
    segment_bits = math.ceil(n_rows / n_segments) * _SEEN_BITS_PER_ROW
    max_words = max(1, max_bytes // 8 // n_segments)

    def to_bit_index(value: Column) -> Column:
        return F.pmod(value, F.lit(n_segments * segment_bits).cast("long"))

    def merge_partial_filters(partial_filters: pa.Table) -> pa.Table:
        return _build_filter_segment(partial_filters, min_count, max_words)

    segments = dict(
        df.select(to_bit_index(hash64))
        .mapInArrow(
            lambda batches: _build_partial_filter(batches, segment_bits),
            "segment long, bits binary",
        )
        .groupBy("segment")
        .applyInArrow(merge_partial_filters, "segment long, words binary")
        .collect()
    )
    parts = [
        np.frombuffer(segments.get(n, bytes(8)), np.uint64) for n in range(n_segments)
    ]
    sizes = np.array([len(part) for part in parts])
    broadcast_filter = spark.sparkContext.broadcast(
        (np.concatenate(parts), cumulative_offsets(sizes), sizes)
    )

    @F.arrow_udf("boolean")
    def might_contain(bits: pa.Array) -> pa.Array:
        words, offsets, n_words = broadcast_filter.value
        segment, position = np.divmod(bits.to_numpy(), segment_bits)
        word_idx, mask = _compute_probe_masks(position, n_words[segment])
        return pa.array(words[offsets[segment] + word_idx] & mask == mask)

    return lambda value: might_contain(to_bit_index(value))


def _build_partial_filter(
    batches: Iterator[pa.RecordBatch], segment_bits: int
) -> Iterator[pa.RecordBatch]:
    """Build one task's part of the first filter, emitting each set bit at most twice per batch."""

    def group_by_segment(buffer: list[np.ndarray]) -> pa.RecordBatch:
        bits, counts = np.unique(np.concatenate(buffer), return_counts=True)
        segment, position = np.divmod(
            np.repeat(bits, np.minimum(counts, 2)), segment_bits
        )
        segments, sizes = np.unique(segment, return_counts=True)
        packed_positions = to_binary_array(
            position.astype(np.uint32), 4 * cumulative_offsets(sizes)
        )
        return pa.record_batch({"segment": segments, "bits": packed_positions})

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch[0].to_numpy())
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_BATCH:
            yield group_by_segment(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield group_by_segment(buffer)


def _build_filter_segment(
    partial_filters: pa.Table, min_count: int, max_words: int
) -> pa.Table:
    """Build one segment of the second filter from all tasks' partial filters for that segment."""
    all_positions = flatten_bytes(partial_filters["bits"].combine_chunks())[0].view(
        np.uint32
    )
    positions, counts = np.unique(all_positions, return_counts=True)
    frequent_positions = positions[counts >= min_count]
    n_words = min(max_words, len(frequent_positions) * _OUTPUT_BITS_PER_HASH // 64 + 1)
    words = np.zeros(n_words, np.uint64)
    np.bitwise_or.at(words, *_compute_probe_masks(frequent_positions, n_words))
    return pa.table(
        {"segment": partial_filters["segment"][:1], "words": [words.tobytes()]}
    )


def _compute_probe_masks(
    positions: np.ndarray, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and probe bitmask in a blocked Bloom filter for each position."""
    hashes = splitmix64(positions)
    mask = np.zeros(len(positions), np.uint64)
    for probe in range(_NUM_PROBES):
        mask |= np.uint64(1) << ((hashes >> (6 * probe)) & 63)
    return (hashes >> (6 * _NUM_PROBES)).astype(np.int64) % n_words, mask
