"""Helpers for processing Arrow batches in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tastemill.kernels import splitmix64

Value = TypeVar("Value")

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2**22


class WorkerSingleton(Generic[Value]):
    """An object that each Python worker builds once and reuses across its tasks in a stage.

    The arguments are broadcast, so their size must not depend on the corpus.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Value], *arguments: object
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Value:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache:
    """A size-bounded cache of `compute` results, keyed by word.

    Each word hashes to one entry, whose key is compared with the word. A hash collision therefore
    causes a recomputation but never returns a wrong value.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 2**26
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._entry_at = np.zeros(max_bytes // 8, np.int32)
        self._words = pa.array([b""])
        self._values = compute(self._words)

    def __call__(self, words: pa.DictionaryArray) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        # Frequent words tend to appear early, so evict the newest entries first.
        while (
            len(self._words) > 1
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            n_retained = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )

        slots = _hash_prefix_suffix(words.dictionary) % len(self._entry_at)
        entries = np.minimum(self._entry_at[slots], len(self._words) - 1)
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words.dictionary)
        )
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._entry_at[slots[misses]] = entries[misses]
        new_words = words.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        # Otherwise Arrow's allocator retains the memory of every previous size of the two arrays.
        pa.default_memory_pool().release_unused()
        return self._values.take(entries).take(words.indices)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Spark's default suits narrow rows but uses a lot of off-heap memory with full documents.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES * 3 // 4)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def bounded_slices(
    values: pa.Array, max_bytes: int = _DEFAULT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    offsets, start = flatten_bytes(values)[1], 0
    while start < len(values):
        stop = np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        yield slice(start, start := max(int(stop), start + 1))


def split_fragments(
    texts: pa.Array, can_split: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte that `can_split` flags based on it and its two neighbours.

    Return all fragments in order, dictionary-encoded, and the offsets of each text's fragments.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(can_split(data), True)
    # Ignore the flag on a text's last byte, since its right neighbour belongs to another text.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def shingles(text: bytes, width: int) -> Iterator[bytes]:
    """Return space-joined shingles of `width` words, or all words if fewer, with A-Z lowercased."""
    words = text.lower().split()
    ngrams = zip(
        *(islice(words, start, None) for start in range(min(width, len(words))))
    )
    return map(b" ".join, ngrams)


def cumulative_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets 0, s0, s0 + s1, ... of consecutive segments with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def _hash_prefix_suffix(words: pa.Array) -> np.ndarray:
    """Hash each word's length, first eight bytes and last eight bytes."""
    data, offsets = flatten_bytes(words)
    byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
    lengths = np.diff(offsets).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    prefix = byte_windows[offsets[:-1] + 8] << excess_bits
    suffix = byte_windows[offsets[1:]] >> excess_bits
    return splitmix64(splitmix64(prefix + lengths) ^ suffix)
