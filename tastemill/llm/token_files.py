"""Compressed token id files: Huffman-coded from corpus-wide counts, with random access by block.

A directory holds two Parquet tables, so Spark's committer can write it to any file system:

- `stream`: one row per document, sorted by `doc_id` within and across files. `start` is the token
  count of all preceding documents and `n_tokens` is the document's own. `bits` holds its codes,
  most significant bit first, and `checkpoints` the bit offset of every `block_tokens`-th token.
- `code`: each observed `token_id` with its code length `n_bits`, which defines the canonical code,
  and `block_tokens`. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.llm.documents import DOC_ID, compute_id_ranges, sortable_id
from tastemill.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from tastemill.llm.tasks import (
    WorkerSingleton,
    to_binary_array,
    bounded_slices,
    flatten_bytes,
    cumulative_offsets,
)
from tastemill.llm.tokenizing import ID_TYPE, IDS, id_count, id_slice
from tastemill.operators.skew import choose_num_partitions
from tastemill.scratch import staged

_ENCODED_SCHEMA = "n_tokens long, checkpoints array<long>, bits binary"
_STREAM_SCHEMA = f"{DOC_ID} long, start long, {_ENCODED_SCHEMA}"
_MAX_ID = 2**24
_MIN_TOKENS_PER_FILE = 2**20
_BYTES_PER_BATCH = 2**20


def write_token_files(
    tokens: DataFrame,
    path: str,
    max_bits: int = 18,
    block_tokens: int = 256,
    tokens_per_file: int = 2**26,
) -> None:
    """Write rows of `doc_id` and `ids` to a new directory, raising if the output already exists.

    Code lengths are capped at `max_bits`, which bounds the decoding table. Documents are encoded
    before sorting, so the single shuffle moves only compressed data. The driver collects one count
    per vocabulary id and one total per file.

    Null document ids sort first. Rows with the same id are all written, ordered by their encoded
    bits. Null or empty `ids` produce a row with no tokens. Other columns are dropped.
    """
    spark = tokens.sparkSession
    doc_id = F.col(DOC_ID).cast("long")
    ids = F.coalesce(IDS, F.lit(b""))
    with_counts = tokens.select(
        doc_id.alias(DOC_ID), id_count(ids).alias("n_tokens"), ids.alias(IDS)
    )
    staged_tokens = staged(with_counts, compact=True)
    vocabulary, counts = _count_token_ids(staged_tokens)
    code_lengths = compute_code_lengths(counts, max_bits)
    codec = WorkerSingleton(spark, CanonicalHuffmanCode, vocabulary, code_lengths)

    total_tokens = int(counts.sum())
    n_files = max(
        choose_num_partitions(spark, total_tokens, _MIN_TOKENS_PER_FILE),
        math.ceil(total_tokens / tokens_per_file),
    )
    id_ranges = compute_id_ranges(staged_tokens, n_files, F.col("n_tokens"))
    last_ids = np.array([id_range.last for id_range in id_ranges], np.int64)
    file_starts = cumulative_offsets(
        np.array([id_range.total for id_range in id_ranges], np.int64)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch[IDS], _BYTES_PER_BATCH):
                file_ids = np.searchsorted(
                    last_ids, batch["order"][chunk].to_numpy()
                ).astype(np.int32)
                metadata = {
                    "file": file_ids,
                    DOC_ID: batch[DOC_ID][chunk],
                    "start": file_starts[file_ids],
                }
                yield pa.record_batch(
                    metadata
                    | _encode_tokens(batch[IDS][chunk], codec.get(), block_tokens)
                )

    file_window = Window.partitionBy("file").orderBy(DOC_ID, "bits", "n_tokens")
    running_total = F.sum("n_tokens").over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    (
        staged_tokens.select(DOC_ID, IDS, sortable_id().alias("order"))
        .mapInArrow(encode_batches, f"file int, {_STREAM_SCHEMA}")
        .repartitionById(max(1, len(id_ranges)), "file")
        .withColumn("start", F.col("start") + running_total - F.col("n_tokens"))
        .drop("file")
        .write.parquet(f"{path}/stream")
    )
    code_table = spark.createDataFrame(
        pa.table({"token_id": vocabulary, "n_bits": code_lengths})
    )
    code_table = code_table.withColumn("block_tokens", F.lit(block_tokens))
    code_table.coalesce(1).write.parquet(f"{path}/code")


def read_token_files(
    spark: SparkSession, path: str, window: range | None = None
) -> DataFrame:
    """Read the documents at `path` as `doc_id`, `start`, `n_tokens` and decoded `ids`.

    Given a `window` of stream positions, only the parts of documents within it are returned, and
    only the blocks that contain those parts are decoded.
    """
    code_table = spark.read.parquet(f"{path}/code").toArrow()
    block_tokens = code_table["block_tokens"][0].as_py() if len(code_table) else 1
    codec = WorkerSingleton(
        spark,
        CanonicalHuffmanCode,
        code_table["token_id"].to_numpy(),
        code_table["n_bits"].to_numpy(),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["bits"], _BYTES_PER_BATCH):
                ids = _decode_tokens(batch[chunk], codec.get(), block_tokens)
                yield batch[chunk].select([DOC_ID, "start"]).append_column(IDS, ids)

    df = spark.read.schema(_STREAM_SCHEMA).parquet(f"{path}/stream")
    if window is not None:
        df = _select_blocks_in_window(df, window, block_tokens)
    df = df.mapInArrow(decode_batches, f"{DOC_ID} long, start long, {IDS} binary")
    if window is not None:
        overlap_start = F.greatest("start", F.lit(window.start))
        trimmed_ids = id_slice(
            F.col(IDS), overlap_start - F.col("start"), id_count(F.col(IDS))
        )
        df = df.withColumns({"start": overlap_start, IDS: trimmed_ids})
    return df.select(DOC_ID, "start", id_count(F.col(IDS)).alias("n_tokens"), IDS)


def _count_token_ids(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their counts. Each task emits one row per distinct id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in bounded_slices(batch[IDS]):
                ids = flatten_bytes(batch[IDS][chunk])[0].view(ID_TYPE)
                if ids.max(initial=0) >= _MAX_ID:
                    raise ValueError(
                        f"token ids must be below {_MAX_ID}, got {ids.max()}"
                    )
                counts = np.bincount(ids, minlength=len(totals))
                counts[: len(totals)] += totals
                totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = tokens.select(IDS).mapInArrow(count_partition, "id long, n long")
    frequencies = (
        partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )
    return frequencies["id"].to_numpy(), frequencies["n"].to_numpy()


def _select_blocks_in_window(
    df: DataFrame, window: range, block_tokens: int
) -> DataFrame:
    """Select documents that overlap the window, trimmed from its first block to its end."""
    start = F.col("start")
    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(window.stop))
    overlap_start = F.greatest(start, F.lit(window.start))
    skipped_blocks = F.floor((overlap_start - start) / block_tokens)
    n_blocks = F.ceil((overlap_end - start) / block_tokens) - skipped_blocks
    return df.filter((start < window.stop) & (overlap_start < overlap_end)).withColumns(
        {
            "start": start + skipped_blocks * block_tokens,
            "n_tokens": overlap_end - start - skipped_blocks * block_tokens,
            "checkpoints": F.slice(
                "checkpoints", (skipped_blocks + 1).cast("int"), n_blocks.cast("int")
            ),
        }
    )


def _blocks(
    n_tokens: np.ndarray, block_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's document index and start within it, and each document's block offsets."""
    offsets = cumulative_offsets(-(-n_tokens // block_tokens))
    doc_indices = np.repeat(np.arange(len(n_tokens)), np.diff(offsets))
    return (
        doc_indices,
        (np.arange(offsets[-1]) - offsets[doc_indices]) * block_tokens,
        offsets,
    )


def _encode_tokens(
    ids: pa.Array, codec: CanonicalHuffmanCode, block_tokens: int
) -> dict[str, pa.Array]:
    data, offsets = flatten_bytes(ids)
    offsets = offsets // ID_TYPE.itemsize
    encoded, byte_offsets, bit_offsets = codec.encode(data.view(ID_TYPE), offsets)
    doc_indices, block_starts, block_offsets = _blocks(np.diff(offsets), block_tokens)
    checkpoints = (
        bit_offsets[offsets[doc_indices] + block_starts] - 8 * byte_offsets[doc_indices]
    )
    return {
        "n_tokens": pa.array(np.diff(offsets)),
        "checkpoints": pa.ListArray.from_arrays(
            block_offsets.astype(np.int32), checkpoints
        ),
        "bits": to_binary_array(encoded, byte_offsets),
    }


def _decode_tokens(
    batch: pa.RecordBatch, codec: CanonicalHuffmanCode, block_tokens: int
) -> pa.Array:
    data, byte_offsets = flatten_bytes(batch["bits"])
    n_tokens = batch["n_tokens"].to_numpy()
    doc_indices, block_starts, _ = _blocks(n_tokens, block_tokens)
    bit_offsets = (
        8 * byte_offsets[doc_indices] + batch["checkpoints"].flatten().to_numpy()
    )
    ids = codec.decode(
        data,
        bit_offsets,
        np.minimum(n_tokens[doc_indices] - block_starts, block_tokens),
    )
    return to_binary_array(
        ids.astype(ID_TYPE, copy=False), cumulative_offsets(n_tokens) * ID_TYPE.itemsize
    )
