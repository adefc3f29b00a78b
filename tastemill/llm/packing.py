"""Packing of tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. With intra-document
attention, that cost is the sum of the squared chunk lengths. Chunks are processed longest first,
and each is assigned to the best-fitting sequence with enough capacity in all three dimensions
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import DOC_ID, nest_rows, let, unnest_rows
from tastemill.llm.tokenizing import IDS, id_count, id_slice
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import with_row_index
from tastemill.operators.skew import shuffle_partitions
from tastemill.scratch import staged

SEQUENCE_ID = "sequence_id"

# Exponent controlling how strongly the default weights favour the bottleneck capacity.
_SCARCITY_POWER = 16


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the best-fit heuristic.

    `attention` defaults to the cost of one chunk that fills a sequence. `fit` is "norm" to minimize
    the weighted norm of the residual capacity, or "dot" to minimize the weighted dot product of
    the chunk's demand and the residual capacity. Both normalize each dimension by its capacity.
    `weights` for tokens, documents and attention default to their scarcity for the input chunks.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    fit: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] | None = None

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or self.fit not in ("norm", "dot"):
            raise ValueError(
                f"capacities must be positive and fit 'norm' or 'dot', got {self}"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The maximum tokens, documents and attention cost per sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))


def chunk_documents(
    tokens: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split (`doc_id`, `ids`) rows into chunks with `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents too long for one sequence are split. The first chunk holds the remainder, and
    all others have the maximum length. Null or empty `ids` produce no chunks.
    """
    max_length = config.longest_piece

    def split_into_chunks(ids: Column) -> Column:
        n_chunks = F.ceil(id_count(ids) / max_length)

        def build_chunk(index: Column) -> Column:
            end = id_count(ids) - (n_chunks - 1 - index) * max_length
            start = F.greatest(end - max_length, F.lit(0))
            return F.struct(
                index.cast("int").alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                id_slice(ids, start, end - start).alias(IDS),
            )

        return F.when(
            n_chunks > 0, F.transform(F.sequence(F.lit(0), n_chunks - 1), build_chunk)
        )

    return tokens.select(DOC_ID, F.inline(let(F.col(IDS), split_into_chunks)))


def pack_chunks(
    chunks: DataFrame,
    config: PackingConfig = PackingConfig(),
    pieces_per_lot: int = 16_384,
) -> DataFrame:
    """Assign each row from `chunk_documents` a `sequence_id` and a contiguous `offset` within it.

    Chunks are ranked by length and distributed round-robin into groups of at most `pieces_per_lot`,
    which are packed in parallel. Every group gets the same length distribution regardless of skew,
    at a cost of about one extra sequence per group. Packing uses only the lengths; the other
    columns are joined back once.

    Length ties are broken by `doc_id` and `piece`, and fit ties by the earliest sequence, so the
    result is independent of partitioning. Duplicate rows and rows with null ids are packed as
    separate chunks. Raises `ValueError` if a chunk does not fit in an empty sequence.
    """
    keyed = nest_rows(
        chunks,
        key=F.monotonically_increasing_id(),
        length=F.col("length").cast("long"),
        name=F.struct(DOC_ID, "piece"),
    )
    staged_df = staged(keyed, compact=True)
    valid_count = F.count_if(F.col("length").between(0, config.longest_piece))
    n_chunks, n_valid = staged_df.agg(F.count("*"), valid_count).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces are not 0 to {config.longest_piece} long"
        )
    n_groups = max(1, math.ceil(n_chunks / pieces_per_lot))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        first_chunks, offsets = _pack_best_fit(group["length"].to_numpy(), config)
        sequence_ids = group["rank"].take(first_chunks)
        return pa.table(
            {"key": group["key"], SEQUENCE_ID: sequence_ids, "offset": offsets}
        )

    assignments = (
        with_row_index(
            staged_df.select("key", "length", "name"),
            [F.desc("length"), "name"],
            "rank",
        )
        .select(
            "key", "length", "rank", (F.col("rank") % n_groups).cast("int").alias("lot")
        )
        .repartitionById(min(n_groups, shuffle_partitions(chunks.sparkSession)), "lot")
        .groupBy("lot")
        .applyInArrow(pack_group, f"key long, {SEQUENCE_ID} long, offset long")
    )
    packed = lookup(staged_df, staged(assignments), ["key"], max_rows=n_chunks)
    return unnest_rows(
        packed, {SEQUENCE_ID: F.col(SEQUENCE_ID), "offset": F.col("offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_chunks` output into `ids`, `doc_ids` and `lengths` per `sequence_id`."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", DOC_ID, "length", IDS)))
    token_ids = F.aggregate(
        f"members.{IDS}", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy(SEQUENCE_ID)
        .agg(chunks.alias("members"))
        .select(
            SEQUENCE_ID,
            token_ids.alias(IDS),
            F.col(f"members.{DOC_ID}").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def _pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks using best-fit. `lengths` must be sorted in descending order.

    Returns, for each chunk, the index of the first chunk in its sequence and its token offset.
    """
    capacities = np.array(config.capacities, float)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    total_demand = demands.sum(axis=0) / capacities
    scarcity = (total_demand / total_demand.max()) ** _SCARCITY_POWER
    weights = np.array(config.weights or scarcity) / capacities**2

    available = np.empty((3, len(lengths)))
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    first_chunks = []
    for chunk_idx, demand in enumerate(demands):
        bins = np.flatnonzero(available[0, : len(first_chunks)] >= demand[0])
        bins = bins[
            (available[1, bins] >= demand[1]) & (available[2, bins] >= demand[2])
        ]
        if len(bins):
            residual = available[:, bins] - demand[:, None]
            slack = (
                weights @ residual**2
                if config.fit == "norm"
                else (weights * demand) @ residual
            )
            best_bin = bins[slack.argmin()]
        else:
            best_bin = len(first_chunks)
            first_chunks.append(chunk_idx)
            available[:, best_bin] = capacities
        sequences[chunk_idx], offsets[chunk_idx] = (
            best_bin,
            capacities[0] - available[0, best_bin],
        )
        available[:, best_bin] -= demand
    return np.array(first_chunks)[sequences], offsets
