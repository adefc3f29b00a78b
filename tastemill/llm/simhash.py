"""Near-duplicate detection with SimHash: match 64-bit fingerprints by Hamming distance.

Fingerprints are deduplicated first, so any number of exact duplicates is one row in the search.
Similar fingerprints are found with pivot distance tables and grouped into connected components.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.components import connected_components
from tastemill.llm.documents import (
    DOC_ID,
    nest_rows,
    deduplicate_by_keys,
    sortable_id,
    unnest_rows,
    sanitized_text,
)
from tastemill.llm.pivots import FINGERPRINT, find_near_duplicate_edges
from tastemill.llm.sieve import bloom_filtered_lookup
from tastemill.llm.tasks import limit_arrow_batch_size, shingles
from tastemill.operators.joins import lookup
from tastemill.scratch import staged

COMPONENT_ID = "component_id"

_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, and hash seed."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42


def simhash(text: Column, config: SimHashConfig = SimHashConfig()) -> Column:
    """Return the fingerprint as a long, with each bit that is set in over half the shingle hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are hashed with XXH64.
    Every occurrence of a shingle counts. A text with too few words is a single shingle, and a text
    with no words has fingerprint 0.
    """
    if config.shingle_words < 1:
        raise ValueError(
            f"a shingle needs at least one word, got {config.shingle_words}"
        )

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py() or b"", config) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    `component_id` is the lowest id in the connected component, or null if all of its ids are null.
    Null and blank texts are matched like any other. Duplicate rows are all returned and counted.
    Other columns are dropped.
    """
    fingerprints = _fingerprint_documents(docs, {DOC_ID: F.col(DOC_ID)}, config)
    return lookup(
        fingerprints,
        _find_duplicate_groups(fingerprints, F.col(DOC_ID), config),
        [FINGERPRINT],
        "left",
    ).select(
        DOC_ID,
        FINGERPRINT,
        F.coalesce("first", DOC_ID).alias(COMPONENT_ID),
        F.coalesce("n_rows", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicates` group: the lowest `doc_id`, nulls last.

    Rows are keyed by id and text hash, so a null or duplicate id does not drop unrelated texts.
    If rows tie, one is kept. The input is read more than once and should be materialized.
    Retained texts are not shuffled, except for Bloom filter false positives.
    """
    key_columns = {
        "unnamed": F.col(DOC_ID).isNull(),
        "id": sortable_id(),
        "text_hash": F.xxhash64(sanitized_text()),
    }
    keys = list(key_columns)
    nested = nest_rows(docs, **key_columns)
    fingerprints = _fingerprint_documents(docs, key_columns, config)

    grouped = lookup(
        fingerprints,
        _find_duplicate_groups(fingerprints, F.struct(*keys), config),
        [FINGERPRINT],
    )
    members = grouped.groupBy(
        *keys, (F.struct(*keys) == F.col("first")).alias("wins")
    ).count()
    # A canonical row that occurs once passes through. A repeated one is removed and re-added once.
    affected = staged(members.filter(~F.col("wins") | (F.col("count") > 1)))
    repeated_canonical = bloom_filtered_lookup(
        nested, affected.filter("wins").select(*keys), keys, "semi"
    )
    unaffected = bloom_filtered_lookup(nested, affected.select(*keys), keys, "anti")
    return unnest_rows(unaffected).union(
        unnest_rows(deduplicate_by_keys(repeated_canonical, keys))
    )


def _fingerprint_documents(
    docs: DataFrame, keys: Mapping[str, Column], config: SimHashConfig
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return staged(
        docs.select(*keys.values(), simhash(sanitized_text(), config)).toDF(
            *keys, FINGERPRINT
        )
    )


def _find_duplicate_groups(
    fingerprints: DataFrame, row_key: Column, config: SimHashConfig
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's minimum key `first` and `n_rows`."""
    aggregates = F.min(row_key).alias("first"), F.count("*").alias("n_rows")
    distinct = staged(fingerprints.groupBy(FINGERPRINT).agg(*aggregates))
    labels = connected_components(
        find_near_duplicate_edges(distinct, config.max_distance)
    )
    members = staged(
        lookup(distinct, labels.toDF(FINGERPRINT, "label"), [FINGERPRINT], "left")
        .filter(F.col("label").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("label", F.coalesce("label", FINGERPRINT))
    )
    aggregates = F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    groups = staged(members.groupBy("label").agg(*aggregates))
    return staged(
        lookup(members.select(FINGERPRINT, "label"), groups, ["label"]).drop("label")
    )


def _compute_fingerprint(text: bytes, config: SimHashConfig) -> int:
    hashes = map(
        xxhash.xxh64_digest, shingles(text, config.shingle_words), repeat(config.seed)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)
