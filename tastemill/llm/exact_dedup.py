"""Two-pass exact deduplication that shuffles only candidate duplicates.

Texts are compared after collapsing each run of ASCII whitespace to a single space. The first pass
builds a Bloom filter of the hashes that may be duplicated. In the second pass, rows that miss the
filter are guaranteed unique and skip the shuffle. The remaining rows are grouped by SHA-256, so a
false positive adds shuffle cost but does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.bloom import build_duplicate_filter
from tastemill.llm.documents import (
    WHITESPACE_PATTERN,
    DOC_ID,
    nest_rows,
    deduplicate_by_keys,
    unnest_rows,
    sanitized_text,
)
from tastemill.operators.joins import lookup
from tastemill.scratch import staged


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of the text, with ASCII whitespace runs collapsed to one space."""
    # A single space is already normalized, and skipping it avoids most replacements.
    whitespace_run = rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))"
    return F.unhex(F.sha2(F.regexp_replace(text, whitespace_run, " "), 256))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    `keep_id` is the lowest id in the duplicate group, and is null only if all of its ids are null.
    `kept` is true for every row with that id, including repeated rows, which also count toward
    `group_size`. Null text is treated as empty. Other columns are dropped.
    """
    digests = staged(docs.select(DOC_ID, text_digest(sanitized_text()).alias("digest")))
    hash64 = F.xxhash64("digest")
    is_candidate = build_duplicate_filter(digests, hash64)(hash64)

    candidates = staged(digests.filter(is_candidate))
    aggs = F.min(DOC_ID).alias("keep_id"), F.count("*").alias("group_size")
    grouped = lookup(
        candidates, staged(candidates.groupBy("digest").agg(*aggs)), ["digest"]
    )
    unique_rows = digests.filter(~is_candidate).withColumns(
        {"keep_id": F.col(DOC_ID), "group_size": F.lit(1).cast("long")}
    )
    return unique_rows.unionByName(grouped).select(
        DOC_ID,
        "keep_id",
        "group_size",
        F.col(DOC_ID).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest `doc_id` (nulls last) unchanged.

    Exactly one row is kept on a tie. Null text is treated as empty. The input is scanned more than
    once, so it should be materialized. Each task shuffles only one row per candidate digest.
    """
    rows = nest_rows(docs, digest=text_digest(sanitized_text()))
    hash64 = F.xxhash64("digest")
    is_candidate = build_duplicate_filter(rows, hash64)(hash64)
    deduplicated = deduplicate_by_keys(rows.filter(is_candidate), ["digest"])
    return unnest_rows(rows.filter(~is_candidate)).union(unnest_rows(deduplicated))
