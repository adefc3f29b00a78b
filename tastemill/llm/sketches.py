"""FracMinHash document sketches, implemented with built-in Spark functions only.

A sketch keeps every shingle hash below a fixed fraction of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). It therefore grows with
its text, and a shingle is sampled in all texts or in none. The sketch of a union is thus the union
of the sketches. Unlike fixed-size sketches, these can detect a short text contained in a long one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import DOC_ID, WORD_PATTERN, let, sanitized_text
from tastemill.operators.joins import lookup
from tastemill.scratch import staged

SKETCH = "sketch"


@dataclass(frozen=True)
class SketchConfig:
    """Sketch settings: words per shingle, and a sampling rate of one in `scale` shingles."""

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.scale) < 1:
            raise ValueError(f"shingle_words and scale must be at least 1, got {self}")


def sketch(text: Column, config: SketchConfig = SketchConfig()) -> Column:
    """Return a struct of the sampled `hashes`, distinct and ascending, and a `digest` of all words.

    Words are split on ASCII whitespace and lowercased. A text with too few words is one shingle,
    and a null or blank text has none. The digest distinguishes texts with no sampled hashes.
    """
    width = config.shingle_words

    def sketch_words(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.array_size(word_hashes) - width, F.lit(0))
        )

        def hash_shingle(start: Column) -> Column:
            shingle = [F.get(word_hashes, start + offset) for offset in range(width)]
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        sampled = _downsample_hashes(F.transform(starts, hash_shingle), config.scale)
        hashes = F.when(
            F.array_size(word_hashes) > 0, F.sort_array(F.array_distinct(sampled))
        )
        return _make_sketch(
            F.xxhash64(word_hashes), hashes.otherwise(F.array().cast("array<long>"))
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return let(F.transform(words, lambda word: F.xxhash64(word)), sketch_words)


def with_sketches(docs: DataFrame, config: SketchConfig = SketchConfig()) -> DataFrame:
    """Add a `sketch` column. Rows are processed independently, without a shuffle."""
    return docs.withColumn(SKETCH, sketch(sanitized_text(), config))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    If `query` has no hashes, return 1 if the digests match and 0 otherwise.
    """
    return _overlap_ratio(query, reference, lambda _: F.array_size(query["hashes"]))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. Two empty sketches score 1 if their digests match, else 0."""
    total_size = F.array_size(left["hashes"]) + F.array_size(right["hashes"])
    return _overlap_ratio(left, right, lambda n_shared: total_size - n_shared)


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the union of two sketches. Merging is order-independent and idempotent."""
    hashes = F.sort_array(F.array_union(left["hashes"], right["hashes"]))
    return _make_sketch(F.least(left["digest"], right["digest"]), hashes)


def downsample_sketch(sketch_col: Column, scale: int) -> Column:
    """Downsample a sketch to a larger `scale`, so sketches of different scales can be compared."""
    return _make_sketch(
        sketch_col["digest"], _downsample_hashes(sketch_col["hashes"], scale)
    )


def serialize_sketch(sketch_col: Column) -> Column:
    """Serialize the digest and hashes to one string, with 16 hex digits per value."""
    values = F.concat(F.array(sketch_col["digest"]), sketch_col["hashes"])
    return F.lower(
        F.array_join(F.transform(values, lambda n: F.lpad(F.hex(n), 16, "0")), "")
    )


def parse_sketch(serialized: Column) -> Column:
    """Parse a string produced by `serialize_sketch`."""
    hex_values = F.regexp_extract_all(serialized, F.lit(".{16}"), 0)
    return let(
        F.transform(
            hex_values, lambda hex_value: F.conv(hex_value, 16, -10).cast("long")
        ),
        lambda values: _make_sketch(
            values[0], F.slice(values, 2, F.array_size(values))
        ),
    )


def build_corpus_sketch(sketches: DataFrame) -> DataFrame:
    """Merge all sketches into one row per `hash`, since the union is too large for one value."""
    return sketches.select(F.explode(F.col(SKETCH)["hashes"]).alias("hash")).distinct()


def compute_corpus_containment(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return `n_hashes`, `n_shared` and `containment` against the corpus for each `doc_id`.

    `corpus` comes from `build_corpus_sketch`, so each hash joins to at most one row, however common
    its passage is. Rows with the same id, including null, are aggregated together. Containment is
    null for a document with no sampled hashes.
    """
    doc_hashes = sketches.select(
        DOC_ID, F.explode_outer(F.col(SKETCH)["hashes"]).alias("hash")
    )
    corpus_hashes = staged(corpus.select("hash", F.lit(True).alias("shared")))
    return (
        lookup(doc_hashes, corpus_hashes, ["hash"], "left")
        .groupBy(DOC_ID)
        .agg(F.count("hash").alias("n_hashes"), F.count("shared").alias("n_shared"))
        .withColumn("containment", F.try_divide("n_shared", "n_hashes"))
    )


def _make_sketch(digest: Column, hashes: Column) -> Column:
    return F.struct(digest.alias("digest"), hashes.alias("hashes"))


def _downsample_hashes(hashes: Column, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def _overlap_ratio(
    left: Column, right: Column, denominator: Callable[[Column], Column]
) -> Column:
    n_shared = F.array_size(F.array_intersect(left["hashes"], right["hashes"]))
    digests_match = (left["digest"] == right["digest"]).cast("double")
    return F.coalesce(
        let(n_shared, lambda n: F.try_divide(n, denominator(n))), digests_match
    )
