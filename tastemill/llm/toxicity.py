"""Toxicity detection for passages and documents, using maximum-scoring segment search.

1. Each word gets the log-odds of its frequency in toxic versus clean documents, with a Dirichlet
   prior that shrinks rare words toward zero. In a large vocabulary some words look toxic by chance,
   so words are bucketed by log-odds and scored by their bucket's log-odds on held-out examples.
2. A single pass over a text finds all of its maximal-scoring segments.
3. In clean text of n words, the number of segments that score x or more is about
   `rate * n * exp(-decay * x)`, so the maximum follows a Gumbel distribution (Karlin and Altschul,
   1990). Both parameters are fitted on the clean examples. That gives each segment a p-value
   adjusted for document length, so a text is not flagged just for being long.
4. The significant segments are summed into a document's evidence, which logistic regression maps to
   a score.

Fitting uses leave-one-out counts throughout, so each example is scored as an unseen text would be.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.documents import (
    DOC_ID,
    ROW,
    TEXT,
    nest_rows,
    unnest_rows,
    sanitized_text,
)
from tastemill.llm.segments import Lexicon, scan_segments, extract_words
from tastemill.llm.sieve import bloom_filtered_lookup
from tastemill.llm.tasks import limit_arrow_batch_size, shingles
from tastemill.operators.joins import lookup
from tastemill.scratch import staged

TOXIC = "toxic"

_DEDUP_SHINGLE_WORDS = 5
_WORDS_PER_BATCH = 400_000
_GRADES_PER_UNIT = 4
# The logistic regression is fitted on a histogram of log(1 + evidence) with this many bins per unit.
_BINS_PER_UNIT = 64
# Prior intercept and slope, which dominate the fit when training data is scarce.
_PRIOR_COEFFICIENTS = (-3.0, 0.5)


@dataclass(frozen=True)
class ToxicityConfig:
    """Hyperparameters for fitting a toxicity model.

    The prior adds a pseudo-count of `prior_documents` per word. The lexicon keeps at most the top
    `max_words` words that score at least `min_log_odds`, which bounds what is collected and
    broadcast. A passage is significant if its p-value is at most `significance`.
    """

    prior_documents: float = 10.0
    min_log_odds: float = 1.5
    max_words: int = 200_000
    significance: float = 0.05

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0:
            raise ValueError(f"all settings must be positive, got {self}")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon with its Gumbel parameters and logistic regression coefficients."""

    lexicon: Lexicon
    significance: float
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = _PRIOR_COEFFICIENTS[0]
    slope: float = _PRIOR_COEFFICIENTS[1]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and the significant `passages`, based only on the text.

        A passage has a `start` and an exclusive `end` in code points, its `log_odds` and a
        `p_value`. A text with no lexicon words, such as a null or empty one, gets the minimum
        score, which is below 0.5. Rows are scored independently, without a shuffle.
        """
        rows = self._scanned(docs)
        return unnest_rows(rows, {"score": self._score(), "passages": self._passages()})

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose `score` is below the threshold, unchanged."""
        return unnest_rows(self._scanned(docs).filter(self._score() < threshold))

    def evidence(self) -> Column:
        """Sum -log p over the significant segments in `scan`, falling back to the best segment."""
        surprisals = F.transform(self._significant()["log_odds"], self._surprise)
        total = F.aggregate(surprisals, F.lit(0.0), lambda acc, x: acc + x)
        return F.greatest(total, self._surprise(F.array_max("scan.segments.log_odds")))

    def _scanned(self, docs: DataFrame) -> DataFrame:
        return nest_rows(
            docs, scan=scan_segments(docs.sparkSession, sanitized_text(), self.lexicon)
        )

    def _score(self) -> Column:
        return 1 / (1 + F.exp(-(self.intercept + self.slope * self.evidence())))

    def _passages(self) -> Column:
        return F.transform(
            self._significant(),
            lambda s: s.withField("p_value", F.exp(-self._surprise(s["log_odds"]))),
        )

    def _significant(self) -> Column:
        min_surprisal = -math.log(self.significance)
        return F.filter(
            "scan.segments", lambda s: self._surprise(s["log_odds"]) >= min_surprisal
        )

    def _surprise(self, log_odds: Column) -> Column:
        """Return -log P(a clean text of this length has a segment scoring at least `log_odds`)."""
        standardized = self.decay * log_odds - F.log(self.rate * F.col("scan.n_words"))
        # In the far tail, -log p equals the standardized score and the exact form would underflow.
        return F.when(standardized > 30, standardized).otherwise(
            -F.log(-F.expm1(-F.exp(-standardized)))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model on all documents whose `doc_id` appears in `labels` with `toxic` 0 or 1.

    Null ids and other labels are ignored, and conflicting labels resolve to toxic. A word counts
    once per document. Exact duplicates and most near-duplicates are removed, so a heavily duplicated
    toxic text does not inflate the scores of its harmless words. If either class has no words, the
    lexicon is empty and every text gets the same low score.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = _build_training_examples(docs, labels)
    counts = staged(_count_document_frequencies(examples))
    totals = counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    if not all(totals):
        return ToxicityModel(Lexicon({}, 0.0), config.significance)
    lexicon, *held_out_lexicons = _build_lexicons(counts, *totals, config)

    spark = docs.sparkSession
    clean, toxic = (
        examples.filter(F.col(TOXIC) == label).select(
            TOXIC,
            scan_segments(spark, F.col(TEXT), held_out_lexicons[label]).alias("scan"),
        )
        for label in (0, 1)
    )
    scans = staged(clean.union(toxic))
    model = ToxicityModel(
        lexicon, config.significance, *_fit_gumbel(scans, config.min_log_odds)
    )
    intercept, slope = _fit_logistic_regression(
        scans.select(TOXIC, model.evidence().alias("evidence"))
    )
    return replace(model, intercept=intercept, slope=slope)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `toxic` and `text` for the labelled documents, deduplicated by label and MinHash."""

    @F.arrow_udf("binary")
    def min_hash(texts: pa.Array) -> pa.Array:
        return pa.array([_min_hash(text.as_py()) for text in texts], pa.binary())

    label = F.col(TOXIC).try_cast("double")
    max_label = F.max(label).cast("int").alias(TOXIC)
    doc_labels = staged(labels.filter(label.isin(0, 1)).groupBy(DOC_ID).agg(max_label))
    labelled = bloom_filtered_lookup(docs.select(DOC_ID, TEXT), doc_labels, [DOC_ID])
    texts = staged(
        labelled.withColumn(TEXT, sanitized_text()).withColumns(
            {
                "family": min_hash(F.col(TEXT).cast("binary")),
                ROW: F.monotonically_increasing_id(),
            }
        )
    )
    canonical_rows = texts.groupBy(TOXIC, "family").agg(
        F.min_by(ROW, DOC_ID).alias(ROW)
    )
    duplicates = staged(
        lookup(texts.select(ROW), staged(canonical_rows.select(ROW)), [ROW], "anti")
    )
    return bloom_filtered_lookup(texts, duplicates, [ROW], "anti").select(TOXIC, TEXT)


def _min_hash(text: bytes) -> bytes:
    return min(
        map(xxhash.xxh64_digest, shingles(text, _DEDUP_SHINGLE_WORDS)), default=b""
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the toxic and the clean examples that contain each `word`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counter(), Counter()

        def flush(label: int) -> pa.RecordBatch:
            words = pa.array(counters[label], pa.string())
            counts = np.fromiter(counters[label].values(), np.int64)
            counters[label].clear()
            columns = {"in_toxic": counts * label, "in_clean": counts * (1 - label)}
            return pa.record_batch({"word": words, **columns})

        for batch in batches:
            for label, text in zip(batch[TOXIC].to_pylist(), batch[TEXT]):
                counters[label].update(set(extract_words(text.as_py())))
                if len(counters[label]) >= _WORDS_PER_BATCH:
                    yield flush(label)
        yield from map(flush, (0, 1))

    partial_counts = examples.mapInArrow(
        count_partition, "word string, in_toxic long, in_clean long"
    )
    return partial_counts.groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("in_toxic", "in_clean")]
    )


def _build_lexicons(
    counts: DataFrame, n_toxic: int, n_clean: int, config: ToxicityConfig
) -> list[Lexicon]:
    """Return the inference lexicon, then the leave-one-out lexicons for clean and toxic examples."""
    toxic_prior = config.prior_documents * n_toxic / (n_toxic + n_clean)
    clean_prior = config.prior_documents - toxic_prior
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")

    def log_odds(toxic: Column, clean: Column) -> Column:
        return F.log1p(toxic / toxic_prior) - F.log1p(clean / clean_prior)

    def bucketize(*class_counts: Column) -> Column:
        estimate = log_odds(*[F.greatest(n, F.lit(0)) for n in class_counts])
        return F.greatest(F.floor(estimate * _GRADES_PER_UNIT), F.lit(0))

    bucket_cols = (
        bucketize(in_toxic, in_clean),
        bucketize(in_toxic, in_clean - 1),
        bucketize(in_toxic - 1, in_clean),
    )
    held_out_counts = counts.select(
        bucket_cols[1].alias("grade"), F.lit(0).alias("in_toxic"), in_clean
    ).union(counts.select(bucket_cols[2], in_toxic, F.lit(0)))
    pooled_log_odds = log_odds(F.sum(in_toxic), F.sum(in_clean))
    bucket_log_odds = dict(
        held_out_counts.groupBy("grade").agg(pooled_log_odds).collect()
    )

    @cache
    def score(bucket: int) -> float:
        return max(
            (bucket_log_odds[b] for b in bucket_log_odds if 0 < b <= bucket),
            default=0.0,
        )

    min_bucket = min(
        (b for b in bucket_log_odds if score(b) >= config.min_log_odds),
        default=math.inf,
    )
    top_words = (
        counts.filter(bucket_cols[1] >= min_bucket)
        .select("word", F.array(*bucket_cols).alias("grades"))
        .orderBy(F.desc("grades"), "word")
        .take(config.max_words)
    )
    # All other words share a pooled background score, which decays a segment between lexicon hits.
    background = (
        counts.filter(bucket_cols[0] < min_bucket).agg(pooled_log_odds).first()[0]
    )
    return [
        Lexicon(
            {
                word: score(buckets[i])
                for word, buckets in top_words
                if buckets[i] >= min_bucket
            },
            background,
        )
        for i in range(len(bucket_cols))
    ]


def _fit_gumbel(scans: DataFrame, threshold: float) -> tuple[float, float]:
    """Estimate rate and decay from how often and how far clean segments exceed `threshold`.

    One pseudo-observation with an excess of 1, the theoretical mean for log-odds, keeps both
    estimates defined.
    """
    excess = F.aggregate(
        "scan.segments.log_odds", F.lit(0.0), lambda acc, x: acc + x - threshold
    )
    n_words, n_segments, total_excess = (
        scans.filter(F.col(TOXIC) == 0)
        .agg(
            F.sum("scan.n_words"),
            F.sum(F.array_size("scan.segments")) + 1,
            # Sum as decimals so that the result does not depend on row order.
            F.sum(excess.cast("decimal(28, 9)")).cast("double") + 1,
        )
        .first()
    )
    decay = n_segments / total_excess
    return n_segments / n_words * math.exp(decay * threshold), decay


def _fit_logistic_regression(examples: DataFrame) -> tuple[float, float]:
    """Fit the intercept and slope of `toxic` on `evidence` by damped Newton steps on a histogram."""
    bin_ = F.round(F.log1p("evidence") * _BINS_PER_UNIT)
    histogram = examples.groupBy(bin_).agg(F.count("*"), F.sum(TOXIC)).collect()
    bins, sizes, n_toxic = np.array(sorted(histogram), float).T
    features = np.stack([np.ones_like(bins), np.expm1(bins / _BINS_PER_UNIT)], axis=1)

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        prior_diff = coefs - _PRIOR_COEFFICIENTS
        return (
            sizes @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + prior_diff @ prior_diff / 2
        )

    coefs = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (sizes * probs - n_toxic) + coefs - _PRIOR_COEFFICIENTS
        hessian = (features.T * sizes * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(16)), key=loss)
    # Clamp so that more evidence never lowers a score and zero evidence always scores below 0.5.
    return min(float(coefs[0]), -0.01), max(float(coefs[1]), 1e-6)
