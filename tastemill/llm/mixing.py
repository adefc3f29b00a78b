"""Weighted source mixing by hash-threshold sampling, without sorting documents.

Each document's id is hashed to a sampling value, its `draw`. A source is repeated for as many full
epochs as fit its target, and documents that hash below a threshold are sampled once more to fill
the remainder. The threshold comes from a histogram of tokens by source and hash bucket. Only the
bucket where the budget is exhausted is refined, until it contains a single hash value.

All budgets use the same hashes, so mixtures are nested: a pilot run is a subset of the full one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.draws import draw
from tastemill.llm.documents import DOC_ID, SOURCE, nest_rows, unnest_rows
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import with_row_index
from tastemill.scratch import checkpointed, staged

Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS = 60
_BUCKET_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines each document's copy count for several nested budgets.

    `quotas` has one row per `source_key` and `share`, with the `source_size`, the `target`, the
    number of full `epochs`, and the hash `threshold` below which a document gets an extra copy.
    """

    quotas: DataFrame
    shares: tuple[float, ...]
    seed: int

    def with_copies(self, docs: DataFrame, share: float | None = None) -> DataFrame:
        """Add `source_size`, `target` and `copies` for a planned share, by default the largest.

        All three columns are 0 for sources that are not in the plan.
        """
        columns = ("source_size", "target", "copies")
        return unnest_rows(
            self._judged(docs, share), {c: F.coalesce(c, F.lit(0)) for c in columns}
        )

    def apply(self, docs: DataFrame, share: float | None = None) -> DataFrame:
        """Return the sampled dataset, with each row repeated unchanged by its copy count."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
        return unnest_rows(self._judged(docs, share).withColumn("repeat", repeats))

    def _judged(self, docs: DataFrame, share: float | None) -> DataFrame:
        share = max(self.shares) if share is None else share
        if share not in self.shares:
            raise ValueError(f"{share} is not among the planned shares {self.shares}")
        rows = nest_rows(docs, source_key=_source_key(), draw=_sampling_hash(self.seed))
        quotas = self.quotas.filter(F.col("share") == share)
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return lookup(rows, quotas, ["source_key"], "left").withColumn("copies", copies)


def plan_mixture(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Mixture:
    """Plan one mixture per share, with a budget of that share times the total document `size`.

    `weights` is either a mapping from source to weight (0 if omitted) or a sequence assigned
    cyclically to the sources in code point order. Null is a separate source and sorts last. Targets
    are capped at `max_epochs` times the source size. Any excess is redistributed by weight, or left
    unallocated if all sources are capped. Each source misses its target by at most half a document.

    Null or negative sizes count as 0, and sources of size 0 are not sampled. Rows with the same
    `doc_id`, including null, share a hash and count as one document. The plan is deterministic for
    the given rows and seed. Sources are never collected to the driver, so any number is supported.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not shares or not weights or min(*shares, *weight_values, max_epochs) < 0:
        raise ValueError(
            "weights, shares and max_epochs must be given and must not be negative"
        )
    doc_size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    keys = _source_key().alias("source_key"), _sampling_hash(seed).alias("draw")
    doc_sizes = staged(docs.select(*keys, doc_size))
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = _assign_weights(source_sizes, weights)

    shares = tuple(sorted(set(map(float, shares))))
    targets = reduce(
        DataFrame.union,
        (_compute_targets(sources, share, max_epochs) for share in shares),
    )
    target = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = targets.withColumns(
        {
            "epochs": F.call_function("div", target, epoch_size).cast("int"),
            "missing": target % epoch_size,
        }
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, budgets.filter(F.col("missing") > 0)
    )
    quotas = budgets.join(thresholds, ["source_key", "share"], "left").fillna(
        0, "threshold"
    )
    return Mixture(checkpointed(quotas.drop("missing")), shares, seed)


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts a null source last."""
    return F.coalesce(F.concat(F.lit("="), F.col(SOURCE).cast("string")), F.lit("~"))


def _sampling_hash(seed: int) -> Column:
    return draw([DOC_ID], 2**_DRAW_BITS, seed, "mix")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.lit(["~" if name is None else f"={name}" for name in weights])
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        weight = F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        return checkpointed(sources.withColumn("weight", weight))
    weight_cycle = F.lit([float(weight) for weight in weights])
    ranked = with_row_index(sources, ["source_key"], "rank")
    return ranked.withColumn(
        "weight", weight_cycle[(F.col("rank") % len(weights)).cast("int")]
    )


def _compute_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until no new source hits its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        remaining_budget, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
    target = F.least(cap, weight * level).alias("target")
    return sources.select(
        "source_key", F.lit(share).alias("share"), "source_size", target
    )


def _compute_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the hash threshold per source and share whose sampled size is closest to `missing`."""
    keys = ["source_key", "prefix"]
    root_prefix = F.lit(0).cast("long").alias("prefix")
    rows = doc_sizes.filter(F.col("size") > 0).select("*", root_prefix)
    budgets = budgets.select("source_key", root_prefix, "share", "missing")
    preceding_size = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - F.col("size")
    has_single_hash = F.col("lowest") == F.col("highest")
    threshold = F.col("lowest") + (2 * F.col("missing") >= F.col("size")).cast("long")

    threshold_dfs = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        histogram = rows.groupBy(*keys, bucket.alias("bucket")).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        boundaries = checkpointed(
            histogram.withColumn("earlier", preceding_size)
            .join(budgets, keys)
            .withColumn("missing", F.col("missing") - F.col("earlier"))
            .filter((F.col("missing") >= 0) & (F.col("missing") < F.col("size")))
        )
        resolved = boundaries.filter(has_single_hash)
        threshold_dfs.append(
            resolved.select("source_key", "share", threshold.alias("threshold"))
        )
        budgets = boundaries.filter(~has_single_hash).select(
            "source_key", F.col("bucket").alias("prefix"), "share", "missing"
        )
        if not (n_unresolved := budgets.count()):
            break
        rows = rows.withColumn("prefix", bucket)
        rows = staged(lookup(rows, budgets.select(*keys), keys, "semi", n_unresolved))
    return reduce(DataFrame.union, threshold_dfs)
