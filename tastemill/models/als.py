"""Exact non-negative alternating least squares (ALS) for any data size and skew.

User factors are initialized to positive vectors hashed from the id and the seed. Each iteration
solves non-negative least squares for all items and then all users, with an L2 penalty of
`reg_param` times the id's row count times its vector's squared norm.

Duplicate rows are aggregated into user-item pairs, which are partitioned once into user blocks.
After that, only vectors and summed normal equations are shuffled. These sums can be partially
aggregated, so a hot item is spread over all user blocks. A hot user's pairs go to the item blocks
instead, and are aggregated in the opposite direction. Partitioning affects results only through
floating-point rounding.

Every user block sends partial sums for most of the catalog, so shuffle volume grows with the block
count. It is therefore the minimum that keeps the cores busy and each block within a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.concurrency import map_jobs
from tastemill.models.als_blocks import (
    FACTORS,
    MESSAGES,
    NO_MESSAGES,
    NO_PAIRS,
    PACKED,
    Block,
    FitSpec,
    message_widths,
    pack,
)
from tastemill.operators.cohort import NUM_ITEMS, POPULARITY, item_counts, user_counts
from tastemill.operators.joins import lookup
from tastemill.operators.skew import (
    hot_key_rows,
    shuffle_partitions,
    choose_num_partitions,
)
from tastemill.operators.splits import FOLD
from tastemill.schemas import ITEM, SCORE, USER
from tastemill.scratch import checkpointed, stored
from tastemill.settings import AlsParams

FEATURES = "features"

# A block's runtime scales with its row count times the number of moments across all fits.
_MIN_CELLS_PER_BLOCK = 2**21
# Its memory, in 8-byte cells, scales with its pairs, one fit's moments per id, and its messages.
_MAX_CELLS_PER_BLOCK = 2**26
_CELLS_PER_PAIR = 12
_CELLS_PER_SENT_NUMBER = 3
_ITERATIONS_PER_CHECKPOINT = 2
_NO_FOLD = -1


def factorize(
    ratings: DataFrame, settings: Sequence[AlsParams], n_folds: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit all `settings` in one run. They must share `max_iter`, and ratings must have no nulls.

    Returns the user and item factors, each with `n_rows` and the vectors of all settings
    concatenated as `features`. With `n_folds`, the ratings must have a `fold` column, and every id
    gets one row per `fold`, fitted on its rows in all other folds, if it has any.
    """
    (iterations,) = {setting.max_iter for setting in settings}
    held_out_folds = range(n_folds) or [_NO_FOLD]
    fits = [
        FitSpec(s.rank, s.reg_param, s.seed, fold)
        for fold in held_out_folds
        for s in settings
    ]
    fold_col = F.col(FOLD) if n_folds else F.lit(0)
    rows = stored(ratings.select(USER, ITEM, SCORE, fold_col.alias(FOLD)))

    with ExitStack() as exit_stack:
        users, items = _build_sides(rows, fits, exit_stack)
        messages_to_items = users.opening()
        for iteration in range(1, iterations + 1):
            if iteration == iterations:
                messages_to_items = checkpointed(messages_to_items)
            messages_to_users = items.run(Block.step, messages_to_items)
            if iteration < iterations:
                # Vectors are much smaller than sums, so truncate lineage on the item-to-user step.
                if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                    messages_to_users = checkpointed(messages_to_users)
                messages_to_items = users.run(Block.step, messages_to_users)
        factors = users.factors(messages_to_users), items.factors(messages_to_items)
        factors = [df if n_folds else df.drop(FOLD) for df in factors]
        return tuple(map_jobs(rows.sparkSession, checkpointed, factors))


class _Side:
    """The user blocks or the item blocks of a factorization."""

    def __init__(
        self, own: str, blocks: Mapping[str, list[int]], fits: Sequence[FitSpec]
    ) -> None:
        self._own = own
        self._blocks = blocks
        self._fits = fits
        self._held: DataFrame | None = None

    def hold(self, ratings: DataFrame, exit_stack: ExitStack) -> None:
        """Partition ratings into blocks and cache them until `exit_stack` closes.

        A lost block is recomputed from `ratings`.
        """
        id_cols = {"own": self._own, "partner": ITEM if self._own == USER else USER}
        ids = [
            F.col(column).cast("long").alias(role) for role, column in id_cols.items()
        ]
        if self._own == USER:
            # Non-hot users have few enough duplicates to aggregate them within their block.
            totals = F.lit(1).alias("copies"), F.col(SCORE).cast("double").alias(
                "score_sum"
            )
            pairs = ratings.select(*ids, FOLD, *totals)
        else:
            totals = F.count("*").alias("copies"), F.sum(SCORE).cast("double").alias(
                "score_sum"
            )
            pairs = ratings.groupBy(*ids, FOLD).agg(*totals)
        block_cols = {
            name: _assign_block(role, self._blocks[id_cols[role]])
            for name, role in zip(("block", "partner_block"), id_cols)
        }
        pairs = self._dealt(pairs.withColumns(block_cols))
        # Spark loses track of the partitioning after packing. Repartitioning again avoids a shuffle
        # in every step, but only once the cache is materialized.
        self._held = self._dealt(
            pairs.groupBy("block").applyInArrow(pack, PACKED)
        ).persist()
        exit_stack.callback(self._held.unpersist)
        self._held.count()

    def opening(self) -> DataFrame:
        """Compute the first messages from the initial factors."""
        fits = self._fits
        return self._held.groupBy("block").applyInArrow(
            lambda key, packed: Block(
                key[0].as_py(), packed, NO_MESSAGES, fits
            ).opening(),
            MESSAGES,
        )

    def run(
        self,
        method: Callable[[Block], pa.Table],
        messages_df: DataFrame,
        schema: str = MESSAGES,
    ) -> DataFrame:
        """Shuffle the messages to their blocks and apply `method` to each block."""
        fits = self._fits
        grouped_messages = self._dealt(messages_df).groupBy("block")

        def run_block(key: tuple, packed: pa.Table, messages: pa.Table) -> pa.Table:
            return method(Block(key[0].as_py(), packed, messages, fits))

        if self._held is None:
            return grouped_messages.applyInArrow(
                lambda key, messages: run_block(key, NO_PAIRS, messages), schema
            )
        return (
            self._held.groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(run_block, schema)
        )

    def factors(self, messages_df: DataFrame) -> DataFrame:
        """Compute the factor vectors from the messages and return them as rows."""
        return self.run(Block.factors, messages_df, FACTORS).withColumnRenamed(
            "id", self._own
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(max(2, len(self._blocks[self._own])), "block")


def _find_block_ids(spark: SparkSession, n: int) -> list[int]:
    """Find `n` block ids that Spark's hash partitioning maps to distinct partitions."""
    if n == 1:
        return [0]
    block_id = F.col("id").cast("int")
    candidates = spark.range(32 * n, numPartitions=1).groupBy(
        F.pmod(F.hash(block_id), F.lit(n))
    )
    return sorted(row[1] for row in candidates.agg(F.min(block_id)).collect())


def _assign_block(id_col: str, block_ids: Sequence[int]) -> Column:
    ids_sql = ", ".join(map(str, block_ids))
    return F.expr(f"array({ids_sql})[int(pmod(xxhash64({id_col}), {len(block_ids)}))]")


def _choose_block_count(spark: SparkSession, work: float, cells: float) -> int:
    """Choose at most one block per core, adding full task waves if `cells` needs more memory."""
    parallelism = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    min_blocks = math.ceil(cells / _MAX_CELLS_PER_BLOCK)
    if min_blocks > parallelism:
        return math.ceil(min_blocks / parallelism) * parallelism
    return max(
        min_blocks,
        min(parallelism, choose_num_partitions(spark, work, _MIN_CELLS_PER_BLOCK)),
    )


def _build_sides(
    ratings: DataFrame, fits: Sequence[FitSpec], exit_stack: ExitStack
) -> tuple[_Side, _Side]:
    spark = ratings.sparkSession
    max_moments = max(fit.n_moments for fit in fits)
    pair_width, sum_width = message_widths(fits)

    counts = user_counts(ratings)
    is_hot = F.col(NUM_ITEMS) > hot_key_rows(spark)
    sizes = counts.agg(
        F.sum(F.when(~is_hot, F.col(NUM_ITEMS))),
        F.count("*"),
        F.sum(F.when(is_hot, F.col(NUM_ITEMS))),
        F.count_if(is_hot),
    )
    n_rows, n_users, n_hot_rows, n_hot = (size or 0 for size in sizes.first())
    hot_users = checkpointed(counts.filter(is_hot).select(USER)) if n_hot else None
    non_hot_ratings = (
        lookup(ratings, hot_users, [USER], "anti", n_hot) if n_hot else ratings
    )

    user_cells = n_rows * _CELLS_PER_PAIR + n_users * max_moments
    n_sent_values, n_items = n_rows * pair_width, 0
    if (
        _choose_block_count(
            spark,
            n_rows * sum_width,
            user_cells + n_sent_values * _CELLS_PER_SENT_NUMBER,
        )
        > 1
    ):
        # An item receives its raw pairs or one partial sum per user block, whichever is smaller.
        partial_sums_size = F.lit(
            sum_width * _choose_block_count(spark, n_rows * sum_width, user_cells)
        )
        values_per_item = F.least(F.col(POPULARITY) * pair_width, partial_sums_size)
        n_sent_values, n_items = (
            item_counts(non_hot_ratings)
            .agg(F.sum(values_per_item), F.count("*"))
            .first()
        )
    message_cells = n_sent_values * _CELLS_PER_SENT_NUMBER
    item_cells = n_hot_rows * _CELLS_PER_PAIR + n_items * max_moments
    loads = {
        USER: (n_rows * sum_width, user_cells + message_cells),
        ITEM: (
            n_sent_values + (n_hot_rows + n_items) * sum_width,
            item_cells + message_cells,
        ),
    }
    blocks = {
        side: _find_block_ids(spark, _choose_block_count(spark, *load))
        for side, load in loads.items()
    }
    users = _Side(USER, blocks, fits)
    items = _Side(ITEM, blocks, fits)
    users.hold(non_hot_ratings, exit_stack)
    if n_hot:
        items.hold(lookup(ratings, hot_users, [USER], "semi", n_hot), exit_stack)
    return users, items
