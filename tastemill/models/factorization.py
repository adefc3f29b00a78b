"""Factor models keyed by the original 64-bit ids: fitting, predicting, saving and loading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.concurrency import map_jobs
from tastemill.functions.scores import clamp
from tastemill.functions.vectors import dot
from tastemill.models.als import FEATURES, factorize
from tastemill.operators.indexing import (
    DENSE_INDEX,
    IdDictionary,
    MatrixIndex,
    union_by_kind,
)
from tastemill.operators.joins import lookup_each
from tastemill.schemas import ITEM, ITEM_INDEX, SCORE, USER, USER_INDEX
from tastemill.scratch import checkpointed
from tastemill.settings import AlsParams, TableNames
from tastemill.sources.warehouse import CommitMetadata, Warehouse

RAW_PREDICTION = "raw_prediction"
PREDICTION = "prediction"
USER_VECTOR = "user_vector"
ITEM_VECTOR = "item_vector"
MODEL_KEYS = ("kind", "id")


@dataclass(frozen=True)
class FactorModel:
    """A `features` vector per user and per title. A prediction is their dot product."""

    users: DataFrame
    items: DataFrame
    setting: AlsParams

    def predict(self, pairs: DataFrame, keep_unseen: bool = False) -> DataFrame:
        """Add `raw_prediction` and `prediction`, which is clamped to the rating scale.

        Pairs with an unseen user or title are dropped, or get null predictions with `keep_unseen`.
        """
        raw = dot(USER_VECTOR, ITEM_VECTOR, self.setting.rank).alias(RAW_PREDICTION)
        joined = with_vectors(
            pairs, self.users, self.items, "left" if keep_unseen else "inner"
        )
        scored = joined.select(*pairs.columns, raw)
        return scored.withColumn(PREDICTION, clamp(F.col(RAW_PREDICTION)))

    def with_dictionaries(self, index: MatrixIndex) -> FactorModel:
        """Return a copy with each id's `dense_index`, for consumers that store factors in arrays."""
        users, items = (
            factors.join(
                dictionary.table.select(dictionary.column, DENSE_INDEX),
                dictionary.column,
            )
            for factors, dictionary in (
                (self.users, index.users),
                (self.items, index.items),
            )
        )
        return FactorModel(users, items, self.setting)

    def save(
        self,
        warehouse: Warehouse,
        name: str = TableNames.model,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Write the ids, factors and any indexes to one table, with hyperparameters as metadata."""
        metadata = {**(metadata or {}), "setting": asdict(self.setting)}
        warehouse.replace(
            name, union_by_kind(self.users, self.items), metadata, MODEL_KEYS
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str = TableNames.model) -> FactorModel:
        """Load a saved model. The training ratings are not required."""
        table = warehouse.read(name)
        users, items = (
            table.filter(F.col("kind") == kind)
            .drop("kind")
            .withColumnRenamed("id", column)
            for kind, column in (("user", USER), ("item", ITEM))
        )
        return cls(users, items, AlsParams(**warehouse.notes(name)["setting"]))


def fit_model(ratings: DataFrame, params: AlsParams = AlsParams()) -> FactorModel:
    """Fit a model on ratings with non-null users. Duplicate rows count once per occurrence."""
    return FactorModel(*factorize(ratings, [params]), params)


def replace_ids_with_indexes(indexed: DataFrame) -> DataFrame:
    """Replace the user and title ids of indexed ratings with their dense indexes."""
    index_cols = [F.col(name).cast("long") for name in (USER_INDEX, ITEM_INDEX)]
    return indexed.select(*index_cols, SCORE).toDF(USER, ITEM, SCORE)


def fit_indexed(
    indexed: DataFrame, index: MatrixIndex, params: AlsParams
) -> FactorModel:
    """Fit a model on the dense indexes of `index` and map the factors back to the original ids."""

    def restore_ids(side: tuple[IdDictionary, DataFrame]) -> DataFrame:
        dictionary, factors = side
        joined = factors.withColumnRenamed(dictionary.column, DENSE_INDEX).join(
            dictionary.table.drop("n_rows"), DENSE_INDEX
        )
        dense_index = F.col(DENSE_INDEX).cast("int")
        return checkpointed(
            joined.select(dictionary.column, "n_rows", FEATURES, dense_index)
        )

    sides = zip(
        (index.users, index.items),
        factorize(replace_ids_with_indexes(indexed), [params]),
    )
    return FactorModel(*map_jobs(indexed.sparkSession, restore_ids, sides), params)


def with_vectors(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Add the `features` of each pair's user and title as `user_vector` and `item_vector`.

    Users are joined first. If either lookup needs to shuffle the pairs it is that one, so the
    shuffle happens while the rows are still narrow.
    """
    lookups = [
        (factors.select(key, *also_on, F.col(FEATURES).alias(name)), [key, *also_on])
        for factors, key, name in (
            (users, USER, USER_VECTOR),
            (items, ITEM, ITEM_VECTOR),
        )
    ]
    return lookup_each(pairs, lookups, how)
