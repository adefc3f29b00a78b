"""Load and training settings, defined in code or read from a TOML file."""

from __future__ import annotations

import itertools
import tomllib
from collections.abc import Iterable
from dataclasses import astuple, dataclass, field, fields
from pathlib import Path

from pyspark.sql import DataFrame

from tastemill.schemas import ITEM, ITEM_INDEX, SCORE, USER, USER_INDEX

# Default random seed for sampling, fold assignment and model fitting.
DEFAULT_SEED = 621
UNKNOWN_USER_POLICIES = ("keep", "drop", "error")


@dataclass(frozen=True)
class Stages:
    """Flags that enable each pipeline stage. A disabled stage leaves its table untouched."""

    users: bool = True
    items: bool = True
    ratings: bool = True
    cohort: bool = True
    training: bool = True

    @classmethod
    def names(cls) -> list[str]:
        """Return all stage names in execution order."""
        return [stage.name for stage in fields(cls)]

    @classmethod
    def only(cls, *names: str) -> Stages:
        """Return an instance with only the named stages enabled."""
        _reject_unknown_keys(names, cls, "the list of stages")
        return cls(**{stage: stage in names for stage in cls.names()})


@dataclass(frozen=True)
class Inputs:
    """The tab-separated input files of a crawl and the columns to load in addition to the ids.

    `multi_line` allows line breaks in quoted user and catalog fields. `unknown_users` controls how
    a rating with an unmatched username is handled: 'keep' it with a null id, 'drop' it, or 'error'.
    Values listed in `missing_words`, such as 'NA', are read as null.
    """

    user_file: str = "user.csv"
    item_file: str = "anime.csv"
    shard_marker: str = "user_anime"
    user_fields: tuple[str, ...] = ("user_url",)
    item_fields: tuple[str, ...] = ("anime_url", "title", "main_pic")
    multi_line: bool = False
    unknown_users: str = "keep"
    missing_words: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.unknown_users not in UNKNOWN_USER_POLICIES:
            raise ValueError(f"unknown_users must be one of {UNKNOWN_USER_POLICIES}")


@dataclass(frozen=True)
class TableNames:
    """Names of the stored tables."""

    users: str = "users"
    items: str = "items"
    ratings: str = "ratings"
    model: str = "model"
    recommendations: str = "recommendations"

    @property
    def cohort(self) -> str:
        """The filtered ratings table used for model training."""
        return f"{self.ratings}_filtered"

    @property
    def shards(self) -> str:
        """The table that tracks the commit status of each shard in a database load."""
        return f"{self.ratings}_shards"

    @property
    def rejected_shards(self) -> str:
        """The table of shards that the last text file load rejected for missing columns."""
        return f"{self.ratings}_rejected_shards"

    @property
    def loaded(self) -> list[str]:
        """The four tables written by the load job."""
        return [self.users, self.items, self.ratings, self.cohort]


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the user, item, score and index columns in files and stored tables."""

    user: str = USER
    item: str = ITEM
    score: str = SCORE
    user_index: str = USER_INDEX
    item_index: str = ITEM_INDEX

    def __post_init__(self) -> None:
        if len({name.lower() for name in astuple(self)}) < len(fields(self)):
            raise ValueError(f"each role needs a column of its own, got {self}")

    def stored(self, name: str) -> str:
        """Map a standard column name to the name used in files and tables."""
        return dict(zip(astuple(ColumnRoles()), astuple(self))).get(name, name)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Rename standard columns to the names used in files and tables."""
        return df.toDF(*map(self.stored, df.columns))

    def to_standard(self, df: DataFrame) -> DataFrame:
        """Rename stored columns to the standard names used by the operators."""
        standard_names = dict(zip(astuple(self), astuple(ColumnRoles())))
        return df.toDF(*[standard_names.get(name, name) for name in df.columns])


@dataclass(frozen=True)
class CohortRule:
    """Filters that select the ratings used for training.

    Keeps the `top_popular` most-rated items (0 keeps all), samples `sample_percent` of the users,
    then keeps users with `min_items` to `max_items` remaining ratings, inclusive.
    """

    top_popular: int = 500
    min_items: int = 5
    max_items: int = 10_000
    sample_percent: float = 100.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.top_popular < 0:
            raise ValueError(
                f"top_popular must not be negative, got {self.top_popular}"
            )
        if self.min_items > self.max_items:
            raise ValueError(
                f"min_items {self.min_items} exceeds max_items {self.max_items}"
            )
        if not 0 <= self.sample_percent <= 100:
            raise ValueError(
                f"sample_percent must be 0 to 100, got {self.sample_percent}"
            )


# A cohort that is small and dense enough for quick tuning runs.
COMPACT_COHORT = CohortRule(top_popular=100, min_items=5, max_items=100)


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for non-negative alternating least squares (ALS)."""

    rank: int = 5
    reg_param: float = 0.1
    max_iter: int = 10
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.rank, self.reg_param, self.max_iter) <= 0:
            raise ValueError(
                f"rank, reg_param and max_iter must be positive, got {self}"
            )


@dataclass(frozen=True)
class Training:
    """Holdout ratio, hyperparameter grid and cross-validation settings."""

    test_ratio: float = 0.2
    ranks: tuple[int, ...] = (1, 5, 10)
    reg_params: tuple[float, ...] = (0.05, 0.1)
    max_iters: tuple[int, ...] = (10,)
    folds: int = 3
    fits_at_once: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 <= self.test_ratio < 1:
            raise ValueError(
                f"test_ratio must be at least 0 and below 1, got {self.test_ratio}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least 2 folds, got {self.folds}"
            )
        if not self.grid:
            raise ValueError(
                "ranks, reg_params and max_iters each need at least one value"
            )

    @property
    def grid(self) -> list[AlsParams]:
        """All distinct hyperparameter combinations, simplest model first."""
        combinations = set(
            itertools.product(self.ranks, self.reg_params, self.max_iters)
        )
        return [AlsParams(*values, seed=self.seed) for values in sorted(combinations)]


@dataclass(frozen=True)
class Settings:
    """Configuration for a full pipeline run, from raw files to a tuned model."""

    stages: Stages = field(default_factory=Stages)
    inputs: Inputs = field(default_factory=Inputs)
    tables: TableNames = field(default_factory=TableNames)
    columns: ColumnRoles = field(default_factory=ColumnRoles)
    cohort: CohortRule = field(default_factory=CohortRule)
    training: Training = field(default_factory=Training)

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Read a TOML file with one section per attribute. Omitted settings use their defaults."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        section_types = {
            section.name: section.default_factory for section in fields(cls)
        }
        _reject_unknown_keys(config, cls, str(path))
        sections = {}
        for name, values in config.items():
            _reject_unknown_keys(values, section_types[name], f"[{name}] of {path}")
            kwargs = {
                key: tuple(v) if isinstance(v, list) else v for key, v in values.items()
            }
            sections[name] = section_types[name](**kwargs)
        return cls(**sections)


def _reject_unknown_keys(keys: Iterable[str], settings_type: type, source: str) -> None:
    valid_keys = [f.name for f in fields(settings_type)]
    unknown_keys = [key for key in keys if key not in valid_keys]
    if unknown_keys:
        raise ValueError(
            f"unknown settings {unknown_keys} in {source}; known are {valid_keys}"
        )
