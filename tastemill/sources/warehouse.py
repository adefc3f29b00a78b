"""Versioned Parquet tables with atomic writes.

Spark's built-in overwrite deletes a table before writing it, and its append exposes partial output
from failed jobs. Here each write goes to a new directory and is then committed by a small,
numbered manifest file that lists the table's current data directories:

    <root>/<table>/data/<random name>/part-*.parquet
    <root>/<table>/versions/0000000007.json

A job can therefore read the table it is overwriting, and a failed job leaves the table unchanged.
Each table assumes a single writer at a time. Data is never deleted: `unused_folders` lists the
directories that a retention job can remove.
"""

from __future__ import annotations

import bisect
import itertools
import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.operators.ordering import max_row_per_key
from tastemill.scratch import new_scratch_path
from tastemill.sources.files import HadoopFileSystem
from tastemill.sources.store import (
    TableNotFoundError,
    TableStore,
    align_to_table_schema,
)

CommitMetadata = Mapping[str, Any]

_TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Warehouse(TableStore):
    """Table store for versioned Parquet tables under a root directory.

    Writes accept `metadata`: small JSON values, such as a stream's last batch id, that are committed
    atomically with the data. A restarted job reads them with `notes` to recover its progress.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    def __str__(self) -> str:
        return self.root

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def folder(self, name: str) -> str:
        """Validate the table name and return the table's directory."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"a table name takes letters, digits and underscores, got {name!r}"
            )
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._current(name).schema is not None

    def notes(self, name: str) -> dict[str, Any]:
        """Return the commit metadata since the last overwrite, or `{}` if the table is missing."""
        return self._current(name).notes

    def read(self, name: str) -> DataFrame:
        version = self._current(name)
        if version.schema is None:
            raise TableNotFoundError(f"there is no table {name} in {self.root}")
        return self._rows(name, version)

    def replace(
        self,
        name: str,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`. Pass its unique `keys` to enable later upserts."""
        self._publish(
            name, df, _Version(self._current(name).number), list(keys), metadata
        )

    def append(
        self, name: str, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        self._merge_small_folders(
            name, self._publish(name, df, self._current(name), [], metadata)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Upsert a batch that has one row per key, resolving conflicts with `max_row_per_key`.

        Uses merge-on-read: only the batch is written, and `read` deduplicates by key.
        """
        version = self._publish(name, df, self._current(name), list(keys), metadata)
        self._merge_small_folders(name, version)

    def drop(self, name: str) -> None:
        if self.exists(name):
            self._commit(name, _Version(self._current(name).number + 1))

    def unused_folders(self, name: str) -> list[str]:
        """List unreferenced data directories from superseded, failed or in-progress writes."""
        all_folders = self._files.names(f"{self.folder(name)}/data")
        in_use = set(self._current(name).folders)
        return [
            self._data_path(name, folder)
            for folder in all_folders
            if folder not in in_use
        ]

    def _rows(self, name: str, version: _Version) -> DataFrame:
        df = self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *[self._data_path(name, folder) for folder in version.folders]
        )
        if version.keys and len(version.folders) > 1:
            return max_row_per_key(df, version.keys)
        return df

    def _merge_small_folders(self, name: str, version: _Version) -> None:
        """Compact small data directories once the directory count exceeds the threshold.

        Keeping each directory larger than all later ones combined makes the count grow very slowly.
        """
        if len(folders := version.folders) > _COMPACTION_THRESHOLD:
            sizes = [
                self._files.size(self._data_path(name, folder)) for folder in folders
            ]
            if small_indexes := [
                i for i, size in enumerate(sizes) if size < sum(sizes[i + 1 :])
            ]:
                df = self._rows(
                    name, replace(version, folders=folders[small_indexes[0] :])
                )
                base = replace(version, folders=folders[: small_indexes[0]])
                self._publish(name, df, base, version.keys, None)

    def _publish(
        self,
        name: str,
        df: DataFrame,
        base: _Version,
        keys: list[str],
        metadata: CommitMetadata | None,
    ) -> _Version:
        """Write `df` to a new data directory and commit a new version on top of `base`."""
        if base.schema is not None:
            if keys != base.keys:
                raise ValueError(f"table {name} has the keys {base.keys}, not {keys}")
            df = align_to_table_schema(df, StructType.fromJson(base.schema), name)
        folder = uuid.uuid4().hex
        df.write.parquet(self._data_path(name, folder))
        version = _Version(
            number=base.number + 1,
            schema=df.schema.jsonValue(),
            folders=[*base.folders, folder],
            keys=keys,
            notes={**base.notes, **(metadata or {})},
        )
        self._commit(name, version)
        return version

    def _commit(self, name: str, version: _Version) -> None:
        manifest = json.dumps(asdict(version))
        self._files.create_text(
            self._versions_path(name), _version_file(version.number), manifest
        )

    def _current(self, name: str) -> _Version:
        """Find the latest version by exponential search over the contiguous version numbers."""
        folder = self._versions_path(name)

        def is_missing(number: int) -> bool:
            return not self._files.exists(f"{folder}/{_version_file(number)}")

        upper_bound = next(
            2**power for power in itertools.count() if is_missing(2**power)
        )
        latest = bisect.bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )
        if not latest:
            return _Version()
        return _Version(
            **json.loads(self._files.read_text(f"{folder}/{_version_file(latest)}"))
        )

    def _versions_path(self, name: str) -> str:
        return f"{self.folder(name)}/versions"

    def _data_path(self, name: str, folder: str) -> str:
        return f"{self.folder(name)}/data/{folder}"


def _version_file(number: int) -> str:
    return f"{number:010d}.json"
