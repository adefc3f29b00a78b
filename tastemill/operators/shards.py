"""Validate and parse tab-separated rating shards with varying headers and possibly malformed lines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tastemill.operators.lines import (
    FILE_NAME,
    parse_data_lines,
    parse_headers,
    raw_field,
    typed_field,
    select_typed_columns,
)
from tastemill.schemas import LIST_ENTRY
from tastemill.settings import Inputs

_SEPARATOR = "\t"


class ShardDirectory:
    """Parser for a directory's lines. Valid shards have `marker` in their name and all `schema` columns."""

    def __init__(
        self,
        lines: DataFrame,
        schema: StructType = LIST_ENTRY,
        marker: str = Inputs.shard_marker,
    ) -> None:
        self._lines = lines
        self._schema = schema
        self._marker = marker

    def check(self) -> DataFrame:
        """Return one row per file with its columns, missing columns, `verdict` and data line count.

        A file is 'ignored' if its name lacks the marker, 'rejected' if it is missing a required
        column, and 'accepted' otherwise.
        """
        return self._files.select(
            FILE_NAME,
            "column_names",
            "missing_columns",
            "verdict",
            (F.col("n_lines") - 1).alias("n_lines"),
        )

    def rejected(self) -> DataFrame:
        """Return the `check` rows for shards that are skipped because of missing columns."""
        return self.check().filter(F.col("verdict") == "rejected")

    def entries(self) -> DataFrame:
        """Return the data lines of all accepted shards as typed rows.

        Extra fields are ignored. Missing fields and values that fail to parse become null.
        """
        return select_typed_columns(self._data_lines, self._schema)

    def damaged_lines(self) -> DataFrame:
        """Return the malformed lines of accepted shards, each with its first error in `fault`."""
        n_fields = F.size("fields")
        error_code = F.when(n_fields > F.col("width"), "too_many_fields").when(
            n_fields < F.col("width"), "too_few_fields"
        )
        for field in self._schema:
            if not isinstance(field.dataType, StringType):
                parse_failed = (raw_field(field) != "") & typed_field(field).isNull()
                error_code = error_code.when(parse_failed, f"bad_{field.name}")
        checked_lines = self._data_lines.select(
            FILE_NAME, "line_no", error_code.alias("fault"), "line"
        )
        return checked_lines.filter(F.col("fault").isNotNull())

    @cached_property
    def _files(self) -> DataFrame:
        missing_columns = F.array_except(F.lit(self._schema.names), "column_names")
        status = (
            F.when(~F.col(FILE_NAME).contains(self._marker), "ignored")
            .when(F.size(missing_columns) > 0, "rejected")
            .otherwise("accepted")
        )
        headers = parse_headers(self._lines, _SEPARATOR)
        return headers.withColumns(
            {"missing_columns": missing_columns, "verdict": status}
        )

    @cached_property
    def _data_lines(self) -> DataFrame:
        return parse_data_lines(
            self._lines.filter(F.col(FILE_NAME).contains(self._marker)),
            self._files.filter(F.col("verdict") == "accepted"),
            _SEPARATOR,
            self._schema.names,
        )
