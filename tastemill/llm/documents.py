"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"
SOURCE = "source"
ROW = "row"

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(TEXT).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def sortable_id() -> Column:
    """Return the document id as a long, mapping null to the minimum value."""
    return F.coalesce(F.col(DOC_ID).cast("long"), F.lit(-(2**63)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count elements <= `value` in an ascending array by binary search. Return 0 for null."""

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            acc
        )

    top_bit = F.log2(F.array_size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step)


def nest_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct alongside `temp_cols` to avoid name collisions."""
    return df.select(
        F.struct("*").alias(ROW), *[c.alias(name) for name, c in temp_cols.items()]
    )


def unnest_rows(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `nest_rows` and append `results`, replacing same-named ones."""
    results = results or {}
    passthrough_cols = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in results
    ]
    # Compute the results before unnesting so restored columns cannot shadow temporary columns.
    computed = F.struct([column.alias(name) for name, column in results.items()]).alias(
        "results"
    )
    restored = F.struct(
        [F.col(ROW)[name].alias(name) for name in passthrough_cols]
    ).alias("restored")
    return df.select(restored, computed).select("restored.*", "results.*")


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first nested document per key, ordered by id (nulls last) and then by text.

    Partial aggregation emits one row per key from each task, so skewed keys are safe.
    """
    doc_id = F.col(ROW)[DOC_ID]
    text = F.col(ROW)[TEXT]
    sort_key = F.struct(doc_id.isNull(), doc_id, text)
    return df.groupBy(*keys).agg(F.min_by(ROW, sort_key).alias(ROW))


def compute_id_ranges(df: DataFrame, n_ranges: int, weight: Column) -> list[Row]:
    """Return about `n_ranges` ascending id ranges with `first` id, `last` id and `total` weight."""
    partitioned_df = df.select(
        sortable_id().alias("id"), weight.alias("weight")
    ).repartitionByRange(n_ranges, "id")
    ranges = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.sum("weight").alias("total"),
    )
    return sorted(ranges.select("first", "last", "total").collect())
