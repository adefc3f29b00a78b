"""Tests for parsing headers from the lines of multiple files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tastemill.operators import lines
from tests.support import bag, configured


def get_sort_input_counts(node, feeds_sort=False):
    """Yield the input row count of each Sort node in an executed plan."""
    if feeds_sort and node.metrics().contains("numOutputRows"):
        yield node.metrics().apply("numOutputRows").value()
        feeds_sort = False
    for index in range(node.children().size()):
        child = node.children().apply(index)
        yield from get_sort_input_counts(child, feeds_sort or node.nodeName() == "Sort")


def test_parse_headers_avoids_full_sort(spark, monkeypatch):
    sort_input_counts = [0]
    checkpoint = lines.checkpointed

    def checkpoint_spy(df):
        df.collect()
        sort_input_counts.extend(
            get_sort_input_counts(df._jdf.queryExecution().executedPlan())
        )
        return checkpoint(df)

    monkeypatch.setattr(lines, "checkpointed", checkpoint_spy)
    lines_df = spark.range(8, 1008, numPartitions=2).select(
        (F.col("id") % 2).cast("string").alias("file_name"),
        F.col("id").alias("line_no"),
        F.format_string("x,%d", "id").alias("line"),
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        headers = lines.parse_headers(lines_df, ",")
    assert bag(headers) == bag([("0", 8, 500, ["x", "8"]), ("1", 9, 500, ["x", "9"])])
    assert max(sort_input_counts) < 10
